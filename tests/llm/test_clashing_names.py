"""Every text operator and every stage of the pipeline keeps the caller's columns, whatever their names."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nextcart.llm import chat_format, packing, pseudonyms, quality, secret_scan, shingle_join, shuffle, source_mix, spot_signatures
from nextcart.session import ship_package

#: Names that operators use, or could use, for columns of their own, and names that need quoting.
NAMES = ["weight", "passes", "full", "end", "held", "budget", "_source", "_seen", "_lang", "_centre", "_precision", "stratum",
         "_place", "_begin", "_key", "_tie", "_bucket", "_row", "row", "doc", "new", "_new", "pass", "n", "a.b", "a b", "tick`s"]
STAGE_NAMES = ["kept", "_mix", "_counts", "base_failed", "component_id"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up prose in three sources, with copies, junk, missing values and a made-up key."""
    draw = random.Random(12)
    words = ["tree", "river", "a", "stone", "of", "light", "the", "morning"]
    texts = [" ".join(draw.choice(words) + str(draw.randrange(999)) for _ in range(draw.randrange(60, 200))) for _ in range(400)]
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts += [texts[3], texts[3] + " end", texts[5].replace(" ", " #$% "), "too short", None, "", f"{texts[9][:300]} {key} {texts[10]}"]
    rows = [(i, t, "en", "abc"[min(i % 10, 2)], len(t or "")) for i, t in enumerate(texts)]
    return [*rows, (None, texts[7] + texts[8], None, None, 0)]


def _table(spark, rows, names):
    ship_package(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(f"{i}:"), F.coalesce(F.col("doc_id"), F.lit(-1))).alias(n) for i, n in enumerate(names)])


def _unchanged(found, names) -> int:
    """The number of rows, after checking that the further columns still belong to their document."""
    found = found.select("doc_id", *[F.col("`" + n.replace("`", "``") + "`").alias(f"c{i}") for i, n in enumerate(names)]).collect()
    assert all(r[f"c{i}"] == f"{i}:{-1 if r.doc_id is None else r.doc_id}" for r in found for i in range(len(names)))
    return len(found)


@pytest.mark.parametrize("operator", [
    quality.judge_documents, secret_scan.scan_documents, secret_scan.redact_documents,
    lambda docs: source_mix.mix_sources(docs, seed=1).filter("_mix.pass = 0"),
    lambda docs: shuffle.shuffle_into_shards(docs, 3, seed=1, bucket_bytes=50_000),
    lambda docs: pseudonyms.pseudonymise_documents(docs, b"made up for this test")])
def test_operators_keep_all_columns(spark, rows, operator):
    docs = _table(spark, rows, NAMES)
    found = operator(docs)
    assert found.columns[:5] == docs.columns[:5] and _unchanged(found, NAMES) == len(rows)


def test_operators_that_return_their_own_columns_take_any(spark, rows):
    docs = _table(spark, rows, NAMES + STAGE_NAMES)
    assert shingle_join.link_documents(docs).count() == len(rows)
    assert packing.pack_documents(docs, packing.default_tokenizer()).select("doc_id").distinct().count() == len(rows)
    assert spot_signatures.similar_fingerprints(docs)[0].count() > 0
    turns = docs.withColumns({"conv_id": F.col("doc_id"), "turn": F.lit(1), "role": F.lit("user"), "pieces": F.lit(1), "merged": F.lit(1)})
    assert chat_format.format_conversations(turns).count() == len(rows)


def test_the_pipeline_keeps_clean_documents_whole(spark, rows, tmp_path):
    names, seen = NAMES + STAGE_NAMES, {}
    docs = _table(spark, rows, names)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == _table(spark, [], names).columns and _unchanged(docs, names) > 300
        seen[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    good, single, clean, mixed = seen.values()
    # Copies and a key are judged later; short, missing and marked-up texts go at once.
    assert {i for i, *_ in rows} - good.keys() == {402, 403, 404, 405}
    assert good.keys() - single.keys() == {400, 401}
    assert {i for i in single if clean[i] != single[i]} == {406} and "[secret]" in clean[406]
    assert mixed == clean
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == mixed.keys()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").isEmpty()
