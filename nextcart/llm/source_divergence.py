"""Source divergence audit: how far the word use of each source lies from that of the others.

Within a language, every source has a share for each common term, and two sources diverge by
the triangular discrimination of their shares, (p - q)^2 / (p + q) summed over the terms.
Shares are whole billionths and all arithmetic is exact, so results never depend on how the
work was split.

The work is a cube: source by source by term. It is cut into blocks along all three axes, and
a task owns one cell (source block, source block, term block). Each source's slice of a term
block is copied to the cells that need it. A cell sums the terms that its sources use;
partial sums are then added up along the term axis, where terms that neither source uses are
added by number. Cells have a bounded size whatever the corpus, and a source that holds a
third of it has no more terms than any other.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import scratch, whole_text, written

#: Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10
#: Sources and terms to a block: a cell has two dense tables of that size.
SOURCE_BLOCK, TERM_BLOCK = 128, 4096
#: Distinct terms that a task holds before it passes its counts on.
HELD_TERMS = 500_000

#: Letters to lower case, other ASCII characters to spaces; all else is part of a term.
TO_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and characters beyond ASCII, A to Z in lower case."""
    return text.translate(TO_TERMS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents per term; a null term stands for the source itself."""
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                           T.StructField("term", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("docs", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
        holders: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                size, found = len(terms) + 1, holders[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                    pa.array([None, *terms], pa.binary()).cast(pa.string()), pa.array([0, *terms.values()], pa.int64()),
                    pa.array([0, *map(found.__getitem__, terms)], pa.int64())], names=schema.names)
            uses.clear()
            holders.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
                terms, key = text_terms(text), (lang, source)
                before = len(uses[key])
                uses[key].update(terms)
                holders[key].update(set(terms))
                held += len(uses[key]) - before
                if held >= HELD_TERMS:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                        whole_text().cast("binary").alias("text"))
    return named.mapInArrow(count, schema).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * vocabulary)), by long division so that nothing overflows."""
    rest, whole = counts + 2, np.maximum(totals + 2 * vocabulary, 1)
    out = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


#: What a cell gives: for part ``pair`` two sources, their partial sum, and what a term that neither uses adds.
CELL = [("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("part", pa.string()), ("value", pa.int64()),
        ("unused", pa.int64())]


def _compare_cell(cell: pa.Table) -> pa.Table:
    """One cell of the cube: partial divergences of its pairs of sources, and its sources' most distinctive terms.

    Rows without a term give the sources; a null source stands for the whole language.
    """
    lang, row_block, column_block = (cell[c][0].as_py() for c in ("lang", "i", "j"))
    heads = cell.filter(pc.is_null(cell["term"])).to_pylist()
    used = cell.filter(pc.is_valid(cell["term"]))
    heads.sort(key=lambda h: (h["source"] is None, h["block"], h["source"]))
    at = {h["source"]: i for i, h in enumerate(heads)}
    # Bytes sort as UTF-8 does, so equal values are ranked by term.
    terms = sorted(set(used["term"].cast(pa.binary()).to_pylist()))
    column = {t: i for i, t in enumerate(terms)}
    counts = np.zeros((len(heads), len(terms)), np.int64)
    counts[[at[s] for s in used["source"].to_pylist()],
           [column[t] for t in used["term"].cast(pa.binary()).to_pylist()]] = used["n"].to_numpy()
    vocabulary, totals = heads[0]["vocabulary"], np.array([[h["total"]] for h in heads], np.int64)
    p = shares(counts, totals, vocabulary)
    unused = shares(np.zeros((len(heads), 1), np.int64), totals, vocabulary)
    sources, out = [i for i, h in enumerate(heads) if h["source"] is not None], []
    for i in (i for i in sources if heads[i]["block"] == row_block):
        others = [j for j in sources if heads[j]["block"] == column_block and (row_block != column_block or j > i)]
        # Less what a term that neither uses gives; that is added later, for the whole vocabulary at once.
        apart = divergence(unused[i], unused[others])
        partial = (divergence(p[i], p[others]) - apart).sum(1)
        out += [(lang, heads[i]["source"], heads[j]["source"], "pair", int(v), int(u)) for j, v, u in zip(others, partial, apart[:, 0])]
        if row_block == column_block:
            usual = p[at[None]]
            value = np.where((counts[i] > 0) & (p[i] > usual), divergence(p[i], usual), -1)
            best = np.argsort(-value, kind="stable")[:TOP_TERMS]
            out += [(lang, heads[i]["source"], terms[t].decode(), "term", int(value[t]), 0) for t in best if value[t] >= 0]
    columns = list(zip(*out)) or [[]] * len(CELL)
    return pa.Table.from_arrays([pa.array(list(c), t) for c, (_, t) in zip(columns, CELL)], names=[n for n, _ in CELL])


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, source_block: int = SOURCE_BLOCK,
                  term_block: int = TERM_BLOCK) -> DataFrame:
    """(lang, source, part, item, value, rank) for documents (text, lang, source).

    Part ``pair`` ranks the other sources of the language by divergence; part ``term`` names
    the terms by which a source departs most from its language, at most TOP_TERMS. Missing
    texts, languages and sources count as empty. Sources without terms take part, and diverge
    by 0 where a language has no common term. Repeated rows count as often as they occur;
    other columns are left out, and an empty table gives no rows.
    """
    folder = scratch(docs.sparkSession, "divergence")
    counts = written(count_terms(docs), folder, "counts")
    used = counts.filter("term is not null")
    common = written(used.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                     .filter(F.col("docs") >= min_documents).select("lang", "term", "n"), folder, "common")
    kept = written(used.select("lang", "source", "term", "n").join(common.select("lang", "term"), ["lang", "term"])
                   .unionByName(common.withColumn("source", F.lit(None).cast("string"))), folder, "kept")

    sources = counts.filter("term is null").select("lang", "source")
    sizes = sources.groupBy("lang").agg(F.count("*").alias("n_sources")).join(
        common.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("total")), "lang", "left"
    ).fillna(0, ["vocabulary", "total"]).withColumns({
        "source_blocks": F.ceil(F.col("n_sources") / source_block), "term_blocks": F.greatest(F.ceil(F.col("vocabulary") / term_block), F.lit(1))})
    sizes = written(sizes, folder, "sizes")
    totals = kept.filter("source is not null").groupBy("lang", "source").agg(F.sum("n").alias("total"))
    heads = sources.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).unionByName(
        sizes.select("lang", F.lit(None).cast("string").alias("source"), "total")).withColumn("term", F.lit(None).cast("string"))

    # Every slice goes to the cells of its source block; the language's own goes to the diagonal.
    placed = kept.withColumn("total", F.lit(None).cast("long")).unionByName(
        heads.withColumn("n", F.lit(0).cast("long"))).join(sizes.drop("total", "n_sources"), "lang").withColumns({
            "block": F.pmod(F.xxhash64("source"), F.col("source_blocks")),
            "k": F.explode(F.when(F.col("term").isNull(), F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).otherwise(
                F.array(F.pmod(F.xxhash64("term"), F.col("term_blocks")))))})
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1))).withColumns({
        "i": F.when(F.col("source").isNull(), F.col("other")).otherwise(F.least("block", "other")),
        "j": F.when(F.col("source").isNull(), F.col("other")).otherwise(F.greatest("block", "other"))})
    cells = placed.select("lang", "i", "j", "k", "block", "source", "term", "n", "total", "vocabulary").groupBy(
        "lang", "i", "j", "k").applyInArrow(
        _compare_cell, "lang string, source string, item string, part string, value long, unused long")
    cells = written(cells, folder, "cells")

    # Along the term axis. Both sources of a pair report it.
    sums = cells.filter("part = 'pair'").groupBy("lang", "source", "item", "part").agg(
        F.sum("value").alias("value"), F.first("unused").alias("unused")).join(sizes.select("lang", "vocabulary"), "lang")
    pairs = sums.select("lang", "part", F.explode(F.array(F.struct("source", "item"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair"),
        (F.col("value") + F.col("unused") * F.col("vocabulary")).alias("value"))
    found = pairs.select("lang", "pair.source", "part", "pair.item", "value").unionByName(
        cells.filter("part = 'term'").select("lang", "source", "part", "item", "value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
