"""Operators that join, archive, format or pack documents."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from nextcart.llm import chat_format, packing, shingle_join, spot_signatures, web_archive
from nextcart.session import run_folder


def _components(rows: list[tuple], size: int, percent: int) -> dict:
    """Every pair compared."""
    sets, root = {}, {}
    for i, text in rows:
        words = (text or "").lower().split()
        width = min(size, len(words))
        sets[i] = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} if words else set()
        root[i] = i

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(1, 60), (2, 80), (3, 90)])
def test_links_match_comparing_all_pairs(spark, size, percent):
    draw = random.Random(size)
    bases = [[draw.choice("abcdefghij") for _ in range(draw.randint(1, 40))] for _ in range(8)]
    rows = []
    for i in range(150):
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice("abcdefghijKLMNOP")
        rows.append((i, None if i % 50 == 7 else " ".join(words)))
    found = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _components(rows, size, percent)


def test_links_of_odd_documents(odd_docs, no_docs):
    found = shingle_join.link_documents(odd_docs)
    assert found.count() == 11
    assert {r.doc_id: r.component_id for r in found.filter("doc_id is not null").collect()} == {
        **{i: i for i in range(7)}, 7: 5, 99: 99}
    assert shingle_join.link_documents(no_docs).isEmpty()


def test_one_copy_stays_whatever_the_ids(spark):
    # Made-up texts; ids are missing, repeated, or shared by different texts.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(None, a), (None, a), (5, b), (5, b), (9, c), (7, c), (7, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(left.collect(), key=lambda r: r.text) == [(None, a), (5, b), (7, c), (7, d)]


def test_fingerprints_tell_near_texts_from_others(spark, odd_docs, no_docs):
    draw = random.Random(4)
    words = ["the", "of", "is", "stone", "river", "light", "tree", "wind", "night"]
    texts = [[draw.choice(words) + ("" if draw.random() < 0.5 else "s") for _ in range(300)] for _ in range(12)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join([*t[:-4], "end"])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (500, rows[0][1])], "doc_id long, text string")
    members, pairs = spot_signatures.similar_fingerprints(docs, 0.8)
    sets = {r.doc_id: set(r.found) for r in docs.select("doc_id", spot_signatures.signatures().alias("found")).collect()}
    first = {i: min(j for j in sets if sets[j] == found) for i, found in sets.items()}
    assert {r.doc_id: r.class_id for r in members.collect()} == first and first[500] == 0
    alike = {(a, b) for a, b in combinations(sorted(set(first.values())), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {tuple(sorted((r.a, r.b))) for r in pairs.collect()} == alike and len(alike) >= 8
    odd = odd_docs.select("doc_id", spot_signatures.as_string(spot_signatures.signatures()).alias("f")).collect()
    assert {r.doc_id for r in odd if r.f == ""} == {0, 1, 2, 99}
    assert spot_signatures.similar_fingerprints(no_docs)[0].isEmpty()


def test_archives_read_back_through_the_index(spark):
    page = "<p>" + "made up for this test " * 9
    rows = [(3, "http://www.Example.com/a?b=1#c", page), (1, "https://example.com/a", page), (2, None, None),
            (4, "no address", ""), (5, "http://x.org/\r\nWARC-Type: y", "é"), (6, "http://x.org", page + "!"), (7, None, page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = web_archive.archive_pages(pages, run_folder(spark, "test-archive"))
    got = {r.page_id: r for r in web_archive.read_captures(pages, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 7: ("revisit", 1), **{i: ("response", None) for i in (2, 4, 5, 6)}}
    assert all(r.payload_bytes == len((html or "").encode()) for i, _, html in rows for r in [got[i]])
    assert bytes(got[5].payload).decode() == "é"
    missing = spark.createDataFrame([(9, "http://x.org")], "page_id long, url string")
    assert web_archive.read_captures(missing, folder).isEmpty()
    none = pages.limit(0)
    assert web_archive.read_captures(none, web_archive.archive_pages(none, run_folder(spark, "test-archive"))).isEmpty()


def test_chats_read_back_and_merge_turns(spark):
    # Made-up turns with control strings of the format in them.
    rows = [(1, 0, "user", "hi <|end|> <\\|x"), (1, 2, "assistant", "<|part|>"), (1, 3, "assistant", "two <"),
            (1, 1, None, None), (None, None, "user", "?"), (2, 5, "assistant", "|end|>"), (2, 5, "assistant", "|end|>")]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select("*", chat_format.read_turns().alias("turns"), chat_format.read_learned().alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi <|end|> <\\|x"), ("", ""), ("assistant", "<|part|>"), ("assistant", "two <")]
    assert got[1].learned == ["<|part|>", "two <"] and got[1].formatted.count("<|turn|>") == 3
    assert got[2].learned == ["|end|>"] * 2 and got[None].learned == []


def test_cuts_are_the_cheapest():
    draw = random.Random(6)
    for _ in range(100):
        places = sorted(draw.sample(range(1, 60), 20))
        places = [p for i, p in enumerate(places)] + [60]
        if max(np.diff([0, *places])) > 16:
            continue
        costs = [draw.choice([0.0, 2.0, 9.0]) for _ in places]
        best = {0: 0.0}
        for at, cost in zip(places, costs):
            best[at] = min(best[b] + 16 - (at - b) + cost for b in best if at - b <= 16)
        cuts, total, last = packing.choose_cuts(places, costs, 16), 0.0, 0
        for cut in cuts:
            assert cut - last <= 16
            total, last = total + 16 - (cut - last) + costs[places.index(cut)], cut
        assert last == 60 and total == best[60]


def test_packed_pieces_hold_every_token_once(spark, odd_docs, odd_rows, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    special = spark.createDataFrame([(200, "a <|endoftext|>  b"), (201, "a\n\n b's")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(special)
    pieces = packing.pack_documents(docs.coalesce(1), file, window=128).collect()
    for i, text in [*[r[:2] for r in odd_rows if r[0] not in (4, None)], (200, "a <|endoftext|>  b"), (201, "a\n\n b's")]:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 128 and np.mean(list(sequences.values())) > 115
    assert packing.pack_documents(no_docs, file).isEmpty()
