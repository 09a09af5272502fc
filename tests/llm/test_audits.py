"""The two audits and the search for near vectors, each against a plain version that compares everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from nextcart.llm import filter_audit, source_divergence, vector_copies
from nextcart.session import ship_package

BLANKS = r"[^\x20\x09-\x0D]+"


def _audited(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    """Each order of the filters applied to the documents one after the other."""
    first: dict[str, int] = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    parts = defaultdict(list)
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(BLANKS, text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in first and (i is None or first[text] < i)}
        parts[lang or ""].append((i, {f for f in fails if fails[f]}))
    out = set()
    for part, rows in parts.items():
        steps, removals = [], Counter()
        for order in permutations("ABCDE"):
            live = rows
            for step, f in enumerate(order, 1):
                gone, live = [r for r in live if f in r[1]], [r for r in live if f not in r[1]]
                removals[f] += len(gone)
                steps.append((f, part, "".join(order), step, len(live), len(gone), sum(f in r[1] for r in rows) - len(gone),
                              sum(r[1] == {f} for r in rows), sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)))
        out |= {(*step, removals[f]) for f, *step in steps}
    return out


def test_filter_orders_match_applying_the_filters(spark, odd_rows, no_docs):
    ship_package(spark)
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["Tree", "river", "a", "#"]) + str(draw.randrange(m)) for _ in range(n))
             for n, m in [(250, 999), (250, 3), (30, 9), (220, 999), (1, 1)] for _ in range(6)]
    rows = [(100 + i, draw.choice([t, t.lower(), texts[0], t.replace("#", "")]), draw.choice(["en", "de", None, ""]))
            for i, t in enumerate(texts)] + [r[:3] for r in odd_rows] + [(None, "no id", "en"), (5, texts[0], "de")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(95, 140)] + [(101, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as failed", "1 as good", "2 as part")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit_filters(filter_audit.judge_documents(docs, marks)).collect()]
    assert len(found) == 3 * 600 and set(found) == _audited(rows, labels)
    assert filter_audit.audit_filters(filter_audit.judge_documents(no_docs, marks)).isEmpty()


def test_each_order_is_counted_once():
    paths = filter_audit.count_paths(4)
    assert len(paths) == 4 * 8 and sum(n for (state, _), n in paths.items() if state == 0) == 24
    assert sum(paths.values()) == 4 * 24


def _diverging(rows: list[tuple], least: int, top: int) -> set[tuple]:
    used, holders = defaultdict(Counter), defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {source: counts for (of, source), counts in used.items() if of == lang}

        def share(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        shares, usual = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pairs = [(o, sum(apart(p[t], q[t]) for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, apart(p[t], usual[t])) for t in kept if groups[s][t] and p[t] > usual[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                out |= {(lang, s, part, *item, rank) for rank, item in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("blocks", [{}, {"source_block": 2, "term_block": 5}])
def test_divergence_matches_comparing_all_sources(spark, odd_docs, odd_rows, no_docs, blocks):
    draw = random.Random(6)
    vocabulary = [w + x for w in ["tree", "River", "Ébène", "straße", "\U0001f600", "a"] for x in "abcdefgh"]
    rows = [(" ".join(draw.choice(vocabulary[draw.randrange(20):]) for _ in range(draw.randrange(40))),
             draw.choice(["en", "en", "de", None]), draw.choice([None, "", "a", "b", "c", "d", "é"])) for _ in range(200)]
    rows += [("7 #", "en", "no terms"), ("alone", "fr", "a"), ("apart", "fr", "b"), (rows[0][0] * 2000, "en", "a")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "2 as term", "3 as total")
    found = [tuple(r) for r in source_divergence.audit_sources(docs, min_documents=4, **blocks).collect()]
    assert len(found) == len(set(found)) and set(found) == _diverging(rows, 4, 10)
    odd = {tuple(r) for r in source_divergence.audit_sources(odd_docs, min_documents=1, **blocks).collect()}
    assert odd == _diverging([(r[1], r[2], r[3]) for r in odd_rows], 1, 10)
    assert source_divergence.audit_sources(no_docs, **blocks).isEmpty()


def test_shares_are_exact_for_counts_beyond_64_bits():
    counts, total, vocabulary = 3 * 10**12 + 7, 9 * 10**12 + 11, 10**6
    found = source_divergence.shares(np.array([counts]), np.array([total]), vocabulary)
    assert found[0] == 1 + 10**9 * (counts + 2) // (total + 2 * vocabulary)


def _linked(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id per vector, over all pairs."""
    usable = {i: np.array(v, float) for i, v, label in rows
              if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    labels = {i: label for i, _, label in rows}
    near = {i: [j for j, w in usable.items() if i != j and labels[i] == labels[j] and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least] for i, v in usable.items()}
    out = {}
    for i in labels:
        seen, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, [])), min(seen))
    return out


@pytest.mark.parametrize("shape", [{}, {"leaf": 40, "block": 25, "sample": 600}])
def test_near_vectors_match_comparing_all(spark, shape):
    """Small leaves make deep trees; the larger groups of near copies then fill several blocks."""
    ship_package(spark)
    draw = np.random.default_rng(3)
    centres = [v for size, spread in [(150, 0.02), (60, 0.04), (2, 0.02), (3, 0.04), (400, 1)]
               for v in draw.standard_normal(16) + spread * draw.standard_normal((size, 16))]
    vectors = [v.tolist() for v in draw.permutation(np.array(centres))]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(2000 + i, vectors[7], 1) for i in range(30)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)] + [(4000, vectors[0], None), (4001, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as space", "2 as same")
    found = {r.vec_id: r for r in vector_copies.link_vectors(table, **shape).collect()}
    true = _linked(rows, 0.93)
    assert found.keys() == true.keys() and all(r.n_links <= true[i][0] for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.99 * sum(n for n, _ in true.values()) > 10_000
    assert sum(r.component_id != true[i][1] for i, r in found.items()) <= 0.01 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert vector_copies.link_vectors(table.limit(0), **shape).isEmpty()


def test_vectors_without_an_id_take_part(spark):
    ship_package(spark)
    rows = [(None, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    found = vector_copies.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert Counter(map(tuple, found)) == {(None, 2, 5, False): 1, (5, 2, 5, True): 2, (None, 0, None, True): 1}
