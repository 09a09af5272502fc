"""Filter interaction audit: what each document filter removes, in every order of the filters.

Filters overlap, so what one removes depends on those before it. An order of the filters is a
path through the lattice of their subsets: it starts at the empty set, and each step adds the
filter applied next. A document is alive in a state if it passes all filters of that set.

There are k! orders but only k * 2^(k-1) edges, so documents are counted once per edge.
Counting the orders that reach an edge's state, and those that lead on from it (forward and
backward), tells in how many orders the edge is taken. With these weights the removals of a
filter's edges add up to its Shapley value; the steps of a single order are read from the
same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import scratch, struct_array, whole_text, written

#: Filters by letter: under 200 words; under half of the words distinct; over 3 % capitals;
#: holds a symbol; equals a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 3
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_filters(text: bytes) -> int:
    """The text filters that a text fails, as bits in the order of FILTERS; the last one needs the whole table."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * len(text.translate(None, CONTINUED))) << 2
        | any(symbol in text for symbol in SYMBOLS) << 3
    )


@F.arrow_udf(T.StructType([T.StructField("failed", T.IntegerType()), T.StructField("digest", T.BinaryType())]))
def _judged(texts: pa.Array) -> pa.Array:
    texts = texts.to_pylist()
    return struct_array([("failed", pa.int32(), [failed_filters(t) for t in texts]),
                         ("digest", pa.binary(), [blake2b(t, digest_size=16).digest() for t in texts])])


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic), one row per document (doc_id, text, lang).

    ``failed`` holds the failed filters as bits, ``part`` is the language. Missing texts and
    languages count as empty. A missing id counts as the largest; rows that share an id and a
    text are copies of none of each other. Of a document with several labels, any counts.
    """
    folder = scratch(docs.sparkSession, "filter-audit")
    rows = written(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _judged(whole_text().cast("binary")).alias("judged"))
        .select("doc_id", "part", "judged.*"), folder, "rows")
    # Texts are joined to their first document by text and id, so many copies of one spread out.
    firsts = rows.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first")).withColumn("original", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = rows.join(firsts, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left").join(
        marks, F.col("doc_id") == F.col("labelled"), "left")
    copy = F.when(F.col("original").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return found.select("part", F.col("failed").bitwiseOR(copy).alias("failed"),
                        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def count_paths(k: int) -> dict[tuple[int, int], int]:
    """For each edge (state, filter added) of the lattice over k filters, the orders that take it."""
    full = (1 << k) - 1
    forward, backward = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        forward[state] = sum(forward[state ^ 1 << f] for f in range(k) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        backward[state] = sum(backward[state | 1 << f] for f in range(k) if not state >> f & 1)
    return {(state, f): forward[state] * backward[state | 1 << f]
            for state in range(full) for f in range(k) if not state >> f & 1}


def audit_filters(judged: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every order of the filters does at every step, per part of the documents.

    Takes (part, failed, good, toxic) per document, ``failed`` with one bit per filter, and
    returns (part, filter_order, step, ``COUNTS``, shapley). Every part has all orders, steps
    without removals included; an empty table gives none. The number of rows grows with the
    factorial of the number of filters, which is why they are few.
    """
    spark, k = judged.sparkSession, len(filters)
    seen = judged.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    paths = count_paths(k)
    # How a document that fails a set of filters fares on each edge.
    fares = [(failed, state, f, orders, *[bool(b) for b in (
        not failed & (state | 1 << f), failed >> f & 1 and not failed & state, failed >> f & 1 and failed & state,
        failed == 1 << f)]) for failed in range(1 << k) for (state, f), orders in paths.items()]
    edges = spark.createDataFrame(
        fares, "failed int, state int, filter int, orders long, stays boolean, goes boolean, gone boolean, only boolean")
    chosen = {"kept": ("stays", "n"), "removed": ("goes", "n"), "redundant": ("gone", "n"), "unique_fails": ("only", "n"),
              "good_lost": ("goes", "n_good"), "toxic_lost": ("goes", "n_toxic")}
    # Both tables joined here have a fixed size, given by the number of filters.
    counted = seen.join(F.broadcast(edges), "failed").groupBy("part", "state", "filter", "orders").agg(
        *[F.sum(F.when(F.col(on), F.col(n)).otherwise(0)).alias(name) for name, (on, n) in chosen.items()])
    whole = counted.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    steps = [("".join(filters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
             for order in permutations(range(k)) for step in range(k)]
    orders = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return counted.join(whole, ["part", "filter"]).join(F.broadcast(orders), ["state", "filter"]).select(
        "part", "filter_order", "step", *COUNTS, "shapley")
