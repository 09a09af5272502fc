"""Grouped prefix join: documents whose sets of word shingles are nearly equal.

Two sets link when their shared shingles make up ``percent`` of all their shingles. If
they do, they must share one of the first few shingles of each, in any fixed order. The
order here is by rising use in the corpus, so these prefixes hold rare shingles, and text
that many documents share stays out of them.

Equal sets are one class, and classes with equal prefixes and size one group, so copies of
a document take part once. Groups meet on the shingles of their prefixes; pairs of groups
are filtered by size and position, expanded to their members, filtered by what their
prefixes share, and verified on the texts.

Of two sets that link, the smaller one shares a shingle in an even shorter part of its
prefix. Pages of one template, which share common shingles but are not alike, have none of
these there and so never meet.

Links are only needed to connect documents, which spares the pairs within large groups of
near copies. First each group is held against one other group per shingle, the one with the
rarest text of its own. What then is connected needs no further look; all remaining
pairs between different components are verified, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import scratch, written
from nextcart.llm.components import connected_components

#: Counters of shingle use. They only order shingles, so sharing one costs time, not links.
COUNTERS, PARTS = 1 << 20, 256
#: Bits that tell which texts are to be compared.
BITS = 1 << 25
REMEMBERED = 1_000_000
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

SIGNED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n", T.IntegerType()), T.StructField("whole", T.BinaryType()),
    T.StructField("alike", T.BinaryType()), T.StructField("prefix", T.ArrayType(T.LongType()))])


class _WordNumbers(dict):
    """A 64-bit number for each word, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number


def shingle_set(text: str | None, size: int, numbers: dict[bytes, int]) -> np.ndarray:
    """The distinct shingles of ``size`` words, as rising 64-bit numbers.

    A to Z count as a to z, and ASCII white space parts words. Fewer words are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    found = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ found[i:len(words) - width + 1 + i]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _MIX)


def prefix_length(n: int, percent: int) -> int:
    """How many shingles a set of n must show to share one with every set that it links to."""
    return n - -(-percent * n // 100) + 1


def _posted(n: Column, percent: int) -> Column:
    """How many shingles a set must show to share one with every set of at least its size that it links to."""
    return n - F.ceil(2 * percent * n / (100 + percent)) + 1


def _count_uses(docs: DataFrame, size: int) -> np.ndarray:
    """How often shingles are used, over all documents, in a fixed number of counters."""
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("counts", T.BinaryType())])
    names, width = schema.names, COUNTERS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, total = _WordNumbers(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                sets = [shingle_set(t, size, numbers) for t in batch.column(0).slice(at, 2000).to_pylist()]
                total += np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(
                [part.astype("<u4").tobytes() for part in total.reshape(PARTS, width)], pa.binary())], names=names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*[c.to_pylist() for c in batch.columns]):
                sums[part] = np.minimum(sums.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.int64), 0xFFFFFFFF)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
            [s.astype("<u4").tobytes() for s in sums.values()], pa.binary())], names=names)

    # One row per part, of a fixed size each.
    summed = docs.select("text").mapInArrow(count, schema).repartition(PARTS // 8, "part").mapInArrow(add, schema)
    uses = np.zeros((PARTS, width), "<u4")
    for row in summed.collect():
        uses[row["part"]] = np.frombuffer(row["counts"], "<u4")
    return uses.ravel()


def _sign(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: size, a digest of its whole set, one of size and prefix, and the prefix."""
    uses = docs.sparkSession.sparkContext.broadcast(_count_uses(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _WordNumbers()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = shingle_set(text, size, numbers)
                n = len(shingles)
                rare = np.argsort(uses.value[shingles >> np.uint64(44)], kind="stable")[:prefix_length(n, percent) if n else 0]
                prefix = shingles[rare].astype(np.int64)
                rows.append((doc_id, n, blake2b(shingles.tobytes(), digest_size=16).digest(),
                             blake2b(prefix.tobytes(), digest_size=16, salt=n.to_bytes(8, "little")).digest(), prefix))
            if rows:
                ids, sizes, whole, alike, prefixes = zip(*rows)
                offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(whole, pa.binary()),
                    pa.array(alike, pa.binary()), pa.ListArray.from_arrays(offsets, np.concatenate(prefixes))], names=SIGNED.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNED)


def _may_link(percent: int) -> Column:
    """Whether sizes and places of a first shared shingle leave room for a link."""
    left = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (100 + percent) * left >= percent * (F.col("n_a") + F.col("n_b"))


def _rows_of(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """One row for each document asked for (doc_id).

    A bitmap of fixed size, in which each id asked for sets one bit, leaves out most of the
    others where they are read, before any row is moved.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    # Spark's bitmap functions count from 1.
    parts = asked.groupBy(F.bitmap_bucket_number(slot + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits")).collect()
    bits = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in parts:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    asked_bits = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    def may_be_asked(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((asked_bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    some = rows.withColumn("doc_id", F.col("doc_id").cast("long")).filter("doc_id is not null")
    some = some.filter(F.arrow_udf(may_be_asked, T.BooleanType())(slot))
    return some.join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _ends(pairs: DataFrame) -> DataFrame:
    """The documents (doc_id) of pairs (a, b)."""
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def _alike(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose prefixes share enough for a link.

    Up to where the first of two prefixes ends, all that the sets share is in both prefixes.
    Beyond it, they share no more than what that set has left.
    """
    prefixes = _rows_of(signed.filter("n > 0").select("doc_id", "n", "prefix"), _ends(pairs))
    a, b = (prefixes.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("prefix").alias(f"prefix_{k}")) for k in "ab")
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + F.greatest(
        F.col("n_a") - F.size("prefix_a"), F.col("n_b") - F.size("prefix_b"))
    return pairs.join(a, "a").join(b, "b").filter(
        (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, signed: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Of pairs (a, b) of documents, those that link; prefixes are compared first, then whole texts."""
    pairs = written(_alike(written(pairs, folder, "met"), signed, percent), folder, "pairs")
    texts = written(_rows_of(docs.select("doc_id", "text"), _ends(pairs)), folder, "texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, last, other = _WordNumbers(), None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)]):
                if b != last:
                    last, other = b, shingle_set(text_b, size, numbers)
                own = shingle_set(text_a, size, numbers)
                shared = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(own) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    linked = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return written(linked.mapInArrow(verify, "a long, b long"), folder, "links")


def link_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document (doc_id, text).

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Texts without words, and missing ones, link with nothing. Rows with one id
    are one document for this purpose; rows without an id are reported under the smallest
    id of their copies, or none. Other columns are left out.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent lies between 50 and 100")
    folder = scratch(docs.sparkSession, "shingle-join")
    signed = written(_sign(docs, size, percent), folder, "signed")
    filled = signed.filter("n > 0")
    classes = written(filled.groupBy("whole").agg(
        F.min("doc_id").alias("class_id"), F.first("alike").alias("alike")), folder, "classes")
    groups = classes.groupBy("alike").agg(F.min("class_id").alias("group_id"), F.count("*").alias("members"))
    members = written(classes.join(groups, "alike").select("class_id", "group_id", "members"), folder, "members")

    heads = members.filter("class_id = group_id").select(F.col("group_id").alias("doc_id"))
    posts = filled.join(heads, "doc_id").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("group_id"), "n", F.posexplode("prefix").alias("at", "shingle"))
    shared = posts.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1").select("shingle")
    met = written(posts.join(shared, "shingle"), folder, "met")
    hubs = met.groupBy("shingle").agg(F.min(F.struct("at", "group_id", "n")).alias("hub"))
    met = met.join(hubs, "shingle")

    stars = met.select(F.col("group_id").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"),
                       F.col("hub.group_id").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.at").alias("at_b"))
    pairs = stars.filter((F.col("a") != F.col("b")) & _may_link(percent)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).unionByName(
        members.filter("class_id != group_id").select(F.col("group_id").alias("a"), F.col("class_id").alias("b"))).distinct()
    links = _verified(pairs, docs, signed, size, percent, f"{folder}/first")
    found = connected_components(links, f"{folder}/first")

    rest = written(_unconnected(met, members, found, percent), folder, "rest")
    if not rest.isEmpty():
        more = _verified(rest, docs, signed, size, percent, f"{folder}/second")
        if not more.isEmpty():
            found = connected_components(links.unionByName(more), f"{folder}/second")
    named = classes.join(found, classes["class_id"] == found["node"], "left").select(
        "whole", F.coalesce("component", "class_id").alias("component"))
    return signed.join(named, "whole", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _unconnected(met: DataFrame, members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes whose groups met, or are one, and that are in different components."""
    placed = members.join(found, members["class_id"] == found["node"], "left").select(
        "class_id", "group_id", F.coalesce("component", "class_id").alias("component"))
    # A group whose members are in several components has none of its own.
    group = placed.groupBy("group_id").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    seats = met.select("shingle", "group_id", "n", "at", F.col("hub.group_id").alias("hub")).join(group, "group_id")
    open_ = seats.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).filter("l < h").select("shingle")
    seats = seats.join(open_, "shingle")
    a, b = (seats.select("shingle", *[F.col(c).alias(f"{c}_{k}") for c in ("group_id", "n", "at", "hub", "low", "high", "size")]) for k in "ab")
    seen = F.col("hub_a").isin(F.col("group_id_a"), F.col("group_id_b")) & (F.col("size_a") == 1) & (F.col("size_b") == 1)
    # a is the smaller one, by id if they are equal in size.
    apart = a.filter(F.col("at_a") < _posted(F.col("n_a"), percent)).join(b, "shingle").filter(
        (F.struct("n_a", "group_id_a") < F.struct("n_b", "group_id_b")) & _may_link(percent) & ~seen
        & ~((F.col("low_a") == F.col("high_b")) & (F.col("high_a") == F.col("low_b"))))
    groups = apart.select("group_id_a", "group_id_b").distinct()
    many = members.filter("members > 1").select("group_id").distinct()
    groups = groups.unionByName(many.select(F.col("group_id").alias("group_id_a"), F.col("group_id").alias("group_id_b")))
    one, two = (placed.select(F.col("class_id").alias(k), F.col("group_id").alias(f"group_id_{k}"),
                              F.col("component").alias(f"component_{k}")) for k in "ab")
    pairs = groups.join(one, "group_id_a").join(two, "group_id_b").filter("component_a != component_b and a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
