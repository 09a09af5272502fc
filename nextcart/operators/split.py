"""Exact-size, repeatable user splits and samples.

Membership is decided by the seeded hash of the user key, so the same input and seed
give the same split on any partitioning. Sizes are exact: quotas are computed in exact
rational arithmetic from the stratum sizes (one small row per stratum), shared between
strata by largest remainder, and users are ranked by hash inside their stratum with a
distributed row numbering rather than one window per stratum (a stratum may hold a
third of all users).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcart.functions.hashing import HASH_BITS, seeded_hash
from nextcart.operators.indexing import DEFAULT_ROWS_PER_BUCKET, dense_index

DEFAULT_RATIOS = (0.7, 0.15, 0.15)
SPLITS = ("train", "validation", "test")


def largest_remainder(sizes: dict[str, int], total: int) -> dict[str, int]:
    """Share ``total`` between strata in proportion to ``sizes``; leftovers go to the largest
    fractional parts, ties to the stratum listed first in name order."""
    n = sum(sizes.values())
    if n == 0 or total == 0:
        return {k: 0 for k in sizes}
    ideal = {k: Fraction(total * v, n) for k, v in sizes.items()}
    alloc = {k: int(q) for k, q in ideal.items()}
    left = total - sum(alloc.values())
    order = sorted(sizes, key=lambda k: (-(ideal[k] - alloc[k]), k))
    for k in order[:left]:
        alloc[k] += 1
    return alloc


def split_quotas(sizes: dict[str, int], ratios: tuple[float, float, float] = DEFAULT_RATIOS) -> dict[str, tuple[int, int, int]]:
    """Per stratum (train, validation, test) counts of the two-stage split.

    train = floor(r_train * n); validation = floor((n - train) * r_val / (r_val + r_test));
    test is the rest. Each cut is shared between strata by largest remainder.
    """
    r_train, r_val, r_test = (Fraction(str(r)) for r in ratios)
    n = sum(sizes.values())
    n_train = int(r_train * n)
    n_val = int((n - n_train) * r_val / (r_val + r_test)) if (r_val + r_test) > 0 else 0
    train = largest_remainder(sizes, n_train)
    rest = {k: sizes[k] - train[k] for k in sizes}
    val = largest_remainder(rest, n_val)
    return {k: (train[k], val[k], rest[k] - val[k]) for k in sizes}


def stratified_split(users: DataFrame, key: str, stratum: str, seed: int = 42,
                     ratios: tuple[float, float, float] = DEFAULT_RATIOS, purpose: str = "split",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') to one row per user.

    Inside each stratum users are ordered by (hash, key); the first quota go to train,
    the next to validation and the rest to test.
    """
    sizes = {r[0]: r[1] for r in users.groupBy(stratum).count().collect()}
    quotas = split_quotas(sizes, ratios)
    names = sorted(sizes)
    ordinal = F.create_map(*[x for i, s in enumerate(names) for x in (F.lit(s), F.lit(i))])
    start, offsets = 0, {}
    for s in names:
        offsets[s] = start
        start += sizes[s]
    tagged = users.withColumn("_h", seeded_hash(F.col(key), seed, purpose)).withColumn(
        "_order", ordinal[F.col(stratum)].cast("bigint") * F.lit(1 << HASH_BITS) + F.col("_h")
    )
    ranked = dense_index(tagged, "_order", ["_order", key], "_pos", rows_per_bucket)
    offset_of = F.create_map(*[x for s in names for x in (F.lit(s), F.lit(offsets[s]))])
    train_of = F.create_map(*[x for s in names for x in (F.lit(s), F.lit(quotas[s][0]))])
    val_of = F.create_map(*[x for s in names for x in (F.lit(s), F.lit(quotas[s][1]))])
    pos = F.col("_pos") - offset_of[F.col(stratum)]
    split = (
        F.when(pos < train_of[F.col(stratum)], F.lit("train"))
        .when(pos < train_of[F.col(stratum)] + val_of[F.col(stratum)], F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("_h", "_order", "_pos")


def stratified_folds(users: DataFrame, key: str, stratum: str, k: int = 5, seed: int = 42,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``fold`` (0 to k - 1) to one row per user.

    Users are put in hash order stratum by stratum and dealt to the folds in turn, so fold
    sizes differ by at most one, over all users and inside each stratum.
    """
    names = sorted(r[0] for r in users.select(stratum).distinct().collect()) or [""]
    ordinal = F.create_map(*[x for i, s in enumerate(names) for x in (F.lit(s), F.lit(i).cast("bigint"))])
    placed = users.withColumn(
        "_order", ordinal[F.col(stratum)] * F.lit(1 << HASH_BITS) + seeded_hash(F.col(key), seed, "folds"))
    ranked = dense_index(placed, "_order", ["_order", key], "_pos", rows_per_bucket)
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_order", "_pos")


def sample_users(population: DataFrame, key: str, n: int, seed: int = 42, purpose: str = "sample",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Exactly min(n, size) distinct rows of ``population`` without replacement.

    The sample is the n smallest (hash, key) for this seed and purpose, so different
    purposes give independent samples and the same inputs the same sample.
    """
    distinct = population.select(key).distinct().withColumn("_h", seeded_hash(F.col(key), seed, purpose))
    ranked = dense_index(distinct, "_h", ["_h", key], "_pos", rows_per_bucket)
    return ranked.filter(F.col("_pos") < F.lit(n)).select(key)
