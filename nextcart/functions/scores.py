"""Fixed-point similarity and ranking helpers.

Floating-point sums depend on the order rows arrive in, which can flip near-ties
between runs. Similarities are therefore also carried as integers,
``floor(sim * 1e9 + 0.5)``; sums of those are exact in any order, ranks are taken on
them, and they are divided back only for output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1_000_000_000


def cosine(shared: Column, norm_a: Column, norm_b: Column) -> Column:
    """shared / sqrt(norm_a * norm_b) as a double; counts multiply as bigint."""
    return shared / F.sqrt(norm_a.cast("bigint") * norm_b.cast("bigint"))


def to_fixed(value: Column) -> Column:
    """The fixed-point integer of a non-negative similarity."""
    return F.floor(value * F.lit(float(SCALE)) + F.lit(0.5)).cast("bigint")


def from_fixed(value: Column) -> Column:
    return value.cast("double") / F.lit(float(SCALE))


def ideal_dcg(n_relevant: Column, k: int) -> Column:
    """Sum of 1/log2(r + 1) over ranks r = 1..min(n_relevant, k)."""
    upper = F.least(n_relevant.cast("int"), F.lit(k))
    return F.when(upper <= 0, F.lit(0.0)).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), upper),
            F.lit(0.0),
            lambda acc, r: acc + F.lit(1.0) / F.log2(r.cast("double") + F.lit(1.0)),
        )
    )


def ideal_dcg_value(n_relevant: int, k: int) -> float:
    return sum(1.0 / math.log2(r + 1) for r in range(1, min(n_relevant, k) + 1))
