"""Portable seeded hashing.

Sampling and splitting rank rows by a hash of (seed, purpose, key) instead of ``rand()``,
so a result is the same on every run, on any partitioning, and in any engine that has
MD5: the value is the first 15 hex digits of ``md5("seed:purpose:key")`` read as a
60-bit non-negative integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(key: Column | str, seed: int, purpose: str) -> Column:
    """A 60-bit non-negative bigint hash of ``key`` for this seed and purpose."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash_sql(key_sql: str, seed: int, purpose: str) -> str:
    """The same hash written for DuckDB, for oracles."""
    return (
        f"('0x' || substr(md5(concat_ws(':', '{seed}', '{purpose}', cast({key_sql} as varchar))), 1, 15))::bigint"
    )
