"""Distributed 0-based row numbers.

A window with no partition key runs in one task, which does not scale. Instead the
rows are cut into buckets by approximate quantiles of a numeric sort key, each bucket
is counted, the cumulative counts are broadcast (one row per bucket) and each row gets
its bucket's offset plus its row number inside the bucket. Rows that share a key value
always share a bucket, so the numbering equals a global ``row_number`` over the same
order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def _order_cols(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def dense_index(
    df: DataFrame,
    bucket_key: str,
    order_by: list[str | Column],
    index_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``index_col`` = 0-based position of each row in ``order_by`` order.

    ``bucket_key`` is a numeric column that ``order_by`` sorts on first (ascending).
    Runs one count, and with more than one bucket one quantile pass, eagerly.
    """
    n = df.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    if n_buckets == 1:
        # A bounded number of rows: one window is cheaper than the bucket machinery.
        w = Window.orderBy(*_order_cols(order_by))
        return df.withColumn(index_col, (F.row_number().over(w) - 1).cast("int" if n < 2**31 else "bigint"))

    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(df.approxQuantile(bucket_key, probs, 1.0 / (4 * n_buckets))))
    bound_arr = F.array(*[F.lit(b) for b in bounds])
    bucketed = df.withColumn(
        "_bucket", F.size(F.filter(bound_arr, lambda b: b <= F.col(bucket_key)))
    )
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    w = Window.partitionBy("_bucket").orderBy(*_order_cols(order_by))
    out_type = "int" if n < 2**31 else "bigint"
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(index_col, (F.col("_offset") + F.row_number().over(w) - 1).cast(out_type))
        .drop("_bucket", "_offset")
    )
