"""Table profiling: shapes, missing cells, whole-row repeats, summaries and fingerprints.

Every profile is one aggregation pass per table; results are long tables with one row
per table or column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_COLUMNS = ["count", "mean", "std", "min", "q1", "median", "q3", "max"]


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    dt = df.schema[name].dataType
    return (col.isNull() | F.isnan(col)) if _is_float(dt) else col.isNull()


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """(table_name, n_rows, n_cols, dtypes) of one table; dtypes as 'column:type'."""
    dtypes = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.lit(len(dtypes)).cast("int").alias("n_cols"),
        F.array(*[F.lit(d) for d in dtypes]).alias("dtypes"),
    )


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, n_null): null or NaN cells per column, zeros included."""
    aggs = [F.sum(_missing(df, c).cast("bigint")).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).alias("n_null"))
                            for c in df.columns])).alias("e")
    )
    return long.select(F.lit(name).alias("table_name"), "e.column_name", F.col("e.n_null").cast("bigint").alias("n_null"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """(n_duplicates): rows minus distinct rows; nulls equal nulls and NaN equals NaN.

    Grouping on every column is a hash aggregation with a map-side partial step, so
    repeated rows collapse before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """(table_name, n_rows, n_cols, n_null_cells, n_duplicate_rows) of one table.

    One grouping on every column gives all four figures: each group's size counts its
    rows, its repeats (size - 1) and its missing cells (size x missing cells of the row).
    """
    n_missing = reduce(lambda a, b: a + b, [_missing(df, c).cast("bigint") for c in df.columns])
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).select("_n", n_missing.alias("_miss"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_n") * F.col("_miss")), F.lit(0)).cast("bigint").alias("n_null_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_duplicate_rows"),
    ).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"),
        "n_null_cells", "n_duplicate_rows",
    )


def summary_aggs(value: Column) -> list[Column]:
    """count, mean, sample std, min, exact interpolated quartiles and max of ``value``.

    ``percentile`` is exact with linear interpolation at position (n-1)p; it keeps a
    map of distinct values and their counts, small for count-like measures.
    """
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        q[0].alias("q1"),
        q[1].alias("median"),
        q[2].alias("q3"),
        F.max(value).cast("double").alias("max"),
    ]


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: count, mean, std, min, q1, median, q3, max; null and NaN skipped.

    One scan: the columns are unpivoted to (column_name, value) and grouped by name. A
    column with no values still gets a row (count 0, the rest null).
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                            for c in columns])).alias("e")
    ).select("e.column_name", "e.value").filter(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = long.groupBy("column_name").agg(*summary_aggs(F.col("value")))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    out = names.join(F.broadcast(stats), "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in SUMMARY_COLUMNS[1:]],
    )


def describe_categorical(df: DataFrame, column: str) -> DataFrame:
    """(column_name, count, n_unique, top, freq); nulls skipped, ties to the smaller value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("n_unique"),
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    ).select(F.lit(column).alias("column_name"), "count", "n_unique", "top", "freq")


def fingerprint(name: str, df: DataFrame) -> DataFrame:
    """(table_name, n_rows, digest): an order-independent digest of all rows and columns.

    Each row is encoded as JSON with nulls kept (so null and '' differ), hashed with
    SHA-256, and four 60-bit slices of the hash are summed over the table as decimals.
    Sums do not depend on row order or partitioning, and each repeated row adds again.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    h = F.sha2(row, 256)
    slices = [F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("decimal(28,0)") for i in range(4)]
    sums = df.select(*[s.alias(f"_s{i}") for i, s in enumerate(slices)]).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(4)]
    )
    return sums.select(
        F.lit(name).alias("table_name"),
        F.col("n_rows").cast("bigint"),
        F.sha2(
            F.concat_ws(":", F.col("n_rows").cast("string"),
                        *[F.coalesce(F.col(f"_s{i}").cast("string"), F.lit("0")) for i in range(4)]),
            256,
        ).alias("digest"),
    )
