"""What the text operators share: table reads, written intermediates, word splitting."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.session import join_path, run_folder, ship_package

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
#: Rows with one key that are too many to be brought together.
LARGE_GROUP = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder; ships the package first, as most operators run Python tasks."""
    ship_package(spark)
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below a run's shared folder and read it back, which cuts its lineage."""
    path = join_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the shared checkpoint folder."""
    return run_folder(spark, name)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join rows to a table with one row per key, whose column ``size`` tells how many rows have that key.

    Keys of many rows are copied to every task instead of being gathered in one. There is at
    most one of these for every LARGE_GROUP rows, which bounds the copied table.
    """
    large = F.broadcast(groups.filter(F.col(size) > LARGE_GROUP))
    rest = rows.join(large.select(key), key, "left_anti").join(groups.filter(F.col(size) <= LARGE_GROUP), key)
    return rest.unionByName(rows.join(large, key))


def named(columns: list[str]) -> list[Column]:
    """Columns by their names, whatever characters these hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in columns]


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def struct_array(columns: list[tuple[str, pa.DataType, list]]) -> pa.StructArray:
    """A struct column from (field name, type, values)."""
    return pa.StructArray.from_arrays([pa.array(v, t) for _, t, v in columns], [n for n, _, _ in columns])
