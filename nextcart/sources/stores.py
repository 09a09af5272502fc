"""Persisted datasets and models as Parquet tables plus JSON parameter metadata.

A prepared dataset is four tables (user and item vocabularies, history X and split
pairs partitioned by split). A model is a set of named tables and a parameter document.
Writes always overwrite, so a rerun after a stop never duplicates rows. Everything is
written and read through Spark, so the folders may live on any shared file system.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.session import join_path

PREPARED_SCHEMAS = {
    "users": T.StructType([T.StructField("user_idx", T.IntegerType()), T.StructField("user_id", T.LongType())]),
    "items": T.StructType([
        T.StructField("item_idx", T.IntegerType()), T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
    ]),
    "history": T.StructType([T.StructField("user_idx", T.IntegerType()), T.StructField("item_idx", T.IntegerType())]),
    "pairs": T.StructType([
        T.StructField("user_idx", T.IntegerType()), T.StructField("item_idx", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]),
}


@dataclass
class PreparedStore:
    """The prepared dataset as stored: vocabularies, history and split pairs."""

    users: DataFrame
    items: DataFrame
    history: DataFrame
    pairs: DataFrame

    @property
    def catalog(self) -> DataFrame:
        return self.items.select("item_idx", "product_id")

    def truth(self, split: str | None = None) -> DataFrame:
        pairs = self.pairs if split is None else self.pairs.filter(F.col("split") == split)
        return pairs.select("user_idx", "item_idx")

    def split_users(self, split: str) -> DataFrame:
        return self.pairs.filter(F.col("split") == split).select("user_idx").distinct()

    def tables(self) -> dict[str, DataFrame]:
        return {"users": self.users, "items": self.items, "history": self.history, "pairs": self.pairs}


@dataclass
class Model:
    """A fitted recommender: its kind, its tables and its tuned parameters."""

    kind: str
    tables: dict[str, DataFrame]
    params: dict


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def save_prepared(store: PreparedStore, folder: str) -> None:
    for name, df in store.tables().items():
        writer = _conform(df, PREPARED_SCHEMAS[name]).write.mode("overwrite")
        if name == "pairs":
            writer = writer.partitionBy("split")
        writer.parquet(join_path(folder, name))


def load_prepared(spark: SparkSession, folder: str) -> PreparedStore:
    tables = {}
    for name, schema in PREPARED_SCHEMAS.items():
        tables[name] = _conform(spark.read.parquet(join_path(folder, name)), schema)
    return PreparedStore(**tables)


def write_params(spark: SparkSession, params: dict, path: str) -> None:
    """One JSON document in a single text file under ``path`` (overwritten)."""
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_params(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads("".join(r["value"] for r in rows))


def save_model(spark: SparkSession, folder: str, kind: str, tables: dict[str, DataFrame], params: dict) -> None:
    """Write a model's tables as Parquet and its kind and parameters as metadata."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(join_path(folder, name))
    write_params(spark, {"kind": kind, "tables": sorted(tables), "params": params}, join_path(folder, "metadata"))


def save(spark: SparkSession, folder: str, model: Model) -> None:
    save_model(spark, folder, model.kind, model.tables, model.params)


def load_model(spark: SparkSession, folder: str) -> tuple[str, dict[str, DataFrame], dict]:
    meta = read_params(spark, join_path(folder, "metadata"))
    tables = {name: spark.read.parquet(join_path(folder, name)) for name in meta["tables"]}
    return meta["kind"], tables, meta["params"]
