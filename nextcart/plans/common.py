"""Shared set-up of the jobs: typed tables and the prepared dataset of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.operators.prepare import DEFAULT_TOP_N, Prepared, prepare
from nextcart.sources.tables import BasketTables

SEED = 42
K = 10


def tables(spark: SparkSession, data_dir: str) -> BasketTables:
    return BasketTables(spark, data_dir)


def prepared(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N) -> Prepared:
    return prepare(BasketTables(spark, data_dir), top_n)


def decode_recs(recs: DataFrame, prep: Prepared) -> DataFrame:
    """(user_id, product_id, score, rank) from encoded top-k rows."""
    return (
        recs.join(prep.users, "user_idx")
        .join(F.broadcast(prep.catalog.select("item_idx", "product_id")), "item_idx")
        .select("user_id", "product_id", F.col("score").cast("double"), F.col("rank").cast("int"))
    )
