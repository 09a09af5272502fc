"""Ingest raw basket tables: typed read, validation, typed write and a quarantine.

Rules: a row is set aside when a required column is null (an id of a line; order_id,
user_id, eval_set or order_number of an order; the key of a lookup table), when
eval_set is not exactly 'prior', 'train' or 'test', or when a line's order or product
is unknown. Every other row is written unchanged, repeats included. Output folders are
overwritten, so a rerun after a stop replaces rather than appends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nextcart.session import join_path
from nextcart.sources.tables import BASKET_TABLES, RAW_SCHEMAS, BasketTables

EVAL_SETS = ["prior", "train", "test"]
REQUIRED = {
    "aisles": ["aisle_id"],
    "departments": ["department_id"],
    "products": ["product_id"],
    "basket_orders": ["order_id", "user_id", "eval_set", "order_number"],
    "order_products_prior": ["order_id", "product_id"],
    "order_products_train": ["order_id", "product_id"],
}


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, text in checks:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr if expr is not None else F.lit(None).cast("string")


def tag_rows(name: str, df: DataFrame, tables: BasketTables) -> DataFrame:
    """Add ``reason`` (null for a valid row) to one raw table."""
    checks = [(F.col(c).isNull(), f"{c} is null") for c in REQUIRED[name]]
    if name == "basket_orders":
        checks.append((~F.col("eval_set").isin(EVAL_SETS), "eval_set is not prior, train or test"))
    if name.startswith("order_products_"):
        known_orders = tables.table("basket_orders", ["order_id"]).filter(F.col("order_id").isNotNull()).distinct() \
            .withColumn("_order_known", F.lit(True))
        known_products = tables.table("products", ["product_id"]).filter(F.col("product_id").isNotNull()).distinct() \
            .withColumn("_product_known", F.lit(True))
        df = df.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
        checks.append((F.col("_order_known").isNull(), "order_id not in basket_orders"))
        checks.append((F.col("_product_known").isNull(), "product_id not in products"))
    columns = [f.name for f in RAW_SCHEMAS[name].fields]
    return df.select(*columns, _first_reason(checks).alias("reason"))


def ingest_basket_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed tables to ``out_dir/tables`` and set-aside rows to ``out_dir/quarantine``.

    Returns (table_name, n_read, n_written, n_quarantined) with n_read = n_written + n_quarantined.
    """
    tables = BasketTables(spark, data_dir)
    rows = []
    for name in BASKET_TABLES:
        tagged = tag_rows(name, tables.table(name), tables)
        valid, counts = F.col("reason").isNull(), []
        for part, folder in ((tagged.filter(valid).drop("reason"), "tables"), (tagged.filter(~valid), "quarantine")):
            written = Observation()  # counts the rows on their way to the files
            part.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(join_path(out_dir, folder, name))
            counts.append(written.get["n"])
        rows.append((name, sum(counts), *counts))
    return spark.createDataFrame(rows, "table_name string, n_read bigint, n_written bigint, n_quarantined bigint")


def quarantine_reasons(spark: SparkSession, out_dir: str) -> DataFrame:
    """(table_name, reason, n) over the quarantine written by ``ingest_basket_tables``."""
    frames = [
        spark.read.parquet(join_path(out_dir, "quarantine", name)).groupBy("reason").count()
        .select(F.lit(name).alias("table_name"), "reason", F.col("count").alias("n"))
        for name in BASKET_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
