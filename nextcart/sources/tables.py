"""Raw basket tables: declared schemas and typed, projected reads.

Each raw table is read by column name and cast to its declared type, so a file whose
columns come in another order, or with a narrower integer width, still binds correctly.
Parquet readers prune unread columns at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.session import join_path

# Declared column types of the six raw basket tables and the request table.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "aisles": T.StructType([
        T.StructField("aisle_id", T.LongType()),
        T.StructField("aisle", T.StringType()),
    ]),
    "departments": T.StructType([
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("department_id", T.LongType()),
    ]),
    "basket_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.ShortType()),
        T.StructField("order_dow", T.ByteType()),
        T.StructField("order_hour_of_day", T.ByteType()),
        T.StructField("days_since_prior_order", T.FloatType()),
    ]),
    "order_products_prior": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.ShortType()),
        T.StructField("reordered", T.ByteType()),
    ]),
    "order_products_train": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.ShortType()),
        T.StructField("reordered", T.ByteType()),
    ]),
    "rec_requests": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("exclude_items", T.ArrayType(T.LongType())),
        T.StructField("min_score_threshold", T.DoubleType()),
    ]),
}

# The six tables the profiling and preparation stages read.
BASKET_TABLES = (
    "aisles",
    "departments",
    "products",
    "basket_orders",
    "order_products_prior",
    "order_products_train",
)


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def check_columns(df: DataFrame, name: str) -> None:
    """Raise when a stored table lacks a declared column."""
    declared = [f.name for f in RAW_SCHEMAS[name].fields]
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}; has {df.columns}")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its declared types, binding columns by name.

    With ``columns`` only those are read (the scan's ReadSchema shrinks accordingly).
    """
    schema = RAW_SCHEMAS[name]
    raw = spark.read.parquet(table_path(data_dir, name))
    check_columns(raw, name)
    wanted = columns or [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(*[F.col(c).cast(types[c]).alias(c) for c in wanted])


def scan_projected(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read only the named columns of a raw table, with declared types."""
    return read_table(spark, data_dir, name, columns)


@dataclass(frozen=True)
class BasketTables:
    """Lazily typed handles on the raw tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    @property
    def aisles(self) -> DataFrame:
        return self.table("aisles")

    @property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("basket_orders")

    @property
    def prior(self) -> DataFrame:
        return self.table("order_products_prior")

    @property
    def train(self) -> DataFrame:
        return self.table("order_products_train")

    @property
    def requests(self) -> DataFrame:
        return self.table("rec_requests")

    def raw(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in BASKET_TABLES}
