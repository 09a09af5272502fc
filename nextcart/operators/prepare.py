"""Preparation: prior lines, catalog, label baskets, vocabularies and the history matrix.

Definitions used throughout the library:

* Orders are the distinct ``order_id`` of ``basket_orders`` (stored copies collapse).
* Prior lines are ``order_products_prior`` rows of ``prior`` orders whose product
  exists in ``products``; repeated lines all count.
* The catalog is the ``top_n`` products with most prior lines, ties to the smaller
  ``product_id``; ``item_idx`` is the 0-based rank.
* A user's label basket is the set of catalog products on the lines of their
  ``train`` order(s). Users with a non-empty basket are the eval users.
* ``user_idx`` numbers eval users from 0 in ``user_id`` order.
* X, the history matrix, holds one row per distinct (eval user, catalog item) with a
  prior line; a row means 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextcart.operators.indexing import DEFAULT_ROWS_PER_BUCKET, dense_index
from nextcart.session import run_folder, task_parallelism, written
from nextcart.sources.tables import BasketTables

DEFAULT_TOP_N = 3000
#: Order lines that one task joins with their orders or users.
LINES_PER_TASK = 2_000_000


def tasks_for_lines(lines: DataFrame, lines_per_task: int = LINES_PER_TASK) -> int | None:
    """How many tasks share a stored table of order lines; None if one can hold them all.

    Order lines take so few bytes in a shuffle that Spark merges the configured partitions into
    a few large ones. It leaves a number that is given alone, so a task's memory does not grow
    with the tables.
    """
    tasks = math.ceil(lines.count() / lines_per_task)
    return max(tasks, task_parallelism(lines.sparkSession)) if tasks > 1 else None


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: stored copies of an order are identical, so keep any."""
    return orders.dropDuplicates(["order_id"])


def orders_of_set(orders: DataFrame, eval_set: str, tasks: int | None = None) -> DataFrame:
    """(order_id, user_id), one row per order of one eval set.

    The filter runs first, so it reaches the Parquet scan, and the de-duplication then
    works on two integer columns, which a hash aggregation with a map-side partial step
    handles without sorting. ``tasks`` sets how many tasks share the orders.
    """
    found = orders.filter(F.col("eval_set") == eval_set).select("order_id", "user_id")
    return distinct_orders(found.repartition(tasks, "order_id") if tasks else found)


def prior_lines(orders: DataFrame, prior: DataFrame, products: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Lines of prior orders on known products, repeats kept, with the order's user.

    No task joins many more than ``lines_per_task`` lines.
    """
    tasks = tasks_for_lines(prior, lines_per_task)
    if tasks:
        prior = prior.repartition(tasks, "order_id")
    return (
        prior.join(orders_of_set(orders, "prior", tasks), "order_id")
        .join(products.select("product_id"), "product_id", "left_semi")
    )


def product_purchase_counts(lines: DataFrame) -> DataFrame:
    """(product_id, n_purchases): prior lines per product."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_purchases"))


def top_n_catalog(lines: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """(item_idx, product_id, n_purchases) of the ``top_n`` most-bought products.

    The limit keeps at most ``top_n`` rows, so the final numbering window is bounded
    by the parameter, not by the data.
    """
    counts = product_purchase_counts(lines)
    order = [F.desc("n_purchases"), F.asc("product_id")]
    head = counts.orderBy(*order).limit(top_n)
    return head.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("item_idx"),
        "product_id",
        "n_purchases",
    )


def catalog_coverage(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """(coverage, n_catalog): share of prior lines on catalog products.

    Every catalog product has a count, so one aggregation over the per-product counts
    tagged with catalog membership yields both figures.
    """
    counts = product_purchase_counts(lines)
    tagged = counts.join(F.broadcast(catalog.select("product_id", F.lit(1).alias("_in"))), "product_id", "left")
    return tagged.agg(
        F.sum("n_purchases").alias("_all"),
        F.sum(F.when(F.col("_in").isNotNull(), F.col("n_purchases")).otherwise(0)).alias("_in_cat"),
        F.count("_in").alias("n_catalog"),
    ).select(
        F.coalesce(F.try_divide(F.col("_in_cat").cast("double"), F.col("_all")), F.lit(0.0)).alias("coverage"),
        F.col("n_catalog").cast("bigint"),
    )


def item_vocabulary(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """(item_idx, product_id, product_name); a catalog product missing from products fails."""
    names = products.select("product_id", "product_name", F.lit(True).alias("_known"))
    return (
        catalog.join(names, "product_id", "left")
        .select(
            "item_idx",
            "product_id",
            F.when(F.col("_known").isNull(), F.raise_error(F.lit("catalog product missing from products")))
            .otherwise(F.col("product_name"))
            .alias("product_name"),
        )
    )


def label_pairs(orders: DataFrame, train: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id, item_idx) of each user's train-order lines in the catalog."""
    train_orders = orders_of_set(orders, "train")
    return (
        train.select("order_id", "product_id")
        .join(train_orders, "order_id")
        .join(F.broadcast(catalog.select("product_id", "item_idx")), "product_id")
        .select("user_id", "product_id", "item_idx")
        .distinct()
    )


def label_baskets(pairs: DataFrame) -> DataFrame:
    """(user_id, products, n_products): each eval user's sorted distinct basket."""
    return pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products"),
    ).withColumn("n_products", F.size("products").cast("int"))


def user_vocabulary(pairs: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """(user_idx, user_id): eval users numbered from 0 in user_id order."""
    users = pairs.select("user_id").distinct()
    return dense_index(users, "user_id", ["user_id"], "user_idx", rows_per_bucket).select("user_idx", "user_id")


def prior_history(lines: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """(order_id, user_id, product_id): prior lines of eval users on catalog products."""
    return (
        lines.join(F.broadcast(catalog.select("product_id")), "product_id", "left_semi")
        .join(users.select("user_id"), "user_id", "left_semi")
        .select("order_id", "user_id", "product_id")
    )


def interaction_matrix(history: DataFrame, users: DataFrame, catalog: DataFrame, tasks: int | None = None) -> DataFrame:
    """X as (user_idx, item_idx): distinct encoded pairs; repeat purchases collapse.

    Purchases of other users and products are left out. ``tasks`` sets how many tasks share the users.
    """
    held = history.select("user_id", "product_id").join(
        F.broadcast(catalog.select("product_id", "item_idx")), "product_id").select("user_id", "item_idx")
    if tasks:
        held = held.repartition(tasks, "user_id")
    return held.distinct().join(users, "user_id").select("user_idx", "item_idx")


def encoded_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """(user_idx, item_idx) of label pairs."""
    return pairs.join(users, "user_id").select("user_idx", "item_idx")


def matrix_density(history: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """(n_users, n_items, nnz, density); sizes come from the vocabularies, so empty rows count."""
    tagged = (
        users.select(F.lit("u").alias("_t"))
        .unionByName(catalog.select(F.lit("i").alias("_t")))
        .unionByName(history.select(F.lit("x").alias("_t")))
    )
    sizes = tagged.agg(
        F.count(F.when(F.col("_t") == "u", 1)).alias("n_users"),
        F.count(F.when(F.col("_t") == "i", 1)).alias("n_items"),
        F.count(F.when(F.col("_t") == "x", 1)).alias("nnz"),
    )
    return sizes.select(
        "n_users",
        "n_items",
        "nnz",
        F.coalesce(
            F.try_divide(F.col("nnz").cast("double"), (F.col("n_users") * F.col("n_items")).cast("double")),
            F.lit(0.0),
        ).alias("density"),
    )


@dataclass
class Prepared:
    """The prepared dataset: every table the recommenders and metrics read."""

    lines: DataFrame          # prior lines (order_id, product_id, user_id, ...)
    catalog: DataFrame        # (item_idx, product_id, n_purchases)
    items: DataFrame          # (item_idx, product_id, product_name)
    pairs: DataFrame          # label pairs (user_id, product_id, item_idx)
    users: DataFrame          # (user_idx, user_id)
    history: DataFrame        # X: (user_idx, item_idx)
    truth: DataFrame          # encoded label pairs (user_idx, item_idx)
    _n_items: int | None = None

    @property
    def n_items(self) -> int:
        if self._n_items is None:
            self._n_items = self.catalog.count()
        return self._n_items


class PreparedTables(Prepared):
    """The prepared dataset of a folder of raw tables, each part built when it is first used.

    The catalog, the user vocabulary and X are read by several later stages. Each is written
    once below the shared checkpoint folder and read back from there, so a lost executor
    costs no rework, nothing stays cached, and another run reads the raw tables anew.
    """

    def __init__(self, tables: BasketTables, top_n: int, rows_per_bucket: int):
        self._tables, self._top_n, self._rows_per_bucket = tables, top_n, rows_per_bucket
        self._folder = run_folder(tables.spark, "prepared")

    @cached_property
    def _orders(self) -> DataFrame:
        return self._tables.table("basket_orders", ["order_id", "user_id", "eval_set"])

    @cached_property
    def _products(self) -> DataFrame:
        return self._tables.table("products", ["product_id", "product_name"])

    @cached_property
    def _prior(self) -> DataFrame:
        return self._tables.table("order_products_prior", ["order_id", "product_id"])

    @cached_property
    def lines(self) -> DataFrame:
        return prior_lines(self._orders, self._prior, self._products)

    @cached_property
    def catalog(self) -> DataFrame:
        return written(top_n_catalog(self.lines, self._top_n), self._folder, "catalog")

    @cached_property
    def items(self) -> DataFrame:
        return item_vocabulary(self.catalog, self._products)

    @cached_property
    def pairs(self) -> DataFrame:
        return label_pairs(self._orders, self._tables.table("order_products_train", ["order_id", "product_id"]), self.catalog)

    @cached_property
    def users(self) -> DataFrame:
        return written(user_vocabulary(self.pairs, self._rows_per_bucket), self._folder, "users")

    @cached_property
    def history(self) -> DataFrame:
        found = interaction_matrix(self.lines, self.users, self.catalog, tasks_for_lines(self._prior))
        return written(found, self._folder, "history")

    @cached_property
    def truth(self) -> DataFrame:
        return encoded_pairs(self.pairs, self.users)


def prepare(tables: BasketTables, top_n: int = DEFAULT_TOP_N, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Prepared:
    """The prepared dataset of raw tables; nothing runs until a part of it is used."""
    return PreparedTables(tables, top_n, rows_per_bucket)
