"""Item similarity that is kept up to date as new baskets arrive.

The model holds, for each pair of items, how many users bought both, and the pairs of user
and item that were counted. A delivery of baskets only adds pairs that are not among these,
so baskets may come in any order, in several parts, or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcart.functions.scores import cosine


def new_purchases(history: DataFrame, baskets: DataFrame) -> DataFrame:
    """The pairs (user_idx, item_idx) of the baskets that the history does not hold yet."""
    return baskets.select("user_idx", "item_idx").distinct().join(history, ["user_idx", "item_idx"], "left_anti")


def added_co_occurrence(history: DataFrame, added: DataFrame) -> DataFrame:
    """(item_idx, neighbor_idx, n_both): users who hold both items only since the added purchases.

    Only the histories of users with an added purchase are read again, and only pairs with
    an added item are formed.
    """
    held = history.join(added.select("user_idx").distinct(), "user_idx", "left_semi").select(
        "user_idx", F.col("item_idx").alias("other"), F.lit(False).alias("fresh"))
    held = held.unionByName(added.select("user_idx", F.col("item_idx").alias("other"), F.lit(True).alias("fresh")))
    there = F.struct("item_idx", F.col("other").alias("neighbor_idx"))
    back = F.struct(F.col("other").alias("item_idx"), F.col("item_idx").alias("neighbor_idx"))
    # Two added items meet from both sides, an added and an earlier one from one side only.
    pairs = added.join(held, "user_idx").select(F.explode(F.when(F.col("fresh"), F.array(there)).otherwise(F.array(there, back))).alias("pair"))
    return pairs.groupBy("pair.item_idx", "pair.neighbor_idx").agg(F.count(F.lit(1)).alias("n_both"))


def add_counts(counts: DataFrame, added: DataFrame) -> DataFrame:
    """The sum of two tables of pair counts."""
    return counts.unionByName(added).groupBy("item_idx", "neighbor_idx").agg(F.sum("n_both").alias("n_both"))


def similarity_of_counts(counts: DataFrame) -> DataFrame:
    """(item_idx, neighbor_idx, sim): the cosine of each pair; an item's pair with itself counts its buyers."""
    buyers = counts.filter("item_idx = neighbor_idx")
    own = buyers.select("item_idx", F.col("n_both").alias("n_i"))
    others = buyers.select("neighbor_idx", F.col("n_both").alias("n_j"))
    return counts.join(own, "item_idx").join(others, "neighbor_idx").select(
        F.col("item_idx").cast("int"), F.col("neighbor_idx").cast("int"), cosine(F.col("n_both"), F.col("n_i"), F.col("n_j")).alias("sim"))
