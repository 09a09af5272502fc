"""Popularity baseline: the catalog ranked by distinct eval-user buyers in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def popularity_ranking(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """(rank, item_idx, n_buyers) over the whole catalog, items nobody bought at the end.

    The numbering window runs over catalog-sized input only.
    """
    buyers = history.groupBy("item_idx").agg(F.count(F.lit(1)).alias("n_buyers"))
    ranked = catalog.select("item_idx").join(buyers, "item_idx", "left").fillna({"n_buyers": 0})
    w = Window.orderBy(F.desc("n_buyers"), F.asc("item_idx"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("item_idx").cast("int"),
        F.col("n_buyers").cast("bigint"),
    )


def popularity_top_k(ranking: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(rank, product_id, product_name, n_buyers) of the first k ranks (fewer if the catalog is smaller)."""
    return ranking.filter(F.col("rank") <= F.lit(k)).join(F.broadcast(items), "item_idx").select(
        "rank", "product_id", "product_name", "n_buyers"
    )


def top_list(ranking: DataFrame, k: int) -> list[tuple[int, int, int]]:
    """The first k (rank, item_idx, n_buyers) rows; k bounds what reaches the driver."""
    rows = ranking.filter(F.col("rank") <= F.lit(k)).orderBy("rank").collect()
    return [(r["rank"], r["item_idx"], r["n_buyers"]) for r in rows]


def list_column(entries: list[tuple[int, int, float]]) -> F.Column:
    """A literal array<struct<rank, item_idx, score>> for a bounded list."""
    return F.array(*[
        F.struct(F.lit(rank).cast("int").alias("rank"), F.lit(item).cast("int").alias("item_idx"),
                 F.lit(float(score)).alias("score"))
        for rank, item, score in entries
    ]) if entries else F.array().cast("array<struct<rank:int,item_idx:int,score:double>>")


def popularity_recommend(users: DataFrame, ranking: DataFrame, k: int, user_col: str = "user_idx",
                         zero_scores: bool = False, depth_col: str | None = None) -> DataFrame:
    """(user, item_idx, score, rank): the same top-k list for every user, cut to ``depth_col`` if given.

    The list is hoisted: k rows are read once and attached to each user as a literal,
    with no join. Scores are the buyer counts, or 0.0 for the cold-start fallback.
    """
    top = [(r, i, 0.0 if zero_scores else float(n)) for r, i, n in top_list(ranking, k)]
    entries = list_column(top)
    if depth_col:
        entries = F.slice(entries, F.lit(1), F.least(F.col(depth_col), F.lit(len(top))).cast("int"))
    return users.select(user_col, F.explode(entries).alias("e")).select(
        user_col, F.col("e.item_idx").alias("item_idx"), F.col("e.score").alias("score"), F.col("e.rank").alias("rank")
    )
