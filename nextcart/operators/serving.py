"""Batch serving: answer tables of recommendation requests.

Known users (in the user vocabulary) are scored with the item-based model; any other
user, including one with history but no label basket, gets the popular list at score
0.0. Filtered requests carry their own list length, excluded products and minimum score:
exclusions and the threshold apply before the cut, so lists may be short or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.operators import item_cf, popularity
from nextcart.operators.prepare import Prepared

DEFAULT_TOP_K = 5
MAX_TOP_K = 100
DEFAULT_MIN_SCORE = 0.0


def _decode(recs: DataFrame, prep: Prepared) -> DataFrame:
    return recs.join(prep.users, "user_idx").join(
        F.broadcast(prep.catalog.select("item_idx", "product_id")), "item_idx"
    )


def cold_start_fallback(requested: DataFrame, prep: Prepared, ranking: DataFrame, k: int) -> DataFrame:
    """(user_id, product_id, score, rank): the popular top k at score 0.0 for unknown users."""
    unknown = requested.select("user_id").distinct().join(prep.users, "user_id", "left_anti")
    recs = popularity.popularity_recommend(unknown, ranking, k, user_col="user_id", zero_scores=True)
    return recs.join(F.broadcast(prep.catalog.select("item_idx", "product_id")), "item_idx").select(
        "user_id", "product_id", F.col("score").cast("double"), F.col("rank").cast("int")
    )


def recommend(spark: SparkSession, requested: DataFrame, prep: Prepared, similarity: DataFrame, k: int,
              ranking: DataFrame | None = None) -> DataFrame:
    """(user_id, product_id, score, rank) for every distinct requested user."""
    distinct = requested.select("user_id").distinct()
    known = distinct.join(prep.users, "user_id")
    recs = item_cf.item_cf_recommend(spark, known.select("user_idx"), prep.history, similarity, prep.n_items, k)
    served = _decode(recs, prep).select("user_id", "product_id", "score", "rank")
    ranking = ranking if ranking is not None else popularity.popularity_ranking(prep.history, prep.catalog)
    return served.unionByName(cold_start_fallback(distinct, prep, ranking, k))


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, clean exclusion lists and tag each request with a rejection reason (or null)."""
    top_k = F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K)).cast("int")
    thr = F.coalesce(F.col("min_score_threshold"), F.lit(DEFAULT_MIN_SCORE)).cast("double")
    excl = F.coalesce(
        F.array_sort(F.array_distinct(F.filter(F.col("exclude_items"), lambda x: x.isNotNull()))),
        F.array().cast("array<bigint>"),
    )
    out = requests.select("user_id", top_k.alias("top_k"), thr.alias("min_score_threshold"), excl.alias("exclude_items"))
    reason = (
        F.when(F.col("user_id").isNull() | (F.col("user_id") <= 0), F.lit("user_id must be positive"))
        .when((F.col("top_k") < 1) | (F.col("top_k") > MAX_TOP_K), F.lit(f"top_k must be within 1..{MAX_TOP_K}"))
        .when(F.isnan("min_score_threshold") | (F.col("min_score_threshold") < 0) | (F.col("min_score_threshold") > 1),
              F.lit("min_score_threshold must be within 0..1"))
    )
    return out.withColumn("reason", reason)


def serve_filtered(spark: SparkSession, requests: DataFrame, prep: Prepared, similarity: DataFrame,
                   ranking: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Answer valid requests and return (answers, rejected).

    Each user needs at most max(top_k + excluded) candidates over their requests, so the
    model emits exactly that depth per user; the filters and the final cut then run per
    request with a window over those candidates.
    """
    tagged = normalise_requests(requests)
    rejected = tagged.filter(F.col("reason").isNotNull())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").distinct()
    n_items = prep.n_items
    depth = F.least(F.col("top_k") + F.size("exclude_items"), F.lit(n_items))
    per_user = valid.groupBy("user_id").agg(F.max(depth).alias("depth"))

    known = per_user.join(prep.users, "user_id")
    max_depth = known.agg(F.max("depth")).first()[0] or 0
    scored = item_cf.item_cf_recommend(spark, known.select("user_idx", "depth"), prep.history, similarity, n_items,
                                       max(max_depth, 1), depth_col="depth")
    known_cands = scored.join(prep.users, "user_idx").select(
        "user_id", "item_idx", "score", F.col("rank").alias("pos")
    )

    ranking = ranking if ranking is not None else popularity.popularity_ranking(prep.history, prep.catalog)
    unknown = per_user.join(prep.users, "user_id", "left_anti")
    unknown_depth = unknown.agg(F.max("depth")).first()[0] or 0
    cold = popularity.popularity_recommend(unknown, ranking, unknown_depth, user_col="user_id", zero_scores=True,
                                           depth_col="depth")
    cold_cands = cold.select("user_id", "item_idx", "score", F.col("rank").alias("pos"))

    cands = known_cands.unionByName(cold_cands).join(
        F.broadcast(prep.catalog.select("item_idx", "product_id")), "item_idx"
    )
    joined = valid.join(cands, "user_id").filter(
        ~F.array_contains(F.col("exclude_items"), F.col("product_id")) & (F.col("score") >= F.col("min_score_threshold"))
    )
    w = Window.partitionBy("user_id", "top_k", "min_score_threshold", "exclude_items").orderBy("pos")
    answers = joined.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= F.col("top_k"))
    return (
        answers.select("user_id", "top_k", "min_score_threshold", "exclude_items", "product_id", "score", "rank"),
        rejected,
    )
