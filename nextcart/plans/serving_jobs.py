"""Batch serving jobs: answer the request table from the item-based model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextcart.operators import item_cf, popularity, serving
from nextcart.plans.common import K, prepared
from nextcart.plans.oracle_sql import ITEM_CF_RECS_CTES, PREPARED_CTES, SIMILARITY_CTES, with_ctes
from nextcart.plans.recommender_jobs import POPULARITY_CTES
from nextcart.session import join_path, run_folder
from nextcart.sources.tables import BasketTables
from nextcart.streaming import requests as requests_stream


def serve_recommendations(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Top-k product lists for every requested user, popular list for unknown users."""
    prep = prepared(spark, data_dir)
    requests = BasketTables(spark, data_dir).table("rec_requests", ["user_id"])
    return serving.recommend(spark, requests, prep, item_cf.item_cosine(prep.history), k)


SERVING_CTES = with_ctes(PREPARED_CTES, SIMILARITY_CTES, ITEM_CF_RECS_CTES, POPULARITY_CTES) + """,
req AS (SELECT DISTINCT user_id FROM rec_requests),
cold AS (
  SELECT r.user_id, p.product_id, 0.0 AS score, p.rank FROM req r, pop p
  WHERE p.rank <= 10 AND r.user_id NOT IN (SELECT user_id FROM users))
"""

SERVE_RECOMMENDATIONS_SQL = SERVING_CTES + """
SELECT u.user_id, c.product_id, i.score, i.rank
FROM item_recs i JOIN users u ON i.user_idx = u.user_idx JOIN catalog c ON i.item_idx = c.item_idx
WHERE u.user_id IN (SELECT user_id FROM req)
UNION ALL
SELECT * FROM cold
"""


def cold_start_fallback(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The popular top-k at score 0.0 for every requested user who is not an eval user."""
    prep = prepared(spark, data_dir)
    requests = BasketTables(spark, data_dir).table("rec_requests", ["user_id"])
    ranking = popularity.popularity_ranking(prep.history, prep.catalog)
    return serving.cold_start_fallback(requests, prep, ranking, k)


COLD_START_FALLBACK_SQL = SERVING_CTES + "SELECT * FROM cold"


def serve_filtered_requests(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Answer each request with its own length, exclusions and minimum score; reject invalid ones.

    Rejected requests are written with their reason as Parquet to ``rejected_dir``
    (by default a new folder below the session's checkpoint root).
    """
    prep = prepared(spark, data_dir)
    requests = BasketTables(spark, data_dir).table("rec_requests")
    answers, rejected = serving.serve_filtered(spark, requests, prep, item_cf.item_cosine(prep.history))
    target = rejected_dir or join_path(run_folder(spark, "serving"), "rejected_requests")
    rejected.write.mode("overwrite").parquet(target)
    return answers


SERVE_FILTERED_REQUESTS_SQL = with_ctes(PREPARED_CTES, SIMILARITY_CTES, POPULARITY_CTES) + """,
norm AS (
  SELECT DISTINCT user_id, CAST(coalesce(top_k, 5) AS INTEGER) AS top_k,
         CAST(coalesce(min_score_threshold, 0.0) AS DOUBLE) AS min_score_threshold,
         coalesce(list_sort(list_distinct(list_filter(exclude_items, lambda x: x IS NOT NULL))), []::BIGINT[]) AS exclude_items
  FROM rec_requests),
valid AS (SELECT * FROM norm WHERE user_id > 0 AND top_k BETWEEN 1 AND 100 AND min_score_threshold BETWEEN 0 AND 1),
item_scores AS (
  SELECT h.user_idx, s.neighbor_idx AS item_idx, sum(s.sim_fp) AS score_fp
  FROM history h JOIN sim s ON h.item_idx = s.item_idx GROUP BY 1, 2),
full_scores AS (
  SELECT u.user_idx, u.user_id, c.item_idx, c.product_id, coalesce(s.score_fp, 0) AS score_fp
  FROM users u CROSS JOIN catalog c LEFT JOIN item_scores s ON s.user_idx = u.user_idx AND s.item_idx = c.item_idx
  WHERE u.user_id IN (SELECT user_id FROM valid)),
cands AS (
  SELECT user_id, product_id, score_fp / 1e9 AS score,
         row_number() OVER (PARTITION BY user_id ORDER BY score_fp DESC, item_idx) AS pos FROM full_scores
  UNION ALL
  SELECT v.user_id, p.product_id, 0.0 AS score, p.rank AS pos
  FROM (SELECT DISTINCT user_id FROM valid WHERE user_id NOT IN (SELECT user_id FROM users)) v, pop p),
kept AS (
  SELECT v.user_id, v.top_k, v.min_score_threshold, v.exclude_items, c.product_id, c.score,
         CAST(row_number() OVER (PARTITION BY v.user_id, v.top_k, v.min_score_threshold, v.exclude_items ORDER BY c.pos) AS INTEGER) AS rank
  FROM valid v JOIN cands c ON v.user_id = c.user_id
  WHERE NOT list_contains(v.exclude_items, c.product_id) AND c.score >= v.min_score_threshold)
SELECT * FROM kept WHERE rank <= top_k
"""


def serve_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the request table as a stream, by micro-batch, and return every answer written.

    The item-based model is built from the data folder once; the stream reads the
    folder's ``rec_requests*.parquet`` files, processes what is present and stops. The answers equal those of
    ``serve_filtered_requests`` for the same requests.
    """
    prep = prepared(spark, data_dir)
    model = requests_stream.ServingModel.of(prep, item_cf.item_cosine(prep.history))
    out = out_dir or run_folder(spark, "request-stream")
    stream = requests_stream.read_request_stream(spark, join_path(data_dir, "rec_requests*.parquet"))
    query = requests_stream.start_request_stream(spark, stream, model, out,
                                                 checkpoint_dir=join_path(out, "checkpoint"), available_now=True)
    query.awaitTermination()
    return requests_stream.read_answers(spark, out).drop("batch_id")
