"""Offline evaluation jobs: ranking metrics, error analysis, tuning grids and model comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.operators import baskets, item_cf, metrics, popularity, user_cf
from nextcart.operators.prepare import Prepared
from nextcart.plans.common import K, prepared
from nextcart.plans.oracle_sql import ITEM_CF_RECS_CTES, METRIC_CTES, PREPARED_CTES, SIMILARITY_CTES, with_ctes
from nextcart.plans.recommender_jobs import POPULARITY_CTES, USER_CF_NEIGHBORS, USER_CF_RECS_CTES, user_knn_ctes
from nextcart.session import run_folder, written
from nextcart.sources.tables import BasketTables

TRUNCATION_LEVELS = [50, 100, 300, 3000]
NEIGHBOR_COUNTS = [5, 10, 20, 30, 50]
MODELS = ["popularity", "item_based_cf", "user_based_cf"]
CHALLENGER = "user_based_cf"


def item_cf_recs(spark: SparkSession, prep: Prepared, k: int = K) -> DataFrame:
    sim = item_cf.item_cosine(prep.history)
    return item_cf.item_cf_recommend(spark, prep.users, prep.history, sim, prep.n_items, k)


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, NDCG and AP at 10 of each eval user's item-CF list."""
    prep = prepared(spark, data_dir)
    per = metrics.per_user_metrics(item_cf_recs(spark, prep), prep.truth, K)
    return per.join(prep.users, "user_idx").select("user_id", "precision_at_k", "recall_at_k", "ndcg_at_k", "ap_at_k")


ITEM_CF_METRIC_PREFIX = with_ctes(PREPARED_CTES, SIMILARITY_CTES, ITEM_CF_RECS_CTES, METRIC_CTES)

RANKING_METRICS_PER_USER_SQL = ITEM_CF_METRIC_PREFIX + """
SELECT u.user_id, p.precision_at_k, p.recall_at_k, p.ndcg_at_k, p.ap_at_k
FROM per_user p JOIN users u ON p.user_idx = u.user_idx
"""


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision, recall, NDCG and MAP at 10 of item CF over the eval users."""
    prep = prepared(spark, data_dir)
    return metrics.evaluate_recommendations(item_cf_recs(spark, prep), prep.truth, K).select(
        "n_users", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k"
    )


EVALUATE_RECOMMENDATIONS_SQL = ITEM_CF_METRIC_PREFIX + """
SELECT count(*) AS n_users, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(ndcg_at_k) AS ndcg_at_k, avg(ap_at_k) AS map_at_k FROM per_user
"""


def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eval users whose item-CF top 10 holds an item of their basket."""
    prep = prepared(spark, data_dir)
    return metrics.hit_rate_at_k(item_cf_recs(spark, prep), prep.truth, K)


HIT_RATE_AT_K_SQL = ITEM_CF_METRIC_PREFIX + """
SELECT coalesce(avg(CASE WHEN n_hits > 0 THEN 1.0 ELSE 0.0 END), 0.0) AS hit_rate, count(*) AS n_users FROM per_user
"""


def coverage_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalog that appears in some eval user's item-CF top 10."""
    prep = prepared(spark, data_dir)
    return metrics.coverage_at_k(item_cf_recs(spark, prep), prep.n_items, K)


COVERAGE_AT_K_SQL = with_ctes(PREPARED_CTES, SIMILARITY_CTES, ITEM_CF_RECS_CTES) + """
SELECT count(DISTINCT item_idx) AS n_distinct,
       coalesce(count(DISTINCT item_idx) / nullif((SELECT count(*) FROM catalog), 0), 0.0) AS coverage
FROM item_recs
"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ranking metrics and hit rate of item CF per user segment."""
    prep = prepared(spark, data_dir)
    per = metrics.per_user_metrics(item_cf_recs(spark, prep), prep.truth, K)
    per_user = baskets.orders_per_user(BasketTables(spark, data_dir).table("basket_orders", ["order_id", "user_id"]))
    seg = baskets.segment_users(per_user).join(prep.users, "user_id").select("user_idx", "segment")
    out = metrics.mean_metrics(per.join(seg, "user_idx"), "segment")
    return out.select("segment", "n_users", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k",
                      F.col("hit_rate_at_k").alias("hit_rate"))


METRICS_BY_SEGMENT_SQL = ITEM_CF_METRIC_PREFIX + """,
per_u AS (SELECT user_id, count(DISTINCT order_id) AS n_orders FROM basket_orders GROUP BY user_id),
seg AS (SELECT u.user_idx,
          CASE WHEN p.n_orders <= 3 THEN 'ocasional' WHEN p.n_orders <= 10 THEN 'regular' ELSE 'super_user' END AS segment
        FROM per_u p JOIN users u ON p.user_id = u.user_id)
SELECT s.segment, count(*) AS n_users, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(ndcg_at_k) AS ndcg_at_k, avg(ap_at_k) AS map_at_k,
       avg(CASE WHEN n_hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM per_user p JOIN seg s ON p.user_idx = s.user_idx GROUP BY s.segment
"""


def recommendations_by_popularity_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How item-CF recommendations and hits spread over catalog popularity deciles."""
    prep = prepared(spark, data_dir)
    n_items = prep.n_items
    decile = (F.floor(F.col("item_idx") * 10 / F.lit(max(n_items, 1))) + 1).cast("int")
    items = prep.catalog.select("item_idx", decile.alias("decile"))
    recs = item_cf_recs(spark, prep).filter(F.col("rank") <= K).select("user_idx", "item_idx")
    hits = prep.truth.withColumn("_hit", F.lit(1))
    tagged = recs.join(hits, ["user_idx", "item_idx"], "left").join(F.broadcast(items), "item_idx")
    counts = tagged.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_recommended"), F.count("_hit").alias("n_hits")
    )
    sizes = items.groupBy("decile").agg(F.count(F.lit(1)).alias("n_items"))
    return sizes.join(counts, "decile", "left").select(
        "decile", "n_items",
        F.coalesce(F.col("n_recommended"), F.lit(0)).cast("bigint").alias("n_recommended"),
        F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint").alias("n_hits"),
    )


RECOMMENDATIONS_BY_POPULARITY_DECILE_SQL = with_ctes(PREPARED_CTES, SIMILARITY_CTES, ITEM_CF_RECS_CTES) + """,
dec AS (SELECT item_idx, CAST(floor(item_idx * 10 / (SELECT count(*) FROM catalog)) + 1 AS INTEGER) AS decile FROM catalog),
r AS (SELECT d.decile, count(*) AS n_rec,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM truth t WHERE t.user_idx = i.user_idx AND t.item_idx = i.item_idx)) AS n_hit
      FROM item_recs i JOIN dec d ON i.item_idx = d.item_idx GROUP BY d.decile)
SELECT d.decile, count(*) AS n_items, coalesce(max(r.n_rec), 0) AS n_recommended, coalesce(max(r.n_hit), 0) AS n_hits
FROM dec d LEFT JOIN r ON d.decile = r.decile GROUP BY d.decile
"""


def recommendations_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """How item-CF recommendations and hits spread over the departments of the catalog."""
    prep, raw = prepared(spark, data_dir), BasketTables(spark, data_dir)
    items = prep.catalog.join(raw.table("products", ["product_id", "department_id"]), "product_id").select(
        "item_idx", "department_id")
    recs = item_cf_recs(spark, prep).select("user_idx", "item_idx")
    hits = prep.truth.withColumn("hit", F.lit(1))
    per_item = recs.join(hits, ["user_idx", "item_idx"], "left").groupBy("item_idx").agg(
        F.count("*").alias("recommended"), F.count("hit").alias("hits"))
    counts = items.join(per_item, "item_idx", "left").groupBy("department_id").agg(
        F.count("*").alias("n_items"), F.coalesce(F.sum("recommended"), F.lit(0)).alias("n_recommended"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hits"))
    # One row per department is left, so a single window over all of them is small.
    whole = Window.partitionBy()

    def share(count: str) -> Column:
        return F.coalesce(F.try_divide(F.col(count), F.sum(count).over(whole)), F.lit(0.0))

    return counts.join(raw.departments, "department_id", "left").select(
        "department_id", "department", "n_items", "n_recommended", "n_hits",
        share("n_recommended").alias("share_recommended"), share("n_hits").alias("share_hits"))


RECOMMENDATIONS_BY_DEPARTMENT_SQL = with_ctes(PREPARED_CTES, SIMILARITY_CTES, ITEM_CF_RECS_CTES) + """,
items AS (SELECT c.item_idx, p.department_id FROM catalog c JOIN products p ON c.product_id = p.product_id),
rows_ AS (
  SELECT i.department_id, t.item_idx IS NOT NULL AS hit
  FROM item_recs r JOIN items i ON r.item_idx = i.item_idx
  LEFT JOIN truth t ON t.user_idx = r.user_idx AND t.item_idx = r.item_idx),
sizes AS (SELECT department_id, count(*) AS n_items FROM items GROUP BY department_id),
found AS (SELECT department_id, count(*) AS n_rec, count(*) FILTER (WHERE hit) AS n_hit FROM rows_ GROUP BY department_id)
SELECT s.department_id, d.department, s.n_items, coalesce(f.n_rec, 0) AS n_recommended, coalesce(f.n_hit, 0) AS n_hits,
       coalesce(f.n_rec, 0) / (SELECT count(*) FROM rows_) AS share_recommended,
       coalesce(coalesce(f.n_hit, 0) / nullif((SELECT count(*) FROM rows_ WHERE hit), 0), 0.0) AS share_hits
FROM sizes s LEFT JOIN found f ON s.department_id IS NOT DISTINCT FROM f.department_id
LEFT JOIN departments d ON s.department_id = d.department_id
"""


def item_cf_grid_recs(spark: SparkSession, users: DataFrame, history: DataFrame, n_items: int, levels: list[int],
                      k: int = K) -> DataFrame:
    """Top-k lists of item CF for several truncation levels, with a ``top_m`` column.

    Similarity is computed once; each level's truncated matrix is derived from it.
    """
    sim = written(item_cf.item_cosine(history), run_folder(spark, "truncation"), "similarity")
    frames = [item_cf.item_cf_recommend(spark, users, history, item_cf.truncate_similarity(sim, m), n_items, k)
              .withColumn("top_m", F.lit(m).cast("int")) for m in levels]
    return reduce(lambda a, b: a.unionByName(b), frames)


def item_cf_truncation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean metrics at 10 of item CF on all eval users for each truncation level."""
    prep = prepared(spark, data_dir)
    recs = item_cf_grid_recs(spark, prep.users, prep.history, prep.n_items, TRUNCATION_LEVELS)
    out = metrics.evaluate_recommendations(recs, prep.truth, K, "top_m", TRUNCATION_LEVELS)
    return out.select("top_m", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k")


def _grid_sql(level: int) -> str:
    return f"""
SELECT {level} AS top_m, * FROM (
  WITH tsim AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY item_idx ORDER BY sim_fp DESC) AS rr FROM sim) WHERE rr <= {level}),
  sc AS (SELECT h.user_idx, s.neighbor_idx AS item_idx, sum(s.sim_fp) AS score_fp FROM history h JOIN tsim s ON h.item_idx = s.item_idx GROUP BY 1, 2),
  pd AS (SELECT user_idx, item_idx, sum(score_fp) AS score_fp FROM (SELECT * FROM sc UNION ALL
         SELECT u.user_idx, c.item_idx, 0 FROM users u, catalog c WHERE c.item_idx < {K}) GROUP BY 1, 2),
  rk AS (SELECT * FROM (SELECT user_idx, item_idx, row_number() OVER (PARTITION BY user_idx ORDER BY score_fp DESC, item_idx) AS rank FROM pd) WHERE rank <= {K}),
  hh AS (SELECT r.user_idx, r.rank, row_number() OVER (PARTITION BY r.user_idx ORDER BY r.rank) AS n_hit
         FROM rk r JOIN truth t ON r.user_idx = t.user_idx AND r.item_idx = t.item_idx),
  pu AS (SELECT i.user_idx, count(h.rank) AS n_hits, coalesce(sum(1.0 / log2(h.rank + 1)), 0) / i.idcg AS ndcg,
                coalesce(sum(h.n_hit / h.rank), 0) / least(i.n_rel, {K}) AS ap, count(h.rank) / i.n_rel AS recall
         FROM ideal i LEFT JOIN hh h ON i.user_idx = h.user_idx GROUP BY i.user_idx, i.n_rel, i.idcg)
  SELECT avg(n_hits / {K}.0) AS precision_at_k, avg(recall) AS recall_at_k, avg(ndcg) AS ndcg_at_k, avg(ap) AS map_at_k FROM pu)
"""


# Relevant-item counts and ideal DCG per truth user, as SQL.
TRUTH_IDEAL_CTES = """
truth_n AS (SELECT user_idx, count(*) AS n_rel FROM truth GROUP BY user_idx),
ideal AS (
  SELECT user_idx, (SELECT sum(1.0 / log2(r + 1)) FROM range(1, least(n_rel, {k}) + 1) t(r)) AS idcg, n_rel FROM truth_n)
"""

ITEM_CF_TRUNCATION_GRID_SQL = with_ctes(PREPARED_CTES, SIMILARITY_CTES, TRUTH_IDEAL_CTES) + "\nUNION ALL\n".join(
    _grid_sql(m) for m in TRUNCATION_LEVELS
)


def user_cf_neighbor_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean metrics at 10 of user CF on all eval users for each neighbour count."""
    prep = prepared(spark, data_dir)
    nb = user_cf.user_knn(spark, prep.users, prep.history, prep.users, max(NEIGHBOR_COUNTS))
    recs = user_cf.user_cf_grid(prep.users, nb, prep.history, prep.n_items, K, NEIGHBOR_COUNTS)
    out = metrics.evaluate_recommendations(recs, prep.truth, K, "n_neighbors", NEIGHBOR_COUNTS)
    return out.select(F.col("n_neighbors").cast("int"), "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k")


def model_recs(spark: SparkSession, prep: Prepared, k: int = K, n_neighbors: int = USER_CF_NEIGHBORS) -> DataFrame:
    """Top-k lists of popularity, item CF and user CF for every eval user, with a ``model`` column.

    The lists are written and read back, so that all metrics share one scoring of the users.
    """
    ranking = popularity.popularity_ranking(prep.history, prep.catalog)
    pop = popularity.popularity_recommend(prep.users, ranking, k).select("user_idx", "item_idx", "rank")
    icf = item_cf_recs(spark, prep, k).select("user_idx", "item_idx", "rank")
    nb = user_cf.user_knn(spark, prep.users, prep.history, prep.users, n_neighbors)
    ucf = user_cf.user_cf_recommend(prep.users, nb, prep.history, prep.n_items, k).select("user_idx", "item_idx", "rank")
    lists = (
        pop.withColumn("model", F.lit("popularity"))
        .unionByName(icf.withColumn("model", F.lit("item_based_cf")))
        .unionByName(ucf.withColumn("model", F.lit("user_based_cf")))
    )
    return written(lists, run_folder(spark, "lists"), "recs")


def compare_models(recs: DataFrame, truth: DataFrame, n_items: int, k: int, models: list[str]) -> DataFrame:
    """Six metrics per model; ``best`` flags the highest recall, ties to the earlier model."""
    means = metrics.evaluate_recommendations(recs, truth, k, "model", models)
    cov = metrics.coverage_at_k(recs, n_items, k, "model").select("model", F.col("coverage").alias("coverage_at_k"))
    order = F.create_map(*[x for i, m in enumerate(models) for x in (F.lit(m), F.lit(i))])
    joined = means.join(cov, "model", "left").fillna({"coverage_at_k": 0.0}).withColumn("_pos", order[F.col("model")])
    w = Window.orderBy(F.desc("recall_at_k"), F.asc("_pos"))
    return joined.withColumn("best", F.row_number().over(w) == 1).select(
        "model", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k", "hit_rate_at_k", "coverage_at_k", "best", "_pos"
    )


def model_comparison_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity, item CF and user CF compared on every eval user with six metrics."""
    prep = prepared(spark, data_dir)
    out = compare_models(model_recs(spark, prep), prep.truth, prep.n_items, K, MODELS)
    return out.drop("_pos")


def _model_metric_sql(model: str, recs: str) -> str:
    return f"""
SELECT '{model}' AS model, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(ndcg_at_k) AS ndcg_at_k, avg(ap_at_k) AS map_at_k, avg(CASE WHEN n_hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate_at_k,
       (SELECT count(DISTINCT item_idx) FROM {recs}) / (SELECT count(*) FROM catalog) AS coverage_at_k
FROM (SELECT i.user_idx, count(h.rank) AS n_hits, count(h.rank) / {K}.0 AS precision_at_k, count(h.rank) / i.n_rel AS recall_at_k,
             coalesce(sum(1.0 / log2(h.rank + 1)), 0) / i.idcg AS ndcg_at_k, coalesce(sum(h.n_hit / h.rank), 0) / least(i.n_rel, {K}) AS ap_at_k
      FROM ideal i LEFT JOIN (
        SELECT r.user_idx, r.rank, row_number() OVER (PARTITION BY r.user_idx ORDER BY r.rank) AS n_hit
        FROM {recs} r JOIN truth t ON r.user_idx = t.user_idx AND r.item_idx = t.item_idx) h ON i.user_idx = h.user_idx
      GROUP BY i.user_idx, i.n_rel, i.idcg)
"""


MODEL_COMPARISON_CTES = with_ctes(
    PREPARED_CTES, SIMILARITY_CTES, ITEM_CF_RECS_CTES, POPULARITY_CTES, user_knn_ctes(), USER_CF_RECS_CTES,
    TRUTH_IDEAL_CTES,
    "pop_recs AS (SELECT u.user_idx, p.item_idx, p.rank FROM users u, pop p WHERE p.rank <= {k})",
) + """,
cmp AS (
""" + "\nUNION ALL\n".join([
    _model_metric_sql("popularity", "pop_recs"),
    _model_metric_sql("item_based_cf", "item_recs"),
    _model_metric_sql("user_based_cf", "user_recs"),
]) + """),
ordered AS (SELECT *, CASE model WHEN 'popularity' THEN 0 WHEN 'item_based_cf' THEN 1 ELSE 2 END AS pos FROM cmp)
"""

MODEL_COMPARISON_ALL_USERS_SQL = MODEL_COMPARISON_CTES + """
SELECT model, precision_at_k, recall_at_k, ndcg_at_k, map_at_k, hit_rate_at_k, coverage_at_k,
       row_number() OVER (ORDER BY recall_at_k DESC, pos) = 1 AS best
FROM ordered
"""


def challenger_gate_of(comparison: DataFrame, challenger: str = CHALLENGER) -> DataFrame:
    """(challenger, beats_recall, beats_ndcg): strictly better than every other model."""
    is_me = F.col("model") == challenger
    agg = comparison.agg(
        F.max(F.when(is_me, F.col("recall_at_k"))).alias("_mr"), F.max(F.when(~is_me, F.col("recall_at_k"))).alias("_or"),
        F.max(F.when(is_me, F.col("ndcg_at_k"))).alias("_mn"), F.max(F.when(~is_me, F.col("ndcg_at_k"))).alias("_on"),
    )
    return agg.select(
        F.lit(challenger).alias("challenger"),
        F.coalesce(F.col("_mr") > F.col("_or"), F.col("_mr").isNotNull()).alias("beats_recall"),
        F.coalesce(F.col("_mn") > F.col("_on"), F.col("_mn").isNotNull()).alias("beats_ndcg"),
    )


def challenger_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether user CF strictly beats every other model on recall and NDCG."""
    prep = prepared(spark, data_dir)
    return challenger_gate_of(compare_models(model_recs(spark, prep), prep.truth, prep.n_items, K, MODELS))


CHALLENGER_GATE_SQL = MODEL_COMPARISON_CTES + f"""
SELECT '{CHALLENGER}' AS challenger,
       (SELECT recall_at_k FROM cmp WHERE model = '{CHALLENGER}') > (SELECT max(recall_at_k) FROM cmp WHERE model <> '{CHALLENGER}') AS beats_recall,
       (SELECT ndcg_at_k FROM cmp WHERE model = '{CHALLENGER}') > (SELECT max(ndcg_at_k) FROM cmp WHERE model <> '{CHALLENGER}') AS beats_ndcg
"""
