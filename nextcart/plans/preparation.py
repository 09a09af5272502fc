"""Preparation jobs: catalog, label baskets, vocabularies, history, split and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.operators import baskets, metrics, prepare, split
from nextcart.operators.prepare import Prepared
from nextcart.plans import profiling
from nextcart.plans.common import SEED, prepared
from nextcart.plans.oracle_sql import PREPARED_CTES, with_ctes
from nextcart.session import join_path, run_folder, written
from nextcart.sources import reports
from nextcart.sources.tables import BasketTables

USER_CF_SAMPLE = 3000
RATIOS = split.DEFAULT_RATIOS


def top_n_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3,000 most-bought products by prior lines, indexed by rank."""
    return prepared(spark, data_dir).catalog


TOP_N_CATALOG_SQL = with_ctes(PREPARED_CTES) + "SELECT item_idx, product_id, n_purchases FROM catalog"


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of prior lines that fall on catalog products, and the catalog size."""
    prep = prepared(spark, data_dir)
    return prepare.catalog_coverage(prep.lines, prep.catalog)


CATALOG_COVERAGE_SQL = with_ctes(PREPARED_CTES) + """
SELECT coalesce((SELECT sum(n_purchases) FROM catalog) / nullif((SELECT count(*) FROM prior_lines), 0), 0.0) AS coverage,
       (SELECT count(*) FROM catalog) AS n_catalog
"""


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog index, product id and product name as stored."""
    return prepared(spark, data_dir).items


ITEM_VOCABULARY_SQL = with_ctes(PREPARED_CTES) + """
SELECT c.item_idx, c.product_id, p.product_name FROM catalog c LEFT JOIN products p ON c.product_id = p.product_id
"""


def label_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eval user's next basket cut to the catalog, sorted and distinct."""
    return prepare.label_baskets(prepared(spark, data_dir).pairs)


LABEL_BASKETS_SQL = with_ctes(PREPARED_CTES) + """
SELECT user_id, list(product_id ORDER BY product_id) AS products, CAST(count(*) AS INTEGER) AS n_products
FROM label_pairs GROUP BY user_id
"""


def _eval_segments(spark: SparkSession, data_dir: str, prep: Prepared) -> DataFrame:
    per_user = baskets.orders_per_user(BasketTables(spark, data_dir).table("basket_orders", ["order_id", "user_id"]))
    return baskets.segment_users(per_user.join(prep.users, "user_id", "left_semi"))


def eval_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment (split stratum) of every eval user."""
    return _eval_segments(spark, data_dir, prepared(spark, data_dir))


EVAL_USER_SEGMENTS_SQL = with_ctes(PREPARED_CTES) + """,
per_user AS (SELECT user_id, count(DISTINCT order_id) AS n_orders FROM basket_orders GROUP BY user_id)
SELECT p.user_id, p.n_orders,
       CASE WHEN p.n_orders <= 3 THEN 'ocasional' WHEN p.n_orders <= 10 THEN 'regular' ELSE 'super_user' END AS segment
FROM per_user p WHERE p.user_id IN (SELECT user_id FROM users)
"""


def user_splits(spark: SparkSession, data_dir: str, prep: Prepared, seed: int = SEED) -> DataFrame:
    """(user_id, user_idx, segment, split) of every eval user."""
    segs = _eval_segments(spark, data_dir, prep).join(prep.users, "user_id")
    return split.stratified_split(segs, "user_id", "segment", seed, RATIOS).select(
        "user_id", "user_idx", "segment", "split"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eval users split 70/15/15 into train, validation and test, stratified by segment."""
    return user_splits(spark, data_dir, prepared(spark, data_dir)).select("user_id", "segment", "split")


def stratified_k_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eval users in five folds of even size for cross-validated tuning, stratified by segment."""
    segments = _eval_segments(spark, data_dir, prepared(spark, data_dir))
    return split.stratified_folds(segments, "user_id", "segment", k=5, seed=SEED).select("user_id", "segment", "fold")


def user_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of eval users in user_id order."""
    return prepared(spark, data_dir).users


USER_VOCABULARY_SQL = with_ctes(PREPARED_CTES) + "SELECT user_idx, user_id FROM users"


def prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines of eval users on catalog products, repeats kept."""
    prep = prepared(spark, data_dir)
    return prepare.prior_history(prep.lines, prep.catalog, prep.users)


PRIOR_HISTORY_SQL = with_ctes(PREPARED_CTES) + """
SELECT order_id, user_id, product_id FROM prior_lines
WHERE product_id IN (SELECT product_id FROM catalog) AND user_id IN (SELECT user_id FROM users)
"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary user x item history of eval users as (user_idx, item_idx) edges."""
    return prepared(spark, data_dir).history


INTERACTION_MATRIX_SQL = with_ctes(PREPARED_CTES) + "SELECT user_idx, item_idx FROM history"


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, items, non-zeros and fill of the history matrix."""
    prep = prepared(spark, data_dir)
    return prepare.matrix_density(prep.history, prep.users, prep.catalog)


MATRIX_DENSITY_SQL = with_ctes(PREPARED_CTES) + """
SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM catalog) AS n_items,
       (SELECT count(*) FROM history) AS nnz,
       coalesce((SELECT count(*) FROM history) / nullif((SELECT count(*) FROM users) * (SELECT count(*) FROM catalog), 0), 0.0) AS density
"""


def split_pairs_of(spark: SparkSession, data_dir: str, prep: Prepared, splits: DataFrame | None = None) -> DataFrame:
    splits = splits if splits is not None else user_splits(spark, data_dir, prep)
    return prep.truth.join(splits.select("user_idx", "split"), "user_idx").select("user_idx", "item_idx", "split")


def split_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded label pairs tagged with their user's split."""
    prep = prepared(spark, data_dir)
    return split_pairs_of(spark, data_dir, prep)


def split_summary_of(prep: Prepared, pairs: DataFrame, seed: int = SEED) -> DataFrame:
    coverage = prepare.catalog_coverage(prep.lines, prep.catalog).first()
    by_split = pairs.groupBy("split").agg(
        F.countDistinct("user_idx").alias("n_users"), F.count(F.lit(1)).alias("n_pairs")
    )
    ratio = F.create_map(*[x for s, r in zip(split.SPLITS, RATIOS) for x in (F.lit(s), F.lit(float(r)))])
    labels = pairs.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in split.SPLITS])).alias("split"))
    return labels.join(F.broadcast(by_split), "split", "left").select(
        "split",
        F.coalesce(F.col("n_users"), F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        ratio[F.col("split")].alias("ratio"),
        F.lit(seed).cast("int").alias("seed"),
        F.lit(coverage["n_catalog"]).cast("bigint").alias("n_items"),
        F.lit(coverage["coverage"]).cast("double").alias("coverage"),
    )


def write_split_metadata(spark: SparkSession, data_dir: str, summary: DataFrame, folder: str, seed: int = SEED) -> None:
    """The split's seed, ratios and sizes with the fingerprint of the raw tables, as one JSON document."""
    rows = reports.rows_of(summary)
    first = rows[0] if rows else {}
    reports.write_json_report(spark, {
        "seed": seed,
        "ratios": dict(zip(split.SPLITS, split.DEFAULT_RATIOS)),
        "splits": rows,
        "fingerprint": reports.rows_of(profiling.dataset_fingerprint(spark, data_dir)),
        "n_items": first.get("n_items", 0),
        "coverage": first.get("coverage", 0.0),
    }, join_path(folder, "split_metadata"))


def split_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users and pairs per split with ratio, seed, catalog size and coverage, also written as JSON."""
    prep = prepared(spark, data_dir)
    out = out_dir or run_folder(spark, "split-summary")
    summary = written(split_summary_of(prep, split_pairs_of(spark, data_dir, prep)), out, "summary")
    write_split_metadata(spark, data_dir, summary, out)
    return summary


def neighbor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eval users eligible as neighbours: the train split."""
    prep = prepared(spark, data_dir)
    return user_splits(spark, data_dir, prep).filter(F.col("split") == "train").select("user_idx")


def validation_sample(spark: SparkSession, data_dir: str, prep: Prepared, n: int = USER_CF_SAMPLE,
                      purpose: str = "user_cf_eval_validation") -> DataFrame:
    val = user_splits(spark, data_dir, prep).filter(F.col("split") == "validation").select("user_idx")
    return split.sample_users(val, "user_idx", n, SEED, purpose)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exact-size repeatable sample of 3,000 validation users."""
    return validation_sample(spark, data_dir, prepared(spark, data_dir))


def sampled_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label baskets of the sampled validation users: the metric population."""
    prep = prepared(spark, data_dir)
    sample = validation_sample(spark, data_dir, prep)
    return metrics.ground_truth(prep.truth.join(sample, "user_idx", "left_semi")).select("user_idx", "items")


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct relevant item indices per eval user."""
    return metrics.ground_truth(prepared(spark, data_dir).truth)


GROUND_TRUTH_SQL = with_ctes(PREPARED_CTES) + """
SELECT user_idx, list(DISTINCT item_idx ORDER BY item_idx) AS items, CAST(count(DISTINCT item_idx) AS INTEGER) AS n_relevant
FROM truth GROUP BY user_idx
"""


def scan_projected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """basket_orders read with only order_id, user_id, eval_set and order_number."""
    return BasketTables(spark, data_dir).table("basket_orders", ["order_id", "user_id", "eval_set", "order_number"])


SCAN_PROJECTED_COLUMNS_SQL = "SELECT order_id, user_id, eval_set, order_number FROM basket_orders"


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated copies of the six raw tables with a quarantine of rule-breaking rows."""
    from nextcart.session import run_folder
    from nextcart.sources.ingest import ingest_basket_tables

    return ingest_basket_tables(spark, data_dir, out_dir or run_folder(spark, "ingest"))


INGEST_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM basket_orders WHERE order_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
t AS (
  SELECT 'aisles' AS table_name, count(*) AS n_read, count(*) FILTER (WHERE aisle_id IS NULL) AS n_q FROM aisles
  UNION ALL SELECT 'departments', count(*), count(*) FILTER (WHERE department_id IS NULL) FROM departments
  UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM products
  UNION ALL SELECT 'basket_orders', count(*), count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL
      OR eval_set IS NULL OR order_number IS NULL OR eval_set NOT IN ('prior', 'train', 'test')) FROM basket_orders
  UNION ALL SELECT 'order_products_prior', count(*), count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL
      OR order_id NOT IN (SELECT order_id FROM o) OR product_id NOT IN (SELECT product_id FROM p)) FROM order_products_prior
  UNION ALL SELECT 'order_products_train', count(*), count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL
      OR order_id NOT IN (SELECT order_id FROM o) OR product_id NOT IN (SELECT product_id FROM p)) FROM order_products_train)
SELECT table_name, n_read, n_read - n_q AS n_written, n_q AS n_quarantined FROM t
"""
