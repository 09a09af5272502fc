"""Ranking metrics over whole tables.

``recs`` is (user_idx, item_idx, rank, ...) and ``truth`` is distinct (user_idx,
item_idx) label pairs. Every metric is computed from one join of the top-k rows with
the truth; users are the truth users, those without a list score 0 and users with a
list but no truth are ignored (except by coverage). Definitions at k:

* precision = hits / k (0 when k = 0)
* recall = hits / |R|
* NDCG = sum over hits of 1/log2(rank + 1) / the same sum over ranks 1..min(|R|, k)
* AP = sum over hit ranks r of (hits within ranks 1..r) / r, divided by min(|R|, k)
* hit rate = share of truth users with at least one hit
* coverage = distinct recommended items / catalog size

An optional ``group`` column (model, trial or split) evaluates many lists in one pass;
``group_values`` lists the groups so that every truth user is counted in each.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextcart.functions.scores import ideal_dcg

METRIC_COLUMNS = ["precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k"]


def ground_truth(truth: DataFrame) -> DataFrame:
    """(user_idx, items, n_relevant): sorted distinct relevant items per user."""
    return truth.groupBy("user_idx").agg(F.sort_array(F.collect_set("item_idx")).alias("items")).withColumn(
        "n_relevant", F.size("items").cast("int")
    )


def per_user_metrics(recs: DataFrame, truth: DataFrame, k: int, group: str | None = None,
                     group_values: list | None = None) -> DataFrame:
    """One row per truth user (and group): n_relevant, n_hits and the four metrics."""
    keys = ["user_idx"] + ([group] if group else [])
    truth_n = truth.groupBy("user_idx").agg(F.countDistinct("item_idx").alias("n_relevant"))
    if group:
        truth_n = truth_n.withColumn(group, F.explode(F.array(*[F.lit(v) for v in group_values])))
    top = recs.filter(F.col("rank") <= F.lit(k)).select(*keys, "item_idx", "rank")
    # Lists of equal items are stored in so little space that Spark would take millions of rows for a small table.
    relevant = truth.select("user_idx", "item_idx").distinct().hint("merge")
    hit_rows = top.join(relevant, ["user_idx", "item_idx"])
    w = Window.partitionBy(*keys).orderBy("rank")
    hit_rows = hit_rows.withColumn("_n_hit", F.row_number().over(w))
    per = hit_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.sum(F.lit(1.0) / F.log2(F.col("rank") + F.lit(1.0))).alias("_dcg"),
        F.sum(F.col("_n_hit") / F.col("rank")).alias("_ap"),
    )
    out = truth_n.join(per, keys, "left").fillna({"n_hits": 0, "_dcg": 0.0, "_ap": 0.0})
    denom = F.least(F.col("n_relevant"), F.lit(k))
    return out.select(
        *keys,
        F.col("n_relevant").cast("int"),
        F.col("n_hits").cast("int"),
        (F.col("n_hits") / F.lit(float(k)) if k > 0 else F.lit(0.0)).alias("precision_at_k"),
        F.coalesce(F.try_divide(F.col("n_hits").cast("double"), F.col("n_relevant")), F.lit(0.0)).alias("recall_at_k"),
        F.coalesce(F.try_divide(F.col("_dcg"), ideal_dcg(F.col("n_relevant"), k)), F.lit(0.0)).alias("ndcg_at_k"),
        F.coalesce(F.try_divide(F.col("_ap"), denom.cast("double")), F.lit(0.0)).alias("ap_at_k"),
    )


def mean_metrics(per_user: DataFrame, group: str | None = None) -> DataFrame:
    """Unweighted means over truth users: n_users, the four metrics and hit rate."""
    aggs = [
        F.count(F.lit(1)).alias("n_users"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("recall_at_k").alias("recall_at_k"),
        F.avg("ndcg_at_k").alias("ndcg_at_k"),
        F.avg("ap_at_k").alias("map_at_k"),
        F.avg((F.col("n_hits") > 0).cast("double")).alias("hit_rate_at_k"),
    ]
    return per_user.groupBy(group).agg(*aggs) if group else per_user.agg(*aggs)


def evaluate_recommendations(recs: DataFrame, truth: DataFrame, k: int, group: str | None = None,
                             group_values: list | None = None) -> DataFrame:
    return mean_metrics(per_user_metrics(recs, truth, k, group, group_values), group)


def hit_rate_at_k(recs: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    """(hit_rate, n_users); 0 when there are no truth users."""
    per = per_user_metrics(recs, truth, k)
    return per.agg(
        F.coalesce(F.avg((F.col("n_hits") > 0).cast("double")), F.lit(0.0)).alias("hit_rate"),
        F.count(F.lit(1)).alias("n_users"),
    )


def coverage_at_k(recs: DataFrame, n_items: int, k: int, group: str | None = None) -> DataFrame:
    """(n_distinct, coverage): distinct items at rank <= k over the catalog size."""
    top = recs.filter(F.col("rank") <= F.lit(k))
    aggs = [F.countDistinct("item_idx").alias("n_distinct")]
    agg = top.groupBy(group).agg(*aggs) if group else top.agg(*aggs)
    return agg.withColumn(
        "coverage", (F.col("n_distinct") / F.lit(float(n_items))) if n_items > 0 else F.lit(0.0)
    )


def paired_differences(per_user: DataFrame, metric: str, group: str, group_values: list[str]) -> DataFrame:
    """Each pair of groups compared user by user: mean difference with its 95 % confidence interval.

    ``per_user`` holds one row per user and group. Returns (<group>_a, <group>_b, n_users,
    mean_diff, std_error, ci_low, ci_high, n_a_better, n_b_better), the pairs in the order of
    ``group_values``. A single user gives a difference but no interval.
    """
    wide = per_user.groupBy("user_idx").pivot(group, group_values).agg(F.first(metric))
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), (F.col(a) - F.col(b)).alias("d"))
                      for a, b in combinations(group_values, 2)])
    found = wide.select(F.explode(pairs).alias("pair")).select("pair.*").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("d").alias("mean_diff"),
        (F.stddev_samp("d") / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
        F.count_if(F.col("d") > 0).alias("n_a_better"), F.count_if(F.col("d") < 0).alias("n_b_better"))
    return found.select(
        F.col("a").alias(f"{group}_a"), F.col("b").alias(f"{group}_b"), "n_users", "mean_diff", "std_error",
        (F.col("mean_diff") - 1.96 * F.col("std_error")).alias("ci_low"),
        (F.col("mean_diff") + 1.96 * F.col("std_error")).alias("ci_high"), "n_a_better", "n_b_better")
