"""Hand-worked cases: a small shop, metric edges, cosine, truncation and padding."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from nextcart.functions.scores import to_fixed
from nextcart.operators import baskets, item_cf, kernels, metrics, popularity
from nextcart.operators.prepare import Prepared
from nextcart.operators.serving import cold_start_fallback, recommend


def _sim_table(spark, rows):
    df = spark.createDataFrame(rows, "item_idx int, neighbor_idx int, sim double")
    return df.withColumn("sim_fp", to_fixed(F.col("sim")))


@pytest.fixture(scope="module")
def small_shop(spark):
    """Five products, a customer who bought two of them, one who bought none, and a ranking."""
    pairs = {(0, 4): 0.6, (1, 3): 0.3}
    sim = _sim_table(spark, [(i, i, 1.0) for i in range(5)]
                     + [(a, b, s) for (i, j), s in pairs.items() for a, b in ((i, j), (j, i))])
    history = spark.createDataFrame([(0, 0), (0, 3)], "user_idx int, item_idx int")
    users = spark.createDataFrame([(0, 71), (1, 58)], "user_idx int, user_id bigint")
    catalog = spark.createDataFrame([(i, p, 6 - i) for i, p in enumerate([905, 310, 77, 642, 518])],
                                    "item_idx int, product_id bigint, n_purchases bigint")
    ranking = spark.createDataFrame([(1, 2, 9), (2, 4, 7), (3, 0, 5), (4, 3, 3), (5, 1, 2)],
                                    "rank int, item_idx int, n_buyers bigint")
    items = catalog.select("item_idx", "product_id", F.lit("name").alias("product_name"))
    return sim, history, users, ranking, Prepared(None, catalog, items, None, users, history, None)


@pytest.mark.parametrize("max_bytes", [1 << 20, 8])
def test_item_scores_add_up_over_purchases(spark, small_shop, max_bytes):
    sim, history, users, *_ = small_shop
    scores = item_cf.item_cf_scores(spark, users, history, sim, 5, max_bytes)
    got = {(r.user_idx, r.item_idx): round(r.score, 6) for r in scores.collect()}
    assert got == {(0, 0): 1.0, (0, 3): 1.0, (0, 4): 0.6, (0, 1): 0.3}


@pytest.mark.parametrize("k", [1, 3])
def test_served_lists_of_a_customer_and_a_stranger(spark, small_shop, k):
    sim, *_, ranking, prep = small_shop
    requests = spark.createDataFrame([(71,), (4040,)], "user_id bigint")
    lists = {71: [], 4040: []}
    for r in recommend(spark, requests, prep, sim, k, ranking).orderBy("rank").collect():
        lists[r.user_id].append((r.product_id, round(r.score, 6)))
    assert lists[71] == [(905, 1.0), (642, 1.0), (518, 0.6)][:k]
    assert lists[4040] == [(77, 0.0), (518, 0.0), (905, 0.0)][:k]


def test_strangers_alone_get_the_popular_list(spark, small_shop):
    *_, ranking, prep = small_shop
    requests = spark.createDataFrame([(58,), (71,), (4040,), (4040,)], "user_id bigint")
    assert {r.user_id for r in cold_start_fallback(requests, prep, ranking, 2).collect()} == {4040}


def test_popular_list_ends_with_the_catalog(spark, small_shop):
    *_, ranking, prep = small_shop
    whole = popularity.popularity_top_k(ranking, prep.items, 50).orderBy("rank").collect()
    assert [r.product_id for r in whole] == [77, 518, 905, 642, 310]


def test_new_files_in_a_folder_give_new_answers(spark, tmp_path, tiny_dir, small_dir):
    import os
    import shutil

    from nextcart.plans.preparation import user_vocabulary

    counts = []
    for source in (tiny_dir, small_dir):
        for name in os.listdir(source):
            if name.startswith(("basket", "order_products", "products")):
                shutil.copyfile(os.path.join(source, name), tmp_path / name)
        spark.catalog.refreshByPath(str(tmp_path))
        counts.append(user_vocabulary(spark, str(tmp_path)).count())
    assert counts[0] == user_vocabulary(spark, tiny_dir).count()
    assert counts[1] == user_vocabulary(spark, small_dir).count() != counts[0]


@pytest.fixture(scope="module")
def five_users(spark):
    """Histories: user 0 {0, 1}, user 1 {0, 1, 2}, user 2 {0, 2}, user 3 {3}, user 4 empty."""
    history = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (2, 0), (2, 2), (3, 3)],
                                    "user_idx int, item_idx int")
    users = spark.createDataFrame([(u,) for u in range(5)], "user_idx int")
    return history, users


def test_item_cosine_values(five_users):
    history, _ = five_users
    s = {(r.item_idx, r.neighbor_idx): r.sim for r in item_cf.item_cosine(history).collect()}
    assert s[(0, 1)] == pytest.approx(0.816497, abs=1e-6)
    assert s[(0, 2)] == pytest.approx(0.816497, abs=1e-6)
    assert s[(1, 2)] == pytest.approx(0.5, abs=1e-6)
    assert all(s[(i, i)] == pytest.approx(1.0) for i in range(4))
    assert all(s[(i, j)] == pytest.approx(s[(j, i)]) for i, j in s)


def test_pairs_of_long_histories_are_counted_once(spark):
    """Histories cut into parts of three items count like whole ones."""
    rows = [(u, i) for u in range(6) for i in range(0, 20, u + 1)]
    history = spark.createDataFrame(rows, "user_idx int, item_idx int")
    whole, parts = ({tuple(r) for r in item_cf.co_occurrence(history, block=b).collect()} for b in (500, 3))
    held = {u: {i for v, i in rows if v == u} for u in range(6)}
    assert whole == parts == {(i, j, n) for i in range(20) for j in range(20) if (n := sum({i, j} <= h for h in held.values()))}


@pytest.mark.parametrize("matrix_items", [0, 5000])
@pytest.mark.parametrize("batch", [7, 10_000])
def test_pairs_are_counted_alike_by_matrix_and_by_join(spark, monkeypatch, matrix_items, batch):
    """Also when the rows of one user come in several batches and few pairs are formed at a time."""
    rows = [(u, 10 * i) for u in range(6) for i in range(0, 20, u + 1)]
    history = spark.createDataFrame(rows, "user_idx int, item_idx bigint")
    monkeypatch.setattr(kernels, "MAX_PAIRS", 30)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {tuple(r) for r in item_cf.co_occurrence(history, block=3, matrix_items=matrix_items).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    held = {u: {i for v, i in rows if v == u} for u in range(6)}
    ids = range(0, 200, 10)
    assert found == {(i, j, n) for i in ids for j in ids if (n := sum({i, j} <= h for h in held.values()))}


def test_pairs_are_counted_without_a_join(spark):
    """A join would form a row for every pair of items of every user."""
    history = spark.createDataFrame([(0, 0), (0, 1), (1, 1)], "user_idx int, item_idx int")
    assert "Join" not in item_cf.co_occurrence(history)._jdf.queryExecution().toString()


def test_association_rules_read_the_lines_once(spark):
    """The lines are stored without repeats, and all later steps read these."""
    lines = spark.createDataFrame([(0, 5), (0, 7), (0, 7), (1, 5)], "order_id bigint, product_id bigint")
    rules = baskets.association_rules(lines)
    assert "ExistingRDD" not in rules._jdf.queryExecution().toString()
    assert {(r.product_a, r.product_b, r.n_orders, r.confidence) for r in rules.collect()} == {(5, 7, 1, 0.5), (7, 5, 1, 1.0)}


def test_metrics_do_not_broadcast_lists(spark):
    users = spark.createDataFrame([(0,), (1,)], "user_idx int")
    recs = users.selectExpr("user_idx", "user_idx AS item_idx", "1 AS rank")
    hits = metrics.per_user_metrics(recs, recs.select("user_idx", "item_idx"), 10)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[user_idx#\d+, item_idx#", hits)


def test_truncation_keeps_ties(five_users):
    history, _ = five_users
    kept = item_cf.truncate_similarity(item_cf.item_cosine(history), 2).collect()
    rows = {}
    for r in kept:
        rows.setdefault(r.item_idx, set()).add(r.neighbor_idx)
    assert rows == {0: {0, 1, 2}, 1: {0, 1}, 2: {0, 2}, 3: {3}}


@pytest.mark.parametrize("max_bytes", [1 << 20, 64])
def test_padding_and_ties(spark, five_users, max_bytes):
    history, users = five_users
    sim = item_cf.item_cosine(history)
    recs = item_cf.item_cf_recommend(spark, users, history, sim, 4, 2, max_bytes).collect()
    lists = {}
    for r in sorted(recs, key=lambda r: (r.user_idx, r.rank)):
        lists.setdefault(r.user_idx, []).append(r.item_idx)
    assert lists[0] == [0, 1]
    assert lists[3] == [3, 0]
    assert lists[4] == [0, 1]
    scores = {(r.user_idx, r.item_idx): r.score for r in item_cf.item_cf_scores(spark, users, history, sim, 4).collect()}
    assert scores[(0, 0)] == pytest.approx(1.816497, abs=1e-6)
    assert scores[(0, 2)] == pytest.approx(1.316497, abs=1e-6)


def test_metric_fixture_at_k3(spark):
    recs = spark.createDataFrame(
        [(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 4, 1)],
        "user_idx int, item_idx int, rank int")
    truth = spark.createDataFrame([(0, 1), (0, 3), (1, 2), (1, 4), (1, 5), (1, 6), (2, 4), (2, 5), (3, 1)],
                                  "user_idx int, item_idx int")
    per = {r.user_idx: r for r in metrics.per_user_metrics(recs, truth, 3).collect()}
    assert per[0].precision_at_k == pytest.approx(0.666667, abs=1e-6)
    assert per[0].ndcg_at_k == pytest.approx(0.919721, abs=1e-6)
    assert per[0].ap_at_k == pytest.approx(0.833333, abs=1e-6)
    assert per[1].recall_at_k == pytest.approx(0.25)
    assert per[1].ndcg_at_k == pytest.approx(0.296082, abs=1e-6)
    assert per[2].ndcg_at_k == pytest.approx(0.613147, abs=1e-6)
    assert per[3].precision_at_k == 0.0 and per[3].ap_at_k == 0.0
    mean = metrics.evaluate_recommendations(recs, truth, 3).first()
    assert mean.precision_at_k == pytest.approx(0.333333, abs=1e-6)
    assert mean.recall_at_k == pytest.approx(0.4375)
    assert mean.ndcg_at_k == pytest.approx(0.457237, abs=1e-6)
    assert mean.map_at_k == pytest.approx(0.375)
    assert metrics.hit_rate_at_k(recs, truth, 3).first().hit_rate == pytest.approx(0.75)
    assert metrics.coverage_at_k(recs, 8, 3).first().coverage == pytest.approx(0.5)


def test_metrics_agree_with_ranking_evaluator(spark):
    from pyspark.ml.evaluation import RankingEvaluator

    recs = spark.createDataFrame(
        [(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 4, 1)],
        "user_idx int, item_idx int, rank int")
    truth = spark.createDataFrame([(0, 1), (0, 3), (1, 2), (1, 4), (1, 5), (1, 6), (2, 4), (2, 5)],
                                  "user_idx int, item_idx int")
    lists = recs.groupBy("user_idx").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "item_idx"))), lambda s: s["item_idx"].cast("double"))
        .alias("prediction"))
    labels = truth.groupBy("user_idx").agg(F.collect_list(F.col("item_idx").cast("double")).alias("label"))
    joined = labels.join(lists, "user_idx", "left").select(
        F.coalesce("prediction", F.array().cast("array<double>")).alias("prediction"), "label")
    ours = metrics.evaluate_recommendations(recs, truth, 3).first()
    for name, value in [("precisionAtK", ours.precision_at_k), ("recallAtK", ours.recall_at_k),
                        ("ndcgAtK", ours.ndcg_at_k)]:
        ev = RankingEvaluator(metricName=name, k=3, predictionCol="prediction", labelCol="label")
        assert ev.evaluate(joined) == pytest.approx(value, abs=1e-9), name
    assert math.isfinite(ours.map_at_k)


def test_user_purchase_features_by_hand(spark):
    from nextcart.operators.baskets import user_purchase_features

    # Made-up orders for the test: user 1 has a stored copy of an order, a NaN gap and a
    # latest train order; user 2 has one prior order without lines and a test order.
    orders = spark.createDataFrame([
        (10, 1, "prior", 1, None), (11, 1, "prior", 2, 7.0), (11, 1, "prior", 2, 7.0),
        (12, 1, "prior", 3, float("nan")), (13, 1, "train", 4, 3.0),
        (20, 2, "prior", 1, None), (21, 2, "test", 2, 30.0),
    ], "order_id bigint, user_id bigint, eval_set string, order_number smallint, days_since_prior_order float")
    lines = spark.createDataFrame([
        (10, 1, 100, 0), (10, 1, 101, 0), (11, 1, 100, 1), (11, 1, 100, 1), (12, 1, 102, 0),
    ], "order_id bigint, user_id bigint, product_id bigint, reordered tinyint")
    got = {r.user_id: r for r in user_purchase_features(orders, lines).collect()}
    one, two = got[1], got[2]
    assert (one.n_orders, one.n_prior_orders, one.n_prior_lines, one.n_distinct_products) == (4, 3, 5, 3)
    assert one.mean_days_between == pytest.approx(5.0)
    assert one.recency_days == 3.0
    assert one.mean_basket_size == pytest.approx(5 / 3)
    assert one.reorder_ratio == pytest.approx(0.4)
    assert (two.n_orders, two.n_prior_orders, two.n_prior_lines, two.n_distinct_products) == (2, 1, 0, 0)
    assert two.recency_days == 30.0 and two.mean_days_between == 30.0
    assert two.mean_basket_size == 0.0 and two.reorder_ratio is None
