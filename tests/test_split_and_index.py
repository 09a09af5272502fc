"""Exact-size splits and samples, and distributed row numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nextcart.operators import prepare, split
from nextcart.operators.indexing import dense_index


def test_largest_remainder_quotas():
    q = split.split_quotas({"ocasional": 2, "regular": 82, "super_user": 66})
    n = 150
    train = sum(v[0] for v in q.values())
    val = sum(v[1] for v in q.values())
    assert train == (7 * n) // 10
    assert val == (n - train) // 2
    assert all(sum(v) == size for v, size in zip(q.values(), [2, 82, 66]))


def test_single_user_stratum_is_accepted():
    q = split.split_quotas({"a": 1, "b": 9})
    assert sum(v[0] for v in q.values()) == 7
    assert sum(q["a"]) == 1


def test_exact_quota_arithmetic():
    # floor(0.7 * 90) is 63 exactly; a float product would give 62.
    q = split.split_quotas({"only": 90})
    assert q["only"][0] == 63


@pytest.fixture(scope="module")
def users(spark):
    rows = [(u, "a" if u % 3 == 0 else ("b" if u % 3 == 1 else "c")) for u in range(1, 1001)]
    rows.append((5000, "lonely"))
    return spark.createDataFrame(rows, "user_id bigint, segment string")


def test_split_sizes_disjoint_complete_and_repeatable(spark, users):
    out = split.stratified_split(users, "user_id", "segment", seed=42, rows_per_bucket=97)
    rows = out.collect()
    assert len(rows) == 1001 and len({r.user_id for r in rows}) == 1001
    sizes = {s: sum(1 for r in rows if r.split == s) for s in split.SPLITS}
    assert sizes["train"] == 700 and sizes["validation"] == 150 and sizes["test"] == 151
    again = split.stratified_split(users.repartition(7), "user_id", "segment", seed=42)
    assert sorted((r.user_id, r.split) for r in rows) == sorted((r.user_id, r.split) for r in again.collect())
    other = split.stratified_split(users, "user_id", "segment", seed=7)
    assert sorted((r.user_id, r.split) for r in rows) != sorted((r.user_id, r.split) for r in other.collect())


def test_sample_exact_size_and_independent_purposes(spark, users):
    a = {r.user_id for r in split.sample_users(users, "user_id", 100, 42, "pool", rows_per_bucket=50).collect()}
    b = {r.user_id for r in split.sample_users(users.repartition(5), "user_id", 100, 42, "pool").collect()}
    c = {r.user_id for r in split.sample_users(users, "user_id", 100, 42, "eval").collect()}
    assert len(a) == 100 and a == b and a != c
    assert split.sample_users(users, "user_id", 5000, 42, "pool").count() == 1001


def test_dense_index_matches_global_row_number(spark):
    df = spark.createDataFrame([(i * 7 % 1013,) for i in range(1013)], "k bigint")
    ours = dense_index(df, "k", ["k"], "idx", rows_per_bucket=50)
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy("k")) - 1)
    joined = ours.join(ref, "k")
    assert joined.filter(F.col("idx") != F.col("ref")).count() == 0
    assert ours.agg(F.min("idx"), F.max("idx")).first() == (0, 1012)


def test_more_tasks_share_more_order_lines(spark):
    orders = spark.range(400).selectExpr("id AS order_id", "id % 50 AS user_id", "if(id % 4 = 0, 'train', 'prior') AS eval_set")
    orders = orders.unionByName(orders.limit(20))
    lines = spark.range(2000).selectExpr("id % 400 AS order_id", "id % 7 AS product_id")
    products = spark.range(6).selectExpr("id AS product_id")
    spread = prepare.prior_lines(orders, lines, products, lines_per_task=100)
    assert spread.rdd.getNumPartitions() == 20
    expected = [(i % 400, i % 7, i % 400 % 50) for i in range(2000) if i % 400 % 4 and i % 7 < 6]
    for found in (spread, prepare.prior_lines(orders, lines, products)):
        assert sorted(map(tuple, found.select("order_id", "product_id", "user_id").collect())) == sorted(expected)


def test_order_lines_stay_spread_when_they_take_few_bytes(spark):
    orders = spark.range(400).selectExpr("id AS order_id", "id % 50 AS user_id", "'prior' AS eval_set")
    lines = spark.range(2000).selectExpr("id % 400 AS order_id", "id % 7 AS product_id")
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        spread = prepare.prior_lines(orders, lines, spark.range(7).selectExpr("id AS product_id"), lines_per_task=100)
        assert spread.rdd.getNumPartitions() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)


def test_history_matrix_is_shared_by_the_given_tasks(spark):
    lines = spark.range(3000).selectExpr("id % 60 AS user_id", "id % 7 AS product_id")
    users = spark.range(50).selectExpr("int(id) AS user_idx", "id AS user_id")
    catalog = spark.range(5).selectExpr("int(id) AS item_idx", "id AS product_id")
    expected = sorted({(i % 60, i % 7) for i in range(3000) if i % 60 < 50 and i % 7 < 5})
    spread = prepare.interaction_matrix(lines, users, catalog, tasks=24)
    assert spread.rdd.getNumPartitions() == 24
    for found in (spread, prepare.interaction_matrix(lines, users, catalog)):
        assert sorted(map(tuple, found.collect())) == expected
