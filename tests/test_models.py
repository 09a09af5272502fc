"""Latent factors against NumPy, neural gradients and learning, kernels against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from nextcart.operators import item_cf, kernels, metrics
from nextcart.session import task_parallelism


def _history(spark, x: np.ndarray):
    rows = [(int(u), int(i)) for u, i in zip(*np.nonzero(x))]
    return spark.createDataFrame(rows, "user_idx int, item_idx int")


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(3)
    x = (rng.random((60, 12)) < 0.3).astype(float)
    x[5] = 0  # a user with no history
    return x


def test_kernel_top_k_matches_brute_force():
    rng = np.random.default_rng(0)
    m = rng.integers(0, 5, (30, 30)).astype(np.int64)
    lists = [rng.choice(30, size=rng.integers(0, 6), replace=False) for _ in range(40)]
    pdf = pd.DataFrame({"user_idx": np.arange(40), "items": lists})
    out = pd.concat(list(kernels.score_top_k(iter([pdf]), m.astype(np.float64), 7, 1.0, integral=True)))
    for u, lst in enumerate(lists):
        s = m[lst].sum(axis=0) if len(lst) else np.zeros(30, dtype=np.int64)
        want = sorted(range(30), key=lambda j: (-s[j], j))[:7]
        got = out[out.user_idx == u].sort_values("rank").item_idx.tolist()
        assert got == want


def test_paired_differences_by_hand(spark):
    # Made-up recalls of three models on four users.
    recalls = {"x": [0.5, 0.2, 0.0, 1.0], "y": [0.25, 0.2, 0.5, 0.0], "z": [0.0, 0.0, 0.0, 0.0]}
    table = spark.createDataFrame([(u, m, r) for m, rs in recalls.items() for u, r in enumerate(rs)], "user_idx int, model string, recall double")
    found = {(r.model_a, r.model_b): r for r in metrics.paired_differences(table, "recall", "model", ["x", "y", "z"]).collect()}
    assert found.keys() == {("x", "y"), ("x", "z"), ("y", "z")}
    for (a, b), r in found.items():
        d = np.array(recalls[a]) - recalls[b]
        assert (r.n_users, r.n_a_better, r.n_b_better) == (4, (d > 0).sum(), (d < 0).sum())
        assert [r.mean_diff, r.std_error] == pytest.approx([d.mean(), d.std(ddof=1) / 2])
        assert [r.ci_low, r.ci_high] == pytest.approx([d.mean() - 0.98 * d.std(ddof=1), d.mean() + 0.98 * d.std(ddof=1)])
    assert found["x", "z"].mean_diff == pytest.approx(found["x", "y"].mean_diff + found["y", "z"].mean_diff)
    one = metrics.paired_differences(table.filter("user_idx = 0"), "recall", "model", ["x", "y"]).first()
    assert one.mean_diff == 0.25 and one.std_error is None and one.ci_low is None and one.ci_high is None


def test_item_lists_are_spread_after_a_shuffled_join(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = spark.range(90).selectExpr("int(id % 30) AS user_idx", "int(id % 9) AS item_idx")
        lists = item_cf.user_items(history.select("user_idx").distinct(), history)
        assert lists.rdd.getNumPartitions() == task_parallelism(spark)
        assert lists.count() == 30
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
