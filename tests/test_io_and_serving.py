"""Sources and sinks (ingest, stores, reports) and filtered serving on built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nextcart.functions.scores import to_fixed
from nextcart.operators.prepare import Prepared
from nextcart.operators.profile import fingerprint
from nextcart.operators.serving import serve_filtered
from nextcart.session import join_path, run_folder
from nextcart.sources import reports, stores
from nextcart.sources.ingest import ingest_basket_tables
from nextcart.sources.tables import read_table, scan_projected


def test_projected_scan_reads_only_named_columns(spark, tiny_dir):
    df = scan_projected(spark, tiny_dir, "basket_orders", ["order_id", "user_id", "eval_set", "order_number"])
    assert df.dtypes == [("order_id", "bigint"), ("user_id", "bigint"), ("eval_set", "string"), ("order_number", "smallint")]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_dow" not in plan
    full = read_table(spark, tiny_dir, "basket_orders").select(*df.columns)
    assert df.exceptAll(full).isEmpty() and full.exceptAll(df).isEmpty()


def test_ingest_counts_add_up_and_rerun_overwrites(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = run_folder(spark, "ingest-test")
    first = {r.table_name: r for r in ingest_basket_tables(spark, data_dir, out).collect()}
    again = {r.table_name: r for r in ingest_basket_tables(spark, data_dir, out).collect()}
    for name, r in first.items():
        assert r.n_read == r.n_written + r.n_quarantined
        assert again[name] == r
        assert spark.read.parquet(join_path(out, "tables", name)).count() == r.n_written


def test_fingerprint_laws(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "id int, s string")
    base = fingerprint("t", a).first().digest
    assert fingerprint("t", a.repartition(3).orderBy(F.desc("id"))).first().digest == base
    assert fingerprint("t", a.dropDuplicates()).first().digest != base
    b = spark.createDataFrame([(1, "x"), (2, ""), (2, None)], "id int, s string")
    assert fingerprint("t", b).first().digest != base


def test_model_and_report_round_trip(spark):
    folder = run_folder(spark, "store-test")
    table = spark.createDataFrame([(0, 1, 0.5)], "item_idx int, neighbor_idx int, sim double")
    stores.save_model(spark, folder, "item_based_cf", {"similarity": table}, {"top_m": 50})
    kind, tables, params = stores.load_model(spark, folder)
    assert kind == "item_based_cf" and params == {"top_m": 50}
    assert tables["similarity"].collect() == table.collect()
    reports.write_json_report(spark, {"a": {"b": [1, 2]}, "c": 0.5}, join_path(folder, "report"))
    assert reports.read_json_report(spark, join_path(folder, "report")) == {"a": {"b": [1, 2]}, "c": 0.5}


def test_prepared_store_keeps_types_and_partitions(spark):
    folder = run_folder(spark, "prepared-test")
    users = spark.createDataFrame([(0, 10), (1, 20)], "user_idx int, user_id bigint")
    items = spark.createDataFrame([(0, 100, None)], "item_idx int, product_id bigint, product_name string")
    history = spark.createDataFrame([(0, 0)], "user_idx int, item_idx int")
    pairs = spark.createDataFrame([(0, 0, "train"), (1, 0, "test")], "user_idx int, item_idx int, split string")
    stores.save_prepared(stores.PreparedStore(users, items, history, pairs), folder)
    back = stores.load_prepared(spark, folder)
    assert back.pairs.dtypes == pairs.dtypes
    assert sorted(back.pairs.collect()) == sorted(pairs.collect())
    assert any(name.startswith("split=") for name in os.listdir(join_path(folder, "pairs")))


def test_filtered_requests(spark):
    sim = spark.createDataFrame([(0, 0, 1.0), (0, 1, 0.5), (1, 0, 0.5), (1, 1, 1.0), (2, 2, 1.0)],
                                "item_idx int, neighbor_idx int, sim double").withColumn("sim_fp", to_fixed(F.col("sim")))
    history = spark.createDataFrame([(0, 0), (1, 2)], "user_idx int, item_idx int")
    users = spark.createDataFrame([(0, 10), (1, 20)], "user_idx int, user_id bigint")
    catalog = spark.createDataFrame([(0, 100, 3), (1, 200, 2), (2, 300, 1)], "item_idx int, product_id bigint, n_purchases bigint")
    prep = Prepared(None, catalog, catalog, None, users, history, None)
    # Made-up requests for the test: defaults, exclusions with a null element, a threshold,
    # a repeated request, an unknown user and three invalid requests.
    requests = spark.createDataFrame([
        (10, None, None, None),
        (10, 2, [100, None], None),
        (10, 2, [100, None], None),
        (10, 5, None, 0.6),
        (999, 1, None, None),
        (-1, None, None, None),
        (20, 101, None, None),
        (20, 3, None, 1.5),
    ], "user_id bigint, top_k int, exclude_items array<bigint>, min_score_threshold double")
    answers, rejected = serve_filtered(spark, requests, prep, sim)
    rows = answers.collect()
    assert rejected.count() == 3
    default = sorted((r.rank, r.product_id) for r in rows if r.user_id == 10 and r.top_k == 5 and r.min_score_threshold == 0.0)
    assert default == [(1, 100), (2, 200), (3, 300)]
    excl = sorted((r.rank, r.product_id) for r in rows if r.user_id == 10 and r.top_k == 2)
    assert excl == [(1, 200), (2, 300)]
    assert all(r.exclude_items == [100] for r in rows if r.top_k == 2)
    thr = [r.product_id for r in rows if r.min_score_threshold == 0.6]
    assert thr == [100]
    cold = [(r.product_id, r.score) for r in rows if r.user_id == 999]
    assert cold == [(100, 0.0)]


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")


@pytest.mark.parametrize("name", ["aisles", "products", "rec_requests"])
def test_declared_types(spark, tiny_dir, name):
    df = read_table(spark, tiny_dir, name)
    assert "bigint" in {t for _, t in df.dtypes}
