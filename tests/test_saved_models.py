"""Saved models recommend as the fitted ones did, folds are even, CSV files give the same tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nextcart.operators.split import stratified_folds
from nextcart.plans import training
from nextcart.session import join_path, run_folder
from nextcart.sources import stores
from nextcart.sources.csv_tables import import_csv_tables, read_csv_table


@pytest.fixture(scope="module")
def store(spark, tiny_dir):
    return training.prepared_store(spark, tiny_dir)[0]


@pytest.mark.parametrize("fit", [training.tuned_item_cf, training.tuned_user_cf, training.tuned_svd])
def test_saved_models_recommend_as_fitted(spark, store, fit):
    model, trials = fit(spark, store)
    assert trials.filter("chosen and split = 'validation'").count() == 1
    folder = run_folder(spark, "saved")
    stores.save(spark, folder, model)
    assert training.survives_reload(spark, model, folder, store)
    lists = training.saved_model_lists(spark, folder, store.users, store).collect()
    assert sorted(r.user_id for r in lists) == sorted(r.user_id for r in store.users.collect())
    assert all(len(set(r.products)) == len(r.products) == 10 for r in lists)


def test_a_damaged_save_is_noticed(spark, store):
    model = training.fitted_popularity(store)
    folder = run_folder(spark, "damaged")
    stores.save(spark, folder, model)
    assert training.survives_reload(spark, model, folder, store)
    model.tables["ranking"].filter("rank != 3").write.mode("overwrite").parquet(join_path(folder, "ranking"))
    assert not training.survives_reload(spark, model, folder, store)


def test_prepared_tables_come_back_with_rows_and_types(spark, tiny_dir):
    rows = training.prepared_store_roundtrip(spark, tiny_dir).collect()
    assert {r.artifact for r in rows} == {"users", "items", "history", "pairs"}
    assert all(r.identical and r.n_rows > 0 for r in rows)
    ids = spark.range(3)
    assert not training.same_table(ids, ids.select(F.col("id").cast("int")))
    assert not training.same_table(ids, ids.union(ids.limit(1)))


def test_folds_are_even_overall_and_in_each_segment(spark):
    users = spark.createDataFrame([(u, "ab"[u % 7 == 0] if u != 5 else "c") for u in range(103)], "user_id long, segment string")
    folds = {r.user_id: (r.segment, r.fold) for r in stratified_folds(users, "user_id", "segment", 5).collect()}
    again = stratified_folds(users.repartition(7), "user_id", "segment", 5, rows_per_bucket=10).collect()
    assert folds == {r.user_id: (r.segment, r.fold) for r in again}
    sizes = Counter(fold for _, fold in folds.values())
    assert sorted(sizes.values()) == [20, 20, 21, 21, 21]
    for segment in "ab":
        inside = Counter(fold for s, fold in folds.values() if s == segment)
        assert max(inside.values()) - min(inside.values()) <= 1
    assert stratified_folds(users.limit(0), "user_id", "segment").count() == 0


def test_csv_files_give_typed_tables(spark, tmp_path):
    # Made-up shop exports with quotes, line breaks and columns in another order.
    files = {
        "aisles": 'aisle,aisle_id\n" tea, ""green""\nand \\black ",1\n"",2\n,3\nNA,4\n',
        "departments": "department_id,department\n1,drinks\n",
        "products": "department_id,aisle_id,product_name,product_id\n1,1,Thé,10\n",
        "basket_orders": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
                         "5,1,prior,1,0,8,\n6,1,train,2,3,9,7.0\n6,1,train,2,3,9,7.0\n",
        "order_products_prior": "reordered,add_to_cart_order,product_id,order_id\n0,1,10,5\n",
        "order_products_train": "order_id,product_id,add_to_cart_order,reordered\n6,10,1,1\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    report = {(r.table_name, r.column_name): r for r in
              import_csv_tables(spark, str(tmp_path), os.path.join(tmp_path, "out")).collect()}
    names = {r.aisle_id: r.aisle for r in spark.read.parquet(os.path.join(tmp_path, "out", "aisles.parquet")).collect()}
    assert names == {1: ' tea, "green"\nand \\black ', 2: "", 3: None, 4: "NA"}
    gap = report["basket_orders", "days_since_prior_order"]
    assert (gap.column_type, gap.n_rows, gap.n_null, gap.n_distinct, gap.n_chars) == ("float", 3, 1, 1, None)
    assert report["products", "product_name"].n_chars == 3

    (tmp_path / "aisles.csv").write_text("aisle,aisle_id\ntea,one\n")
    with pytest.raises(Exception, match="aisle_id is no bigint: one"):
        read_csv_table(spark, str(tmp_path / "aisles.csv"), "aisles").collect()
    (tmp_path / "aisles.csv").write_text("aisle\ntea\n")
    with pytest.raises(ValueError, match="lacks declared columns"):
        read_csv_table(spark, str(tmp_path / "aisles.csv"), "aisles")
