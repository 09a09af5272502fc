"""Micro-batch serving: streamed answers equal batch answers, and replays add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from nextcart.functions.scores import to_fixed
from nextcart.operators.prepare import Prepared
from nextcart.operators.serving import serve_filtered
from nextcart.plans import serving_jobs
from nextcart.session import join_path, run_folder
from nextcart.streaming import requests as rs

ANSWER_COLS = ["user_id", "top_k", "min_score_threshold", "exclude_items", "product_id", "score", "rank"]


def _model(spark) -> rs.ServingModel:
    sim = spark.createDataFrame([(0, 0, 1.0), (0, 1, 0.5), (1, 0, 0.5), (1, 1, 1.0), (2, 2, 1.0)],
                                "item_idx int, neighbor_idx int, sim double").withColumn("sim_fp", to_fixed(F.col("sim")))
    history = spark.createDataFrame([(0, 0), (1, 2)], "user_idx int, item_idx int")
    users = spark.createDataFrame([(0, 10), (1, 20)], "user_idx int, user_id bigint")
    catalog = spark.createDataFrame([(0, 100, 3), (1, 200, 2), (2, 300, 1)],
                                    "item_idx int, product_id bigint, n_purchases bigint")
    return rs.ServingModel.of(Prepared(None, catalog, catalog, None, users, history, None), sim)


def _requests(spark, rows):
    return spark.createDataFrame(rows, rs.REQUEST_SCHEMA)


def _run(spark, request_dir, model, out, checkpoint):
    query = rs.start_request_stream(spark, rs.read_request_stream(spark, request_dir), model, out,
                                    checkpoint_dir=checkpoint, available_now=True)
    query.awaitTermination()


def test_stream_answers_each_new_file_once(spark):
    model = _model(spark)
    base = run_folder(spark, "stream-test")
    request_dir, out, checkpoint = (join_path(base, p) for p in ("requests", "out", "checkpoint"))
    # Made-up requests for the test: defaults, an exclusion list with a null element,
    # a threshold, a repeated request, an unknown user and invalid requests.
    first = _requests(spark, [
        (10, None, None, None), (10, 2, [100, None], None), (10, 2, [100, None], None),
        (999, 1, None, None), (-1, None, None, None), (20, 101, None, None),
    ])
    # The second file repeats two answered requests, one of them with its defaults spelled out.
    repeated = [(10, 2, [100], 0.0), (10, 5, [], None)]
    second = _requests(spark, [(20, 3, [], 0.5), (10, 5, None, 0.6), (20, 3, None, 1.5)])

    first.write.mode("append").parquet(request_dir)
    _run(spark, request_dir, model, out, checkpoint)
    _run(spark, request_dir, model, out, checkpoint)      # nothing new: no batch, no extra rows
    after_first = rs.read_answers(spark, out)
    assert after_first.select("batch_id").distinct().count() == 1
    want_first, rejected_first = serve_filtered(spark, first, model.prep, model.similarity)
    got = after_first.select(*ANSWER_COLS)
    assert got.exceptAll(want_first).isEmpty() and want_first.exceptAll(got).isEmpty()
    assert spark.read.parquet(join_path(out, "rejected")).count() == rejected_first.count() == 2

    second.unionByName(_requests(spark, repeated)).write.mode("append").parquet(request_dir)
    _run(spark, request_dir, model, out, checkpoint)
    answers = rs.read_answers(spark, out)
    assert answers.select("batch_id").distinct().count() == 2
    want_second, _ = serve_filtered(spark, second, model.prep, model.similarity)
    new = answers.filter(F.col("batch_id") == 1).select(*ANSWER_COLS)
    assert new.exceptAll(want_second).isEmpty() and want_second.exceptAll(new).isEmpty()
    assert spark.read.parquet(join_path(out, "rejected")).count() == 3


def test_stream_job_equals_batch_job(spark, tiny_dir):
    streamed = serving_jobs.serve_request_stream(spark, tiny_dir)
    batch = serving_jobs.serve_filtered_requests(spark, tiny_dir)
    assert streamed.columns == batch.columns
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
