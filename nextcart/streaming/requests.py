"""Micro-batch serving: answer recommendation requests as files of them arrive.

Request files (``user_id, top_k, exclude_items, min_score_threshold``) land in a folder.
A Structured Streaming query reads them with the declared request schema, and each
micro-batch is answered by the same filtered serving as the batch job
(``nextcart.operators.serving.serve_filtered``), against one item-based model that is
written once when the stream starts. A request that was answered before, in whichever
micro-batch, is not answered again: the stream keeps the distinct requests as keyed state.

Every micro-batch writes its answers and its rejected requests below
``batch_id=<n>`` with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it. Stream progress lives in a checkpoint folder below the
shared checkpoint root unless one is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nextcart.operators import popularity, serving
from nextcart.operators.prepare import Prepared
from nextcart.session import join_path, run_folder, written
from nextcart.sources.tables import RAW_SCHEMAS

REQUEST_SCHEMA = RAW_SCHEMAS["rec_requests"]


@dataclass
class ServingModel:
    """What a stream of requests is answered with: vocabularies, history, similarity, popularity."""

    prep: Prepared
    similarity: DataFrame
    ranking: DataFrame

    @classmethod
    def of(cls, prep: Prepared, similarity: DataFrame) -> "ServingModel":
        """Write the model tables once; every micro-batch reads them."""
        folder = run_folder(similarity.sparkSession, "serving-model")
        ranking = popularity.popularity_ranking(prep.history, prep.catalog)
        return cls(prep, written(similarity, folder, "similarity"), written(ranking, folder, "ranking"))

    def answer(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        return serving.serve_filtered(requests.sparkSession, requests, self.prep, self.similarity, self.ranking)


def read_request_stream(spark: SparkSession, request_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of requests from Parquet files matching ``request_path``.

    ``request_path`` is a folder that request files are added to, or a file pattern such
    as ``<folder>/rec_requests*.parquet``; each new matching file is read once.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(request_path)


def start_request_stream(spark: SparkSession, requests: DataFrame, model: ServingModel, out_dir: str,
                         checkpoint_dir: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Start answering a request stream; answers and rejects go to ``out_dir`` per batch id.

    ``available_now`` processes every request already present and then stops, which
    suits scheduled runs; otherwise the query keeps polling for new files.
    """
    checkpoint = checkpoint_dir or join_path(run_folder(spark, "request-stream"), "checkpoint")

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        answers, rejected = model.answer(batch)
        answers.write.mode("overwrite").parquet(join_path(out_dir, "answers", f"batch_id={batch_id}"))
        rejected.write.mode("overwrite").parquet(join_path(out_dir, "rejected", f"batch_id={batch_id}"))

    # Requests are told apart with their defaults filled in.
    distinct = serving.normalise_requests(requests).select(*REQUEST_SCHEMA.names).dropDuplicates()
    writer = distinct.writeStream.foreachBatch(answer_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every answer written so far, with the micro-batch that produced it."""
    return spark.read.parquet(join_path(out_dir, "answers"))
