"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes to
the shared folder and reads again for the next stage. A run that stops can thus go on from
the last written stage, and no plan grows long. Up to the last, stages keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm import packing, quality, secret_scan, shingle_join, source_mix
from nextcart.llm.common import named, read_table, scratch, written
from nextcart.session import ship_package


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are outliers among their peers."""
    ship_package(spark)
    judged = quality.judge_documents(docs.select("text", "lang", "source", F.struct("*").alias("doc")))
    return judged.filter("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id.

    Rows are told apart by a stored number, as ids can be missing or repeated. A missing id
    counts as the largest.
    """
    ship_package(spark)
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), scratch(spark, "copies"), "rows")
    links = shingle_join.link_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), size=5, percent=80)
    placed = links.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    first = placed.groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts by a mark."""
    ship_package(spark)
    return secret_scan.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*named(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources are even enough, and put all in mixed order."""
    order = ["_mix.block", "_mix.place", "doc_id"]
    mixed = source_mix.mix_sources(docs.select("doc_id", "text", "source", F.struct("*").alias("doc")), seed=17)
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into sequences of at most 1024 tokens."""
    ship_package(spark)
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the pieces of the packed sequences."""
    folder, docs = scratch(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), folder, f"stage{number}")
    return docs
