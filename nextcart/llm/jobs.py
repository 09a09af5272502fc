"""Jobs that apply the text operators to the tables of a data folder.

Each takes (spark, data_dir) and returns a DataFrame with one row per document, page or
piece; lengths count code points and hashes are lower-case hex unless said otherwise.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm import (filter_audit, packing, pseudonyms, quality, secret_scan, shingle_join, shuffle, source_divergence,
                          source_mix, vector_copies, web_archive)
from nextcart.llm.common import read_table, scratch, whole_text


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on: text counts, the fixed rules and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_documents(docs).select("doc_id", "_counts.*", "base_failed", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where passwords, access keys and other secrets stand in the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.scan_documents(docs).select("doc_id", "_secrets.*")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in one random order, written as 40 shards of equal row counts.

    ``law`` names what is held even: the shards' ``rows``. Growing the number of shards
    deals all rows anew, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    shards = shuffle.shuffle_into_shards(docs, shards=40, seed=17)
    return shards.select(
        "doc_id", shuffle.record_size().alias("size"), F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 1024 tokens: where each piece lies."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, packing.default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read each back through the capture index: what was stored, and how."""
    pages = read_table(spark, data_dir, "pages")
    folder = web_archive.archive_pages(pages, scratch(spark, "web-archive"))
    return web_archive.read_captures(pages, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a model sees how often, and in which block, once small sources count for more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return source_mix.mix_sources(docs, seed=17).select("doc_id", "source", "_mix.*")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and names of mailboxes.

    The key comes from the setting ``spark.nextcart.pseudonym.key``. Where that is unset,
    a new key links equal values within this run only.
    """
    key = spark.conf.get("spark.nextcart.pseudonym.key", None) or secrets.token_hex(32)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise_documents(docs, key.encode()).select(
        "doc_id", "text", F.col("_replaced").alias("replaced"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies: documents connected by 90 % of shared three-word shingles."""
    return shingle_join.link_documents(read_table(spark, data_dir, "documents"), size=3, percent=90)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order they could be applied in."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_filters(filter_audit.judge_documents(docs, labels))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of each source differs from that of the others in its language, and by which terms."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label, and which vector of each group to keep."""
    return vector_copies.link_vectors(read_table(spark, data_dir, "embeddings"))
