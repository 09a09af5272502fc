"""Report sinks: nested JSON documents and CSV tables, written and read through Spark."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from nextcart.sources.stores import read_params, write_params


def rows_of(df: DataFrame) -> list[dict]:
    """A small result table (one row per table, split, model or trial) as JSON-ready dicts."""
    return [r.asDict(recursive=True) for r in df.collect()]


def write_json_report(spark: SparkSession, document: dict, path: str) -> None:
    """Write a nested report as one JSON document (overwrites)."""
    write_params(spark, json.loads(json.dumps(document, default=_plain)), path)


def read_json_report(spark: SparkSession, path: str) -> dict:
    return read_params(spark, path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report table as one CSV file with a header (overwrites)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def _plain(value):
    if hasattr(value, "item"):
        return value.item()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return str(value)
