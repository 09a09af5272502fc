"""Two-pass external shuffle: a uniform random order of any number of records, in shards.

The first pass scatters the records over buckets by a seeded hash, as many as it takes
for one to fit in a task's memory. The second shuffles each bucket with Fisher-Yates and
lays the buckets end to end. Shards are equal stretches of that order, so their row
counts differ by one at most, and each bucket is written to the one or two shards that
it reaches into.

The order depends on the seed and the records only: a task that is run again after a
lost executor, or a cluster of another size, gives the same order.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import scratch, written

BUCKET_BYTES = 64 << 20
MOST_PARTITIONS = 20_000
#: What a record takes besides its text.
RECORD_BYTES = 16


def record_size(text: str = "text") -> Column:
    """Bytes of the text in UTF-8, none if it is missing, and a fixed part."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def _shuffle_bucket(seed: int) -> Callable[[pa.Table], pa.Table]:
    def shuffle(rows: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorted first, a bucket is always shuffled alike.
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("_key", "ascending"), ("_tie", "ascending")]))
        order = list(range(rows.num_rows))
        random.Random(f"{seed}:{rows['_bucket'][0]}").shuffle(order)  # Fisher-Yates
        return rows.take(pa.array(order, pa.int64())).append_column("_place", pa.array(range(len(order)), pa.int64()))

    return shuffle


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int, bucket_bytes: int = BUCKET_BYTES,
                        folder: str | None = None) -> DataFrame:
    """Write the records in random order and return them with ``shard`` and ``slot``.

    Parquet files of the shuffled records lie below ``folder`` (a new shared one if not
    given), in subfolders by shard. ``slot`` counts from 0 within each shard. Missing ids
    and texts are records like any other. Records that agree in both id and text fall
    into one bucket; an empty table gives no shards. Columns named ``shard`` or ``slot``
    are replaced, others are kept.
    """
    folder = folder or scratch(docs.sparkSession, "shuffle")
    docs = docs.drop("shard", "slot")
    total = docs.select(F.sum(record_size()).alias("bytes"), F.count("*").alias("rows")).first()
    n_buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    # The caller's columns stay in a struct of their own, so no name can clash.
    scattered = docs.select(F.struct("*").alias("doc"), key.alias("_key"), F.xxhash64(F.lit(seed + 1), F.col("text")).alias("_tie"),
                            F.pmod(key, F.lit(n_buckets)).cast("int").alias("_bucket"))
    # Where each bucket begins in the whole order, from one count per bucket.
    sizes = scattered.groupBy("_bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = written(sizes.select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_begin")),
                     folder, "buckets")
    schema = T.StructType([*scattered.schema.fields, T.StructField("_place", T.LongType())])
    # Buckets are dealt to partitions in turn, so all tasks have equal shares.
    scattered = scattered.repartitionById(min(n_buckets, MOST_PARTITIONS), "_bucket")
    shuffled = scattered.groupBy("_bucket").applyInArrow(_shuffle_bucket(seed), schema)
    rows = max(1, total["rows"])
    # Shard s holds the places from ceil(s * rows / shards) on.
    dealt = (
        shuffled.join(begins, "_bucket")
        .withColumn("_place", F.col("_begin") + F.col("_place"))
        .withColumn("shard", F.expr(f"cast((_place * {shards}L) div {rows}L as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * {rows}L + {shards - 1}L) div {shards}L"))
        .select("doc.*", "slot", "shard")
    )
    path = f"{folder}/shards"
    dealt.write.mode("overwrite").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)
