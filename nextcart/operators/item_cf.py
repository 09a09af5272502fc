"""Item-based collaborative filtering.

S(i, j) = users holding both i and j / sqrt(buyers of i x buyers of j), over the binary
history X. A user's score for item j is the sum of S(i, j) over the items i they hold;
their own purchases stay eligible and the diagonal of S is 1.

Fitting counts the users of each pair of items. Each task counts the pairs of its users in a
matrix, and the matrices are added up. For catalogs too large for that, X is joined with itself
on the user. Long histories are then cut into blocks, and the pairs of two blocks are formed in
one task, so a user who holds the whole catalog is spread over many.

Scoring goes through S by blocks of columns. A block has a bounded size, is shipped to every
executor as a dense integer matrix, and each task scores its users against it with NumPy and
keeps the best k; the lists of the blocks are then merged. A catalog of a few thousand
products is one block, and a larger one takes more of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.functions.scores import SCALE, cosine, to_fixed
from nextcart.operators import kernels
from nextcart.session import run_folder, ship_package, task_parallelism, written

#: Size of a block of columns, which every executor holds.
MAX_MATRIX_BYTES = 512 * 1024 * 1024
#: Items of one user whose pairs are formed in one task.
HISTORY_BLOCK = 500
#: Items whose pairs a task counts in a matrix (200 MB); with more of them X is joined with itself.
MATRIX_ITEMS = 5000

RECS_SCHEMA = T.StructType([
    T.StructField("user_idx", T.IntegerType()),
    T.StructField("item_idx", T.IntegerType()),
    T.StructField("score_fp", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("user_idx", T.IntegerType()),
    T.StructField("item_idx", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def item_buyers(history: DataFrame) -> DataFrame:
    """(item_idx, n_buyers) for items with at least one buyer."""
    return history.groupBy("item_idx").agg(F.count(F.lit(1)).alias("n_buyers"))


def co_occurrence(history: DataFrame, block: int = HISTORY_BLOCK, items: DataFrame | None = None,
                  matrix_items: int = MATRIX_ITEMS) -> DataFrame:
    """(item_idx, neighbor_idx, n_both): users holding both items, diagonal included.

    ``items`` (item_idx) lists the items of the history, if they are known already. Up to
    ``matrix_items`` of them are counted in matrices, more by a join in which histories are
    cut into parts of ``block`` items. Only pairs with item_idx <= neighbor_idx are counted;
    the catalog-sized result is mirrored.
    """
    known = (history if items is None else items).select("item_idx").dropna().distinct().limit(matrix_items + 1).toArrow()
    if known.num_rows > matrix_items:
        counts = _joined_pairs(history, block)
    else:
        counts = _pairs_by_matrix(history, np.sort(known.column("item_idx").to_numpy()))
    pair, mirrored = F.struct("item_idx", "neighbor_idx"), F.struct(
        F.col("neighbor_idx").alias("item_idx"), F.col("item_idx").alias("neighbor_idx"))
    both = F.when(F.col("item_idx") == F.col("neighbor_idx"), F.array(pair)).otherwise(F.array(pair, mirrored))
    return counts.select(F.explode(both).alias("pair"), "n_both").select("pair.*", "n_both")


def _pairs_by_matrix(history: DataFrame, items: np.ndarray) -> DataFrame:
    """Counts of pairs, item_idx <= neighbor_idx; every user's rows are in one task."""
    ship_package(history.sparkSession)
    kind = history.schema["item_idx"].dataType.simpleString()
    rows = history.select("user_idx", "item_idx").dropna().repartition("user_idx").sortWithinPartitions("user_idx", "item_idx")
    return rows.mapInArrow(partial(kernels.count_pairs, items=items), f"item_idx {kind}, neighbor_idx {kind}, n_both bigint").groupBy(
        "item_idx", "neighbor_idx").agg(F.sum("n_both").alias("n_both"))


def _joined_pairs(history: DataFrame, block: int) -> DataFrame:
    """Counts of pairs, item_idx <= neighbor_idx, by a join of the history with itself.

    A history of more than ``block`` items is dealt into parts, and each pair of its parts is
    a task's work of its own; most histories are one part.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("user_idx")) / block)
    held = history.select("user_idx", "item_idx", parts.alias("_parts")).withColumn(
        "_part", F.pmod(F.hash("item_idx").cast("long"), F.col("_parts")))
    held = held.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).select(
        "user_idx", "item_idx", "_part", F.least("_part", "_other").alias("_i"), F.greatest("_part", "_other").alias("_j"))
    a, b = (held.select("user_idx", "_i", "_j", F.col("item_idx").alias(item), F.col("_part").alias(part))
            for item, part in (("item_idx", "_a"), ("neighbor_idx", "_b")))
    # Pairs within a part are counted where it meets itself.
    pairs = a.join(b, ["user_idx", "_i", "_j"]).filter(
        (F.col("item_idx") <= F.col("neighbor_idx")) & ((F.col("_a") != F.col("_b")) | (F.col("_i") == F.col("_j"))))
    return pairs.groupBy("item_idx", "neighbor_idx").agg(F.count(F.lit(1)).alias("n_both"))


def item_cosine(history: DataFrame) -> DataFrame:
    """S as (item_idx, neighbor_idx, sim, sim_fp), non-zero entries only."""
    buyers = item_buyers(history)
    bi = buyers.select("item_idx", F.col("n_buyers").alias("n_i"))
    bj = buyers.select(F.col("item_idx").alias("neighbor_idx"), F.col("n_buyers").alias("n_j"))
    sim = cosine(F.col("n_both"), F.col("n_i"), F.col("n_j"))
    return (
        co_occurrence(history)
        .join(F.broadcast(bi), "item_idx")
        .join(F.broadcast(bj), "neighbor_idx")
        .select(
            F.col("item_idx").cast("int"),
            F.col("neighbor_idx").cast("int"),
            sim.alias("sim"),
            to_fixed(sim).alias("sim_fp"),
        )
    )


def truncate_similarity(similarity: DataFrame, top_m: int) -> DataFrame:
    """Per row i keep values at or above the row's m-th largest (diagonal counted, ties kept).

    Ranks use the fixed-point value, so values equal up to rounding tie. The window
    partitions by the row item: at most one row per catalog item per group.
    """
    w = Window.partitionBy("item_idx").orderBy(F.desc("sim_fp"))
    return similarity.withColumn("_r", F.rank().over(w)).filter(F.col("_r") <= top_m).drop("_r")


def user_items(users: DataFrame, history: DataFrame) -> DataFrame:
    """(user_idx, items array<int>) for every user of ``users``; empty history gives null.

    Only the history of these users is grouped. The lists feed CPU-heavy Python tasks, so they are spread over an explicit number of
    partitions. A hash of the user is the key, because Spark drops a repartition by the key of the join before it, and then
    merges partitions of few bytes.
    """
    asked = history.join(users.select("user_idx"), "user_idx", "left_semi")
    lists = asked.groupBy("user_idx").agg(F.collect_list("item_idx").alias("items"))
    joined = users.select("user_idx").join(lists, "user_idx", "left")
    return joined.repartition(task_parallelism(users.sparkSession), F.xxhash64("user_idx"))


def column_blocks(n_items: int, max_bytes: int) -> list[tuple[int, int]]:
    """Stretches of items (first, end) whose columns, dense over all items, fit the size limit."""
    width = max(1, max_bytes // (8 * max(1, n_items)))
    return [(first, min(first + width, n_items)) for first in range(0, n_items, width)]


def similarity_block(similarity: DataFrame, n_items: int, first: int, end: int) -> np.ndarray:
    """Columns ``first`` to ``end`` of S as a dense fixed-point matrix (integers held as float64)."""
    inside = (F.col("neighbor_idx") >= first) & (F.col("neighbor_idx") < end)
    table = similarity.filter(inside).select("item_idx", "neighbor_idx", "sim_fp").toArrow()
    matrix = np.zeros((n_items, end - first), dtype=np.float64)
    if table.num_rows:
        matrix[table.column("item_idx").to_numpy(), table.column("neighbor_idx").to_numpy() - first] = table.column("sim_fp").to_numpy()
    return matrix


def by_column_blocks(lists: DataFrame, n_items: int, load: Callable[[int, int], np.ndarray], kernel: Callable,
                     schema: T.StructType, max_bytes: int = MAX_MATRIX_BYTES) -> DataFrame:
    """Run a kernel on user lists and each block of a catalog-by-catalog matrix; the results as one table.

    ``load`` gives the columns of a stretch of items. While there is more than one block, each
    one's result is written before the next is shipped, so one block at a time is held.
    """
    spark, blocks = lists.sparkSession, column_blocks(n_items, max_bytes)
    ship_package(spark)
    if len(blocks) > 1:
        folder = run_folder(spark, "scores")
        lists = written(lists, folder, "lists")
    parts = []
    for first, end in blocks or [(0, 0)]:
        shared = spark.sparkContext.broadcast(load(first, end))

        def run(batches, shared=shared, first=first):
            yield from kernel(batches, shared.value, first_item=first)

        part = lists.mapInPandas(run, schema)
        if len(blocks) > 1:
            part = written(part, folder, f"from{first}")
            shared.destroy()
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def best_of_blocks(recs: DataFrame, n_items: int, k: int, max_bytes: int = MAX_MATRIX_BYTES, order: str = "score_fp",
                   depths: DataFrame | None = None) -> DataFrame:
    """Merge the lists of the blocks: k rows per user, or as many as ``depths`` (user_idx, depth) says."""
    if len(column_blocks(n_items, max_bytes)) <= 1:
        return recs
    w = Window.partitionBy("user_idx").orderBy(F.desc(order), "item_idx")
    ranked = recs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    if depths is None:
        return ranked
    return ranked.join(depths.select("user_idx", F.col("depth").alias("_depth")), "user_idx").filter("rank <= _depth").drop("_depth")


def item_cf_scores(spark: SparkSession, users: DataFrame, history: DataFrame, similarity: DataFrame,
                   n_items: int, max_bytes: int = MAX_MATRIX_BYTES) -> DataFrame:
    """(user_idx, item_idx, score) for every user and item with a positive score."""
    kernel = partial(kernels.score_all, scale=float(SCALE), min_abs=0.0, integral=True)
    similarity = _kept_between_blocks(similarity, n_items, max_bytes)
    return by_column_blocks(user_items(users, history), n_items, partial(similarity_block, similarity, n_items), kernel,
                            SCORES_SCHEMA, max_bytes)


def item_cf_recommend(spark: SparkSession, users: DataFrame, history: DataFrame, similarity: DataFrame,
                      n_items: int, k: int = 10, max_bytes: int = MAX_MATRIX_BYTES, depth_col: str | None = None) -> DataFrame:
    """(user_idx, item_idx, score_fp, score, rank): top k per user of ``users``, zero scores included.

    With ``depth_col`` (a column of ``users``) each user gets a list of its own length, at most k.
    """
    similarity = _kept_between_blocks(similarity, n_items, max_bytes)
    return recommend_by_blocks(users, history, n_items, partial(similarity_block, similarity, n_items), k, max_bytes, depth_col)


def recommend_by_blocks(users: DataFrame, history: DataFrame, n_items: int, load: Callable[[int, int], np.ndarray], k: int,
                        max_bytes: int = MAX_MATRIX_BYTES, depth_col: str | None = None) -> DataFrame:
    """Top k per user by the fixed-point matrix whose columns ``load`` gives."""
    lists = user_items(users, history)
    depths = users.select("user_idx", F.col(depth_col).alias("depth")) if depth_col else None
    if depth_col:
        lists = lists.join(depths, "user_idx")
    kernel = partial(kernels.score_top_k, k=k, scale=float(SCALE), integral=True, depth_col="depth" if depth_col else None)
    return best_of_blocks(by_column_blocks(lists, n_items, load, kernel, RECS_SCHEMA, max_bytes), n_items, k, max_bytes, depths=depths)


def _kept_between_blocks(similarity: DataFrame, n_items: int, max_bytes: int) -> DataFrame:
    """S itself for one block; written, so that it is computed once, for several."""
    if len(column_blocks(n_items, max_bytes)) <= 1:
        return similarity
    return written(similarity.select("item_idx", "neighbor_idx", "sim_fp"), run_folder(similarity.sparkSession, "similarity"), "similarity")
