"""Near copies among embeddings, by a forest of random-projection trees.

A tree cuts the vectors of one label in two, across a random direction, again and again
until few are left. Vectors near a cut go to both sides, so close ones are seldom parted;
and a pair that one tree parts meets in another. The deeper the trees, the more of them are
grown, so that the chance to miss a pair stays below ``MISSED`` at any size. Cuts keep off
crowded places, so a group of near copies is not cut up however large it is. Within each
leaf all vectors are compared, in double precision.

The cuts are fitted on a sample of at most ``SAMPLE`` vectors, and every vector is then sent
down the trees. Leaves that stay large, because their vectors are nearly equal or the sample
was too coarse, are compared block by block in tasks of their own, without any loss.

Equal vectors are one class from the start. Links are never listed one by one: a leaf
reports for each class how many links it has that no earlier leaf saw, and one edge that
ties it to what it is connected with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import join_groups, scratch, written
from nextcart.llm.components import connected_components

LINKED = 0.93
SAMPLE = 50_000
LEAF, BLOCK = 1024, 2048
#: How far from a cut vectors go to both sides; projections of unit vectors spread by about 1.
MARGIN = 0.125
#: Places to cut at, as shares of a node's vectors, and the share that may lie within the margin.
CUTS = [0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7, 0.25, 0.75]
MOST_SPILLED = 0.2
#: Share of its node's vectors that a side of a cut has, as a rule.
SIDE = 0.55
#: Chance that a cut leaves together two vectors at a cosine of 0.93: the gap between their
#: projections is normal, and only gaps wider than both margins can part them.
TOGETHER = 0.955
MISSED = 0.01
MOST_TREES = 24
#: Sampled vectors that a node must have to be cut.
LEAST_SAMPLED = 16


def forest_shape(n: float, leaf: int) -> tuple[int, int]:
    """(depth, trees) for n vectors: leaves of about ``leaf``, and few enough missed pairs."""
    depth = max(0, math.ceil(math.log(max(n, 1) / leaf) / -math.log(SIDE)))
    if not depth:
        return 0, 1
    return depth, min(MOST_TREES, math.ceil(math.log(MISSED) / math.log(1 - TOGETHER**depth)))


def direction(tree: int, level: int, size: int) -> np.ndarray:
    """The direction that a tree cuts along at a level; the same in every task."""
    return np.random.default_rng([tree, level]).standard_normal(size)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(1, keepdims=True))


def fit_tree(sample: np.ndarray, tree: int, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level and node, up to where vectors go left and from where they go right.

    A node with few sampled vectors, or crowded wherever it could be cut, sends all to the left.
    """
    node, rows, levels = np.zeros(len(sample), np.int64), np.arange(len(sample)), []
    for level in range(depth):
        along = sample @ direction(tree, level, sample.shape[1])
        left, right = np.full((2, 1 << level), np.inf)
        order = np.argsort(node, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            if len(part) >= LEAST_SAMPLED:
                places = np.sort(along[rows[part]])
                cuts = np.quantile(places, CUTS)
                spilled = np.searchsorted(places, cuts + MARGIN) - np.searchsorted(places, cuts - MARGIN)
                free = cuts[spilled <= MOST_SPILLED * len(part)]
                if len(free):
                    left[node[part[0]]], right[node[part[0]]] = free[0] + MARGIN, free[0] - MARGIN
        levels.append((left, right))
        rows, node = _descend(along, rows, node, left, right)
    return levels


def _descend(along: np.ndarray, rows: np.ndarray, node: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level down; rows in the spill go on twice."""
    to_left, to_right = along[rows] < left[node], along[rows] >= right[node]
    return np.concatenate((rows[to_left], rows[to_right])), np.concatenate((2 * node[to_left], 2 * node[to_right] + 1))


def leaves(vectors: np.ndarray, forest: list[list[tuple[np.ndarray, np.ndarray]]]) -> list[list[int]]:
    """The leaves that each vector falls into, numbered over all trees."""
    found: list[list[int]] = [[] for _ in vectors]
    for tree, levels in enumerate(forest):
        rows, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level, (left, right) in enumerate(levels):
            rows, node = _descend(vectors @ direction(tree, level, vectors.shape[1]), rows, node, left, right)
        for row, leaf in zip(rows.tolist(), node.tolist()):
            found[row].append(tree << 40 | leaf)
    return found


def _fit_forests(classes: DataFrame, n: int, leaf: int, sample: int) -> dict[str, list]:
    """A forest for each space (label and vector length) in a sample drawn by class."""
    drawn = classes if n <= sample else classes.filter(
        F.pmod(F.xxhash64("class_id"), F.lit(1 << 32)) < int((1 << 32) * sample / n))
    table = drawn.select("space", "embedding").limit(sample).toArrow()
    spaces, forests = np.array(table["space"].to_pylist(), object), {}
    for space in set(spaces):
        own = unit_vectors(table["embedding"].filter(pa.array(spaces == space)).combine_chunks())
        depth, trees = forest_shape(len(own) * max(1.0, n / sample), leaf)
        forests[space] = [fit_tree(own, tree, depth) for tree in range(trees)]
    return forests


def _links_of_cell(least_cosine: float):
    def compare(cell: pa.Table) -> pa.Table:
        leaf, i, j = (cell[c][0].as_py() for c in ("leaf", "i", "j"))
        block, ids, copies = (cell[c].to_numpy() for c in ("block", "class_id", "copies"))
        vectors, met = unit_vectors(cell["embedding"].combine_chunks()), cell["leaves"].to_pylist()
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        linked = vectors[a] @ vectors[b].T >= least_cosine
        linked &= ids[a][:, None] != ids[b]
        some_a, some_b = linked.any(1), linked.any(0)
        a, b, linked = a[some_a], b[some_b], linked[some_a][:, some_b]
        # Pairs that also share a leaf with a smaller number were counted there.
        earlier = {x: k for k, x in enumerate({x for r in {*a, *b} for x in met[r] if x < leaf})}
        seen = np.zeros((len(ids), len(earlier)), np.float32)
        for r in {*a, *b}:
            seen[r, [earlier[x] for x in met[r] if x < leaf]] = 1
        new = linked & (seen[a] @ seen[b].T == 0)
        # What is connected within the cell takes the smallest id found there.
        top, last = np.iinfo(np.int64).max, None
        low_a, low_b = ids[a], ids[b]
        while len(a) and (last is None or not np.array_equal(last, low_a)):
            last = low_a
            low_b = np.minimum(low_b, np.where(linked, low_a[:, None], top).min(0))
            low_a = np.minimum(low_a, np.where(linked, low_b, top).min(1))
        sides = [(ids[a], new @ copies[b], low_a)] + ([(ids[b], copies[a] @ new, low_b)] if i != j else [])
        out = [np.concatenate([side[k] for side in sides]).astype(np.int64) for k in range(3)]
        return pa.Table.from_arrays([pa.array(c) for c in out], names=["class_id", "links", "joined"])

    return compare


def _can_link(vector: Column) -> Column:
    """Whether a vector has a direction: no missing or infinite parts, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, least_cosine: float = LINKED, leaf: int = LEAF, block: int = BLOCK,
                 sample: int = SAMPLE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors link when they have one label and a cosine of at least ``least_cosine``.
    ``component_id`` is the smallest id that can be reached over links, and ``kept`` marks the
    vector of that id. Vectors without a label, missing, all zero, or with missing or
    non-finite parts link with nothing; nor do vectors of different lengths. Repeated rows
    count as copies of each other. Rows without an id are reported under the smallest id of
    their component, or none. Other columns are left out; an empty table stays empty.
    """
    folder = scratch(vectors.sparkSession, "vectors")
    usable = F.col("label").isNotNull() & _can_link(F.col("embedding"))
    space = F.when(usable, F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string")))
    # Two hashes tell vectors apart; a third one would not be safer than the disks are.
    same = F.struct(F.xxhash64(space, "embedding").alias("x"), F.xxhash64(F.lit(1), "embedding", space).alias("y"))
    rows = written(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", space.alias("space"),
                                  F.when(usable, same).alias("same")), folder, "rows")
    groups = written(rows.filter("space is not null").groupBy("same").agg(
        F.min("row").alias("class_id"), F.count("*").alias("copies"), F.min("vec_id").alias("least")), folder, "classes")
    classes = rows.select(F.col("row").alias("class_id"), "space", "embedding").join(groups.select("class_id", "copies"), "class_id")

    forests = vectors.sparkSession.sparkContext.broadcast(_fit_forests(classes, groups.count(), leaf, sample))
    placed_schema = T.StructType([*classes.schema.fields, T.StructField("leaves", T.ArrayType(T.LongType()))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch["space"].to_pylist(), object)
            for space in set(spaces):
                own = batch.filter(pa.array(spaces == space))
                # A space that the sample missed is small, and one leaf.
                found = leaves(unit_vectors(own["embedding"]), forests.value.get(space, [[]]))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found, pa.list_(pa.int64()))], names=placed_schema.names)

    placed = classes.mapInArrow(place, placed_schema)
    full = written(placed.select("space", F.explode("leaves").alias("leaf")).groupBy("space", "leaf").agg(
        F.ceil(F.count("*") / block).alias("blocks")).filter("blocks > 1"), folder, "full")
    cells = placed.withColumn("leaf", F.explode("leaves")).join(full, ["space", "leaf"], "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1).cast("long"))).withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumns(
        {"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("blocks", "other")
    found = written(cells.groupBy("space", "leaf", "i", "j").applyInArrow(
        _links_of_cell(least_cosine), "class_id long, links long, joined long"), folder, "found")

    components = connected_components(found.select(F.col("class_id").alias("a"), F.col("joined").alias("b")), folder)
    components = components.join(groups.select(F.col("class_id").alias("node"), "least"), "node")
    names = components.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    named = join_groups(components.select("node", "component"), written(names, folder, "names"), "component", "n")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    done = written(groups.join(links, "class_id", "left").join(
        named.select(F.col("node").alias("class_id"), "component_id"), "class_id", "left").select(
        "same", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id")), folder, "done")
    linked = join_groups(rows.select("vec_id", "same").filter("same is not null"), done, "same", "copies")
    alone = rows.filter("same is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
