"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcart.llm.common import written


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for the nodes of edges (a, b); a component is named by its smallest node.

    In each round every node joins its smallest neighbour, and edges are drawn anew between
    what the nodes joined. At least every other node goes away, so the rounds grow with the
    logarithm of a component's size. Tables are written after each round, which keeps plans
    short and lets a lost task start from files.
    """
    edges = written(edges.select("a", "b").filter("a != b").distinct(), folder, "edges0")
    labels, turn = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("component")), folder, f"joined{turn}")
        if labels is None:
            labels = joined
        else:
            later = joined.select(F.col("node").alias("component"), F.col("component").alias("new"))
            labels = written(labels.join(later, "component", "left").select(
                "node", F.coalesce("new", "component").alias("component")), folder, f"labels{turn}")
        turn += 1
        to_a, to_b = (joined.select(F.col("node").alias(k), F.col("component").alias(f"new_{k}")) for k in "ab")
        edges = written(edges.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                        .filter("a != b").distinct(), folder, f"edges{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) if labels is None else labels
