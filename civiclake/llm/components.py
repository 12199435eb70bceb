"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.staging import stage


def _point_to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node around it.

    ``upward``: move the larger neighbours (they keep one edge each); otherwise
    the node itself and its smaller neighbours.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = both.where("b > a") if upward else both
    moved = near.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not upward:
        moved = moved.union(smallest.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named after its smallest node.

    Alternates two steps that pull each neighbourhood towards its smallest
    member until every edge points at a component's smallest node.  Edges never
    grow in number, and a node with very many neighbours is combined before the
    shuffle.
    """
    edges = stage(edges.where("a <> b").distinct(), "edges")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == mark or found[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        mark = found
        edges = stage(_point_to_smallest(_point_to_smallest(edges, True), False), "edges")
