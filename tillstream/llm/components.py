"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import Workspace


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_together(edges: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and the node, to the smallest of them; edges point from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return least.select("a", F.col("low").alias("b")).union(others).distinct()


def connected(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Return (node, root) for every node on an edge (a, b); the root is the component's smallest node.

    Each pass keeps or lowers the number of edges and ends in stars around the
    roots after a few passes, also for long chains. A node's smallest
    neighbour is found by a partial aggregate, so a node with very many edges
    sends one row per task. Edges from a node to itself, and null nodes, are ignored.
    """
    edges = space.save(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0"
    )
    state = None
    turn = 0
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = seen
        turn += 1
        edges = space.save(_smaller_together(_towards_smallest(edges)), f"{name}-{turn}")
        space.drop(f"{name}-{turn - 1}")
