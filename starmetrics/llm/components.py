"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each edge with the smallest neighbour of its ``node``, the node itself included."""
    low = edges.groupBy(node).agg(F.min(other).alias("low"))
    return edges.join(low.withColumn("low", F.least("low", node)), node)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    Alternates two steps until the edges stop changing: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each step is an aggregation and a join on a node, so a node with very many
    edges is combined before the shuffle and split by adaptive execution. The
    number of rounds grows with the logarithm of the longest path. Every round
    is checkpointed, so a lost executor costs one round at most.

    Self-edges and edges with a NULL end are ignored; nodes without other edges
    are not returned.
    """
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = edges.where(F.col("a") != F.col("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        small = _to_smallest(large, "a", "b")
        small = small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = small.select(F.col("e.a").alias("a"), F.col("e.low").alias("b")).where("a != b").distinct().checkpoint()
