"""Connected components of a graph given by its edges, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcraft.llm.shared_tables import stored


def _to_least(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour of a node to the least of them: larger neighbours, or only smaller ones with the node."""
    both = edges if smaller_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.xxhash64("a").alias("key"), F.col("a").alias("node"), F.least("a", "m").alias("m"))
    met = both.withColumn("key", F.xxhash64("a")).join(least, "key").filter("a = node")
    if smaller_only:
        linked = met.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    else:
        linked = met.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every node but the least of each component, from edges (``a``, ``b``).

    Alternates between linking larger neighbours and smaller ones to the least
    neighbour, until each component is a star around its least node; rounds
    grow with the logarithm of a component's size.  Loops and repeated edges
    don't matter.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        edges = stored(_to_least(_to_least(edges, False), True), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
