"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for links ``a``, ``b`` between longs.

    Each round hangs every node on its smallest neighbour: first its larger neighbours, then its
    smaller ones. Chains shorten by half or more, so the rounds grow with the logarithm of the
    longest chain. A node with very many neighbours is met only in sums and in joins of stored
    tables, which Spark can split. The joins shuffle both sides, so no table of nodes passes
    through the driver. Nodes without links are not returned.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """Link the larger (or smaller) neighbours of every node to its smallest neighbour."""
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
        moved = both.join(least.hint("merge"), "a")
        if larger:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        return moved.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while before != now:
        edges = materialize(hang(hang(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
