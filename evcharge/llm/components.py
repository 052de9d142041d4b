"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the least node of its neighbourhood."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(back) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    both = near.join(least, "a")
    if large:
        moved = both.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge (a, b): root is the least node reachable.

    Two-step star contraction: the number of rounds grows with the logarithm of
    the graph's size, and no step gathers a component in one place. Every round
    is written to the shared work folder.
    """
    state = edges.where("a != b").select("a", "b").distinct()
    size = None
    while True:
        state = stored(_star(_star(state, large=True), large=False), "components")
        found = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == size:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        size = tuple(found)
