"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)`` that is not itself the least of its component.

    Alternates two steps until nothing changes: every node hands its greater
    neighbours to its least neighbour, then its smaller ones.  Paths shrink
    by a constant factor, so the passes grow with the logarithm of the
    longest path.  Minima are combined before the shuffle and joined back,
    which lets a node with very many neighbours be split over tasks.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                          F.col("m").alias("b"))
        current = saved(down.distinct())
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def merged_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """``roots (node, root)`` after adding ``edges (a, b)``, in the same form.

    Only the edges between different components are followed, each of them
    standing for one node.
    """
    between = edges
    for end in ("a", "b"):
        known = roots.select(F.col("node").alias(end), F.col("root").alias("_root"))
        between = between.join(known, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    moved = connected_components(saved(between.where("a != b").distinct()))
    onward = moved.select(F.col("node").alias("root"), F.col("root").alias("_root"))
    return (roots.join(onward, "root", "left").select("node", F.coalesce("_root", "root").alias("root"))
            .union(moved))
