"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored


def _towards_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-hang neighbours of each node on the smallest of them: the larger ones, or the smaller ones and the node."""
    if larger:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges(a, b)``; the component is its smallest node.

    Alternates two steps that keep connectivity and flatten every component to a star; each
    round is written to the shared scratch folder, and their number grows with the logarithm
    of the largest component.
    """
    now = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    state = None
    while True:
        now = stored(_towards_minimum(_towards_minimum(now, True), False), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
