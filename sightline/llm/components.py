"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.storage import stored


def _star(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node of that neighbourhood.

    The smallest neighbour is a partial aggregate joined back, so a node with millions of
    neighbours is never gathered in one task.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = pairs.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        least.where("a != low").select("a", F.col("low").alias("b"))
    )


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps until the edges stop changing; the number of
    steps grows with the logarithm of the longest path. Each step's edges are a stored table.
    Loops and nulls are ignored; an empty edge table has no components.
    """
    current = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job
    )
    mark = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _star(both, larger_only=True).distinct()
        current = stored(_star(wide, larger_only=False).distinct(), job)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
