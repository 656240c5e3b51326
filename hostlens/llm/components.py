"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.native import written


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the smallest of them.

    With ``larger_only`` just the neighbours above the node move; otherwise those below it.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    # Both sides grow with the links, so neither is sent whole to every task.
    moved = near.join(least.hint("merge"), "a")
    if larger_only:
        return moved.where(F.col("b") > F.col("a")).select(F.col("least").alias("a"), "b").distinct()
    kept = moved.where(F.col("b") != F.col("least")).select(F.col("least").alias("a"), "b")
    return kept.unionByName(least.where(F.col("a") != F.col("least")).select(F.col("least").alias("a"), F.col("a").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link: columns node and component (its smallest node).

    ``links`` has two long columns, a and b. Each round links neighbours to the
    smallest node around, first above and then below each node, until every
    component is a star around its smallest node; that takes a number of rounds
    that grows with the logarithm of the nodes. Every round is written out.
    """
    edges = written(links.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    before, now = None, state(edges)
    while now != before:
        edges = written(_to_smallest(_to_smallest(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
