"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pxlake.llm.scratch import written


def _least(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; partial sums keep a node with very many edges cheap."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Each round hangs the larger neighbours of every node, then the smaller ones, under the smallest node in
    reach, until all edges lead to a root.  The number of rounds grows with the logarithm of the size.
    """
    edges = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.filter("b > a").join(_least(both), F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        larger = written(larger, "edges")
        least = _least(larger)
        smaller = (larger.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(least.select(F.col("node").alias("a"), F.col("m").alias("b"))).filter("a != b").distinct())
        edges = written(smaller, "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
