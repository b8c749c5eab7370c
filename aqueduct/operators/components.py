"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aqueduct.session import checkpoint_root


def _kept(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct edges, checkpointed, and their number and a sum of hashes, which the same job finds."""
    seen = Observation()
    kept = edges.distinct().observe(seen, F.count(F.lit(1)).alias("edges"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")).checkpoint()
    return kept, seen.get


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, its smallest node, for each node of ``edges`` (a, b).

    Each round links every node's larger neighbours, then its smaller ones, to its smallest neighbour,
    until all edges lead to the smallest node of their component. That takes a number of rounds that
    grows with the logarithm of the graph's size, and no task holds a whole component.
    """
    checkpoint_root(edges.sparkSession)
    now, seen = _kept(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    mark = None
    while seen != mark and seen["edges"]:
        mark = seen
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        now, seen = _kept(large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                      F.col("low").alias("b")))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
