"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the pairs (a, b); root is the smallest node it reaches.

    Each round hangs the larger neighbours of every node, then the smaller ones, on its smallest
    neighbour, until only stars are left; the number of rounds grows with the logarithm of the
    longest chain.  Rounds are checkpointed, so a lost executor costs one round at most.  Nodes are
    compared as numbers; pairs of a node with itself and repeated pairs change nothing.
    """
    pairs = (edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .filter("high > low").distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("root"))
        larger = (both.filter("next > node").join(lowest, "node")
                  .select(F.col("next").alias("high"), F.col("root").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("root"))
        pairs = (larger.join(lowest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
                 .union(lowest).filter("high > low").distinct().checkpoint())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return (pairs.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node")
                    .union(pairs.select("low", "low").distinct()))
        before = state
