"""Connected groups of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.session import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected to it, for every node of the links ``a``, ``b`` but the roots.

    Each step hangs the larger neighbours of a node, then the smaller ones, onto
    its smallest neighbour. Paths shrink to about half of their length, so a
    long chain takes few steps, and no task ever holds a group.
    """
    hung = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    known = None
    while True:
        both = hung.union(hung.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        larger = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = stored(larger.distinct(), "components")
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root")
        )
        hung = stored(smaller.where("node != root").distinct(), "components")
        state = hung.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == known:
            return hung
        known = state
