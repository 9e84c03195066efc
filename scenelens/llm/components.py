"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of `links` (columns `a` and `b`) the smallest node it can reach.

    Returns `node` and `root`, one row per node. Each pass points all
    neighbours of a node at the smallest one, first the larger neighbours,
    then the smaller ones, until nothing changes; a chain of n links takes
    about log n passes. The links of a much-linked node are never gathered:
    only their minimum is, which is combined before the shuffle. Links with a
    null end and links from a node to itself are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "component-links")
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a != b").distinct(), "component-links")

        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = smaller.union(lowest.select("a", "low")).where("a != b")
        after = stored(smaller.distinct(), "component-links")
        # Links only ever move to smaller nodes, so equal sets mean that every node points at its root.
        if not links.exceptAll(after).limit(1).count() and not after.exceptAll(links).limit(1).count():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links = after
