"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.tables import save


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for every node of ``a``–``b`` edges.

    Every round points each node at the smallest node among its neighbours and
    itself, first for larger neighbours, then for smaller ones, until all edges
    lead to their component's smallest node. Paths halve about each round.
    """
    links = save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "component-links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
                 .unionByName(lowest.where("lowest < a").select("a", F.col("lowest").alias("b"))).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("lowest"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b"))
                                               .alias("a"), F.col("lowest").alias("b")).where("a != b").distinct()
        links = save(small, "component-links")
        # The same edges as before: every node points at its component's smallest.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    smallest = links.select(F.col("b").alias("a"), "b")
    return links.unionByName(smallest).distinct().select(F.col("a").alias("node"), F.col("b").alias("component"))
