"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.runtime import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``,
    ``b``).

    Every node repeatedly hands the smallest node it knows to its neighbours: first to the larger
    ones, then to the smaller ones.  Links turn into stars in a number of turns that grows with the
    logarithm of the longest path.  A node with very many links is a partial minimum in every
    task, so no group meets in one place."""
    links = cut_lineage(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Every neighbour larger than the node links to the smallest one around the node instead.
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut_lineage(large.distinct())
        # Then the node and its smaller neighbours link to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        new = cut_lineage(small.select("l.*").where(F.col("a") != F.col("b")).distinct())
        # A forest of stars has one link per node, and no node is both an end and a centre.
        if new.groupBy("a").count().where("count > 1").isEmpty() and new.join(
                new.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            centres = new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
        links = new
