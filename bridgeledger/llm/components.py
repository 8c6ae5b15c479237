"""Connected components of a link table, entirely as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of ``links`` (a, b) the smallest node of its component.

    Alternates two steps until the links stop changing, which takes a number of rounds that grows with
    the logarithm of the longest path.  Large step: each node's larger neighbours are linked to its smallest
    neighbour.  Small step: each node's smaller neighbours, and the node itself, are linked to its smallest one.
    The smallest neighbour is a partial aggregate joined back, so a hub's links stay spread over many tasks."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.withColumnRenamed("low", "b")).where("a <> b").distinct())
        small = stored(small, "links")
        changed = small.exceptAll(edges).limit(1).count() or edges.exceptAll(small).limit(1).count()
        edges = small
        if not changed:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
