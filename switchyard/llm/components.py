"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node ties its larger neighbours,
    then its smaller ones, to the smallest node it knows.  A node with many neighbours
    is only ever counted against a minimum, so no group has to fit into one task.
    Each pass is written to the checkpoint folder.
    """
    edges = kept(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("e"))
        edges = kept(small.select(F.col("e.b").alias("a"), F.col("e.low").alias("b")).where(F.col("a") != F.col("b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state = now
