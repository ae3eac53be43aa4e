"""Numbering the rows of a table in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.tables import kept

#: Spark's row ids hold the partition above this bit and the place in it below.
_PLACES = 1 << 33


def numbered(table: DataFrame, *order: Column | str) -> DataFrame:
    """``table`` with ``number``, the place of each row from 0 in the given order.

    Spark sorts the rows into ranges.  A row's number is its place in its range plus
    the sizes of the ranges before it, so no task sees more than one range.  The sorted table is
    written to the checkpoint folder, so the ranges stay as they are.  A column named ``number`` is replaced.
    """
    rows = kept(table.drop("number")).orderBy(*order).select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"))
    placed = kept(rows).withColumn("part", F.floor(F.col("id") / _PLACES))
    offsets, before = [], 0
    for part, size in sorted(map(tuple, placed.groupBy("part").count().collect())):  # one row for each range
        offsets.append((part, before))
        before += size
    offsets = F.broadcast(placed.sparkSession.createDataFrame(offsets, "part long, before long"))
    return placed.join(offsets, "part").select("row.*", (F.col("before") + F.col("id") % _PLACES).alias("number"))
