"""Reproducible shuffling of a table into shards of equal row counts.

Every row gets a global number and a keyed permutation sends that number to
its place in the shuffled order, so shard and slot of a row follow from its
number, the row count and the seed alone: nothing is drawn at random and no
row is compared with others to place it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.tables import read

ROUNDS = 6
BUCKETS = 4096


def _permute(number: Column, rows: int, columns: int, seed: int) -> Column:
    """A Feistel network on ``[0, rows * columns)``: each half in turn is shifted by a hash of the other."""

    def step(halves: Column, key: Column) -> Column:
        left = F.pmod(halves["left"] + F.pmod(F.xxhash64(halves["right"], key), F.lit(rows)), F.lit(rows))
        # The second half-step needs the shifted half, which is a field of its own so that it is computed once.
        return F.transform(
            F.array(F.struct(left.alias("left"), halves["right"].alias("right"), key.alias("key"))),
            lambda h: F.struct(
                h["left"].alias("left"),
                F.pmod(
                    h["right"] + F.pmod(F.xxhash64(h["left"], h["key"] + F.lit(1)), F.lit(columns)), F.lit(columns)
                ).alias("right"),
            ),
        )[0]

    start = F.struct(
        F.floor(number / F.lit(columns)).cast("long").alias("left"), F.pmod(number, F.lit(columns)).alias("right")
    )
    keys = F.array(*[F.lit(seed * 1000 + 2 * i).cast("long") for i in range(ROUNDS // 2)])
    return F.aggregate(keys, start, step, lambda h: h["left"] * F.lit(columns) + h["right"])


def _sides(count: int) -> tuple[int, int]:
    """Sides of the smallest near-square grid with at least ``count`` places."""
    rows = max(1, math.isqrt(max(0, count - 1)) + 1)
    return rows, max(1, -(-count // rows))


def shuffled_place(spark: SparkSession, number: Column, count: int, seed: int) -> Column:
    """The place in ``[0, count)`` of each row number in ``[0, count)``.

    The network permutes a grid of slightly more than ``count`` places.  A number
    that lands outside is permuted again until it lands inside (cycle walking).
    How many walks the worst number needs is found by walking the places
    outside, of which there are at most the square root of ``count``.  One that
    comes back to itself lies on a cycle that no number inside ever enters.
    """
    rows, columns = _sides(count)
    walks, outside = 0, spark.range(count, rows * columns).select("id", F.col("id").alias("start"))
    while not outside.isEmpty():
        walks += 1
        outside = outside.select(_permute(F.col("id"), rows, columns, seed).alias("id"), "start").where(
            (F.col("id") >= count) & (F.col("id") != F.col("start"))
        )
    place = _permute(number, rows, columns, seed)
    if not walks:
        return place
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(walks)),
        place,
        lambda at, _: F.when(at < count, at).otherwise(_permute(at, rows, columns, seed)),
    )


def shard(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", buckets: int = BUCKETS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to every row, in a reproducible random order.

    Shards differ by one row at most.  Rows are numbered by a hash bucket of ``key``
    and by their order within it, so the numbering needs no global sort and does not
    depend on how the input is partitioned.  Rows with a null key count as one key;
    rows that share a key are numbered by their other columns, and rows equal in all
    columns are interchangeable.  Columns named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    sizes = docs.groupBy(bucket.alias("_bucket")).count()
    count = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    # At most `buckets` rows, so the single task of this window has a fixed bound.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    orderable = [c for c, kind in docs.dtypes if c in kept and "map<" not in kind and kind != "variant"]
    within = Window.partitionBy("_bucket").orderBy(key, *[c for c in orderable if c != key])
    numbered = (
        docs.select(*kept, bucket.alias("_bucket"))
        .withColumn("_row", F.row_number().over(within).cast("long") - 1)
        .join(offsets, "_bucket")
        .select(*kept, (F.col("_before") + F.col("_row")).alias("_number"))
    )
    placed = numbered.select(*kept, shuffled_place(spark, F.col("_number"), count, seed).alias("_place"))
    return placed.select(
        *kept,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / F.lit(shards)).cast("long").alias("slot"),
    )


def shard_documents(spark: SparkSession, path: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with the size and checksum by which a written shard can be verified."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shard(read(spark, path, "documents"), shards).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
