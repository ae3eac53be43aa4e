"""Ingestion of the raw switching exports into clean tables.

Every export is read with its fixed schema (a stored schema that differs
stops the load), exact repeats are dropped and the clean table is written,
replacing any earlier output.  Rows whose reference finds no target row are
kept and counted, never dropped.

In the growing tables equal ids always mean equal rows, so removing exact
repeats is a de-duplication on the id: only ids are shuffled to count the
kept rows, and whole rows only to write the clean tables.

A rerun after a stop gives the same tables and counts: every table is
written in full with Spark's overwrite mode, and a table is complete once
its ``_SUCCESS`` marker is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard import schemas
from switchyard.sources.tables import SwitchingTables

# References whose orphans the load flags: (table, column, target table, target key).
LOAD_REFERENCES = (
    ("step_details", "header_id", "step_headers", "header_id"),
    ("step_headers", "case_id", "switch_cases", "case_id"),
    ("switch_cases", "contract_id", "contracts", "contract_id"),
    ("contract_versions", "contract_id", "contracts", "contract_id"),
)
LOAD_COLUMNS = ["table_name", "rows_read", "rows_kept", "rows_repeated", "orphans"]


def _reference(name: str):
    for src, column, dst, key in LOAD_REFERENCES:
        if src == name:
            return column, dst, key
    return None


def load_counts(tables: SwitchingTables) -> DataFrame:
    """One row per export: rows read, distinct rows kept, repeats and flagged orphans.

    Rows are first counted per id (a map-side partial count, so only ids and
    counts are shuffled); the flagged reference is then checked once per
    kept row against the distinct target keys.
    """
    parts = []
    for name, (_, key, _) in schemas.TABLES.items():
        reference = _reference(name)
        ref = F.col(reference[0]) if reference else F.lit(None).cast("bigint")
        per_id = tables.raw(name).groupBy(key).agg(F.count("*").alias("copies"), F.first(ref).alias("ref"))
        # Equal references are counted first, so a key with very many rows is one row of the join.
        per_ref = per_id.groupBy("ref").agg(F.sum("copies").alias("copies"), F.count("*").alias("kept"))
        found = F.lit(False)
        if reference:
            _, dst, dst_key = reference
            targets = tables.clean(dst, dst_key).select(F.col(dst_key).alias("ref")).distinct()
            per_ref = per_ref.join(targets.withColumn("found", F.lit(True)), "ref", "left")
            found = F.col("found").isNotNull()
        counts = per_ref.agg(
            F.sum("copies").alias("rows_read"),
            F.coalesce(F.sum("kept"), F.lit(0)).alias("rows_kept"),
            F.coalesce(F.sum(F.when(F.col("ref").isNotNull() & ~found, F.col("kept"))), F.lit(0)).alias("orphans"),
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.col("rows_kept").cast("bigint").alias("rows_kept"),
                (F.coalesce(F.col("rows_read"), F.lit(0)) - F.col("rows_kept")).cast("bigint").alias("rows_repeated"),
                F.col("orphans").cast("bigint").alias("orphans"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def clean_table(tables: SwitchingTables, name: str) -> DataFrame:
    """The table without exact repeats; rows with an orphan reference carry ``orphan`` true."""
    df = tables.clean(name)
    for src, column, dst, key in LOAD_REFERENCES:
        if src == name:
            targets = tables.clean(dst, key).select(F.col(key).alias("_ref"), F.lit(True).alias("_found")).distinct()
            df = (
                df.join(targets, F.col(column) == F.col("_ref"), "left")
                .withColumn("orphan", F.col(column).isNotNull() & F.col("_found").isNull())
                .drop("_ref", "_found")
            )
    return df


def publish_clean_tables(tables: SwitchingTables, out_dir: str) -> DataFrame:
    """Write every clean table under ``out_dir/<table>`` and return the load counts.

    The raw tables are read strictly (schema mismatch fails the load).  Each
    table replaces its earlier output; a stopped load is simply run again.
    """
    strict = SwitchingTables(tables.spark, tables.path, strict=True)
    out = out_dir.rstrip("/")
    for name in schemas.TABLES:
        clean_table(strict, name).write.mode("overwrite").parquet(f"{out}/{name}")
    return load_counts(strict)
