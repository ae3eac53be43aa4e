"""Checking exports and the month-range backfill.

``monthly_summary_export`` stacks the eight summaries of a month, tagged
with the summary name, for checking by hand; ``write_summary_exports``
writes them as eight tab-separated files.  ``run_backfill`` produces the
report of every month of a range in one pass over the data, skipping months
already finished: each finished month leaves a marker only after its cells
and its XML file are in place, so a stopped run is simply started again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions import periods as P
from switchyard.functions.scalars import case_list
from switchyard.plans.report import (
    cells_from_rows,
    report_cells_range,
    report_name,
    report_rows,
    summary_name,
    write_reports_from_rows,
)
from switchyard.plans.summaries import CELL, SUMMARIES, output_columns, summarize, weighted_rows
from switchyard.sources import files
from switchyard.sources.tables import SwitchingTables

# Summaries listed by distributor name; the others by distributor id.
ORDER_BY_NAME = ("sent", "activated", "cancelled", "dropout")
EXPORT_COLUMNS = CELL + ["summary", "n", "case_list"]


def monthly_summary_export(tables: SwitchingTables, month: str) -> DataFrame:
    """Rows of all eight summaries of ``month``, tagged with the summary name."""
    rows = weighted_rows(tables, SUMMARIES, month)
    cells = rows.groupBy("summary", *CELL).agg(F.sum("weight").alias("n"), case_list("case_id", "weight").alias("case_list"))
    return cells.select(*CELL, F.concat("summary", F.lit("_requests")).alias("summary"), "n", "case_list")


def export_order(kind: str):
    first = "distributor_name" if kind in ORDER_BY_NAME else "distributor_id"
    return [F.col(c).asc_nulls_last() for c in (first, "province_code", "tariff_name", "change_type", "point_type")]


def write_summary_exports(tables: SwitchingTables, month: str, out_dir: str) -> dict[str, str]:
    """Write each summary of ``month`` as ``<summary>-<yyyy-mm>.tsv`` with a header line."""
    rows = weighted_rows(tables, SUMMARIES, month).persist(StorageLevel.MEMORY_AND_DISK)
    written = {}
    try:
        for kind in SUMMARIES:
            df = summarize(rows.filter(F.col("summary") == kind), kind).select(*output_columns(kind))
            target = f"{out_dir.rstrip('/')}/{summary_name(kind)}-{month}.tsv"
            files.write_single_tsv(df, target, files.scratch_beside(out_dir), export_order(kind))
            written[kind] = target
    finally:
        rows.unpersist()
    return written


def monthly_report_backfill(tables: SwitchingTables, first: str, last: str) -> DataFrame:
    """Report cells of every month of ``first..last`` (``month`` as 'yyyy-mm')."""
    cols = ["province", "distributor_ref", "change_type", "point_type", "tariff_code", "month"]
    df = report_cells_range(tables, first, last)
    return df.select(*cols, *[c for c in df.columns if c not in cols])


def run_backfill(
    tables: SwitchingTables, first: str, last: str, agent: str, sequence: int, out_dir: str
) -> list[str]:
    """Write cells (Parquet, by month) and the XML report of each unfinished month, one month at a time.

    A report file appears whole or not at all, so one that a stopped run left
    without its mark is kept as it is.

    Returns the months written by this run.
    """
    spark = tables.spark
    out = out_dir.rstrip("/")
    pending = [m for m in P.month_range(first, last) if not files.exists(spark, f"{out}/_done/{m}")]
    if not pending:
        return []
    rows = (
        report_rows(tables, pending[0], pending[-1])
        .filter(F.col("month").isin(*[P.month_number(m) for m in pending]))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        for month in pending:
            own = rows.filter(F.col("month") == P.month_number(month))
            (
                cells_from_rows(own)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month")
                .parquet(f"{out}/cells")
            )
            if not files.exists(spark, f"{out}/xml/{report_name(agent, month, sequence)}"):
                write_reports_from_rows(spark, own, [month], agent, sequence, f"{out}/xml")
            files.touch(spark, f"{out}/_done/{month}")
    finally:
        rows.unpersist()
    return pending
