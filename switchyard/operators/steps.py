"""Step rows: step details joined to their header.

Step details arrive as one long table over all processes and steps.  Each
report job first filters the details it needs (the filter reaches the
Parquet scan), drops exact repeats by ``detail_id`` and joins the header for
the case id and message time.  A detail whose header is missing keeps a null
case id and still counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.scalars import REQUEST_PROCESSES, change_type, step_name
from switchyard.sources.tables import SwitchingTables

# Reference SQL of the closing events, for checking the plan.
CLOSING_EVENTS_SQL = """
WITH det AS (SELECT DISTINCT * FROM step_details), hdr AS (SELECT DISTINCT * FROM step_headers)
SELECT d.detail_id, h.case_id,
  CASE WHEN (d.process IN ('C1','C2','A3') AND d.step = '05') OR (d.process = 'C2' AND d.step = '07')
       THEN 'activation' ELSE 'cancellation' END AS kind,
  CASE WHEN (d.process IN ('C1','C2','A3') AND d.step = '05') OR (d.process = 'C2' AND d.step = '07')
       THEN d.activated_on ELSE d.accepted_on END AS event_on,
  d.rejected
FROM det d JOIN hdr h USING (header_id)
WHERE (d.process IN ('C1','C2','A3') AND d.step = '05') OR (d.process = 'C2' AND d.step = '07')
   OR (d.process IN ('C1','C2') AND d.step = '09') OR (d.process = 'A3' AND d.step = '07')
"""

# Reference SQL of the step catalogue of all processes.
STEP_CATALOG_SQL = """
SELECT p.process_id, p.name AS process, s.step, p.name || '_' || s.step AS step_name
FROM processes p LEFT JOIN (SELECT DISTINCT process, step FROM step_details) s ON s.process = p.name
"""

# Reference SQL of the step log, for checking the plan.
STEP_LOG_SQL = """
WITH det AS (SELECT DISTINCT * FROM step_details), hdr AS (SELECT DISTINCT * FROM step_headers)
SELECT d.detail_id, d.header_id, h.case_id, d.process, d.step, d.process || '_' || d.step AS step_name,
       CASE WHEN d.process IN ('C1','C2') THEN 'C3' WHEN d.process IN ('A3','B1') THEN 'C4' END AS change_type,
       d.created_at, d.accepted_on, d.activated_on, d.rejected
FROM det d LEFT JOIN hdr h USING (header_id)
"""

DETAIL_FIELDS = ("header_id", "process", "step", "created_at", "accepted_on", "activated_on", "rejected")


def is_step(process_names, step: str) -> Column:
    return F.col("process").isin(*process_names) & (F.col("step") == step)


def activation_step() -> Column:
    """Activation steps: 05 of C1, C2 and A3, and 07 of C2."""
    return is_step(REQUEST_PROCESSES, "05") | is_step(["C2"], "07")


def cancellation_step() -> Column:
    """Cancellation steps: 09 of C1 and C2, and 07 of A3."""
    return is_step(["C1", "C2"], "09") | is_step(["A3"], "07")


def dropout_step() -> Column:
    """Dropout steps: 06 of C1 and C2, and 05 of B1."""
    return is_step(["C1", "C2"], "06") | is_step(["B1"], "05")


def step_rows(
    tables: SwitchingTables,
    condition: Column | None = None,
    fields=DETAIL_FIELDS,
    header_condition: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Repeat-free details matching ``condition`` with ``case_id`` and ``message_at`` of their header."""
    details = tables.details(*fields, where=condition, by="header_id")
    headers = tables.headers("case_id", "message_at", where=header_condition)
    return details.join(headers, "header_id", how)


def step_log(tables: SwitchingTables) -> DataFrame:
    """All distinct steps with case, process, step name and change type."""
    rows = step_rows(tables)
    return rows.select(
        "detail_id",
        "header_id",
        "case_id",
        "process",
        "step",
        step_name("process", "step").alias("step_name"),
        change_type("process").alias("change_type"),
        "created_at",
        "accepted_on",
        "activated_on",
        "rejected",
    )


def step_catalog(tables: SwitchingTables, processes=()) -> DataFrame:
    """Processes and the step codes seen for them (optionally only the named processes)."""
    procs = tables.processes.select("process_id", F.col("name").alias("process"))
    seen = tables.raw("step_details").select("process", "step")
    if processes:
        procs = procs.filter(F.col("process").isin(*processes))
        seen = seen.filter(F.col("process").isin(*processes))
    seen = seen.distinct()
    return procs.join(seen, "process", "left").select(
        "process_id", "process", "step", step_name("process", "step").alias("step_name")
    )


def closing_events(tables: SwitchingTables) -> DataFrame:
    """Activations (dated by activated_on) and cancellations (by accepted_on) per case.

    Cancellations count whatever their rejected flag; details without a
    header are left out.
    """
    rows = step_rows(
        tables,
        activation_step() | cancellation_step(),
        ("header_id", "process", "step", "accepted_on", "activated_on", "rejected"),
        how="inner",
    )
    is_activation = activation_step()
    return rows.select(
        "detail_id",
        "case_id",
        F.when(is_activation, "activation").otherwise("cancellation").alias("kind"),
        F.when(is_activation, F.col("activated_on")).otherwise(F.col("accepted_on")).alias("event_on"),
        "rejected",
    )
