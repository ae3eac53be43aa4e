"""Cases with their report cell fields.

``enriched_cases`` gives every switching case the fields that place it in a
report cell (province, distributor, tariff, point type), its contract terms,
its answer deadline and its CRM state.  It is built once per job and joined
to step events on ``case_id``.  The reference tables (processes,
municipalities, provinces, distributors, tariffs) have a fixed small size,
so the optimiser broadcasts them; supply points and contracts grow with the
data and are joined by shuffle.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions import periods as P
from switchyard.functions.scalars import REQUEST_PROCESSES, answer_deadline, point_type
from switchyard.operators.contracts import contract_terms
from switchyard.sources.tables import SwitchingTables

# Reference SQL of the cases open at a time {t}.
OPEN_CASES_AS_OF_SQL = """
SELECT DISTINCT k.case_id, k.closed_at, c.start_date AS contract_start
FROM switch_cases k LEFT JOIN contracts c USING (contract_id)
WHERE (k.closed_at IS NULL OR k.closed_at > TIMESTAMP '{t}')
  AND (c.start_date IS NULL OR CAST(c.start_date AS TIMESTAMP) > TIMESTAMP '{t}')
"""

# Reference SQL of the manual resolutions of a month ({start}, {end}) and priority.
MANUAL_RESOLUTIONS_SQL = """
WITH cases AS (SELECT DISTINCT * FROM switch_cases), hdr AS (SELECT DISTINCT * FROM step_headers),
one AS (SELECT case_id, min(header_id) AS header_id FROM hdr GROUP BY case_id HAVING count(*) = 1)
SELECT k.case_id, o.header_id, p.name AS process, c.start_date AS resolved_on
FROM cases k JOIN processes p USING (process_id) JOIN one o USING (case_id)
JOIN contracts c ON c.contract_id = k.contract_id
WHERE p.name IN ('C1','C2','A3') AND k.priority = '{priority}'
  AND c.start_date BETWEEN DATE '{start}' AND DATE '{end}'
  AND EXISTS (SELECT 1 FROM step_details d WHERE d.header_id = o.header_id AND d.step = '01')
"""

# Reference SQL of the single-step cases ({where} limits the headers counted).
SINGLE_STEP_CASES_SQL = """
WITH hdr AS (SELECT DISTINCT * FROM step_headers {where})
SELECT h.case_id, min(h.header_id) AS header_id FROM hdr h
WHERE h.case_id IN (SELECT case_id FROM switch_cases)
GROUP BY h.case_id HAVING count(*) = 1
"""

# Reference SQL of the enriched cases, for checking the plan.
ENRICHED_CASES_SQL = """
WITH cases AS (SELECT DISTINCT * FROM switch_cases),
terms AS (
  SELECT c.contract_id, v.version_id,
         CASE WHEN v.version_id IS NULL THEN c.tariff_id ELSE v.tariff_id END AS tariff_id,
         CASE WHEN v.version_id IS NULL THEN c.power_kw ELSE v.power_kw END AS power_kw
  FROM contracts c LEFT JOIN contract_versions v ON v.contract_id = c.contract_id AND v.previous_id IS NULL)
SELECT k.case_id, t.version_id AS first_version_id, p.name AS process, k.created_at, k.contract_id,
       c.distributor_id, d.ref2 AS distributor_ref, d.name AS distributor_name,
       pr.code AS province_code, pr.name AS province_name, tf.name AS tariff_name, tf.kind AS tariff_kind,
       t.power_kw,
       CASE WHEN t.power_kw > 0 AND t.power_kw <= 15 THEN '5' WHEN t.power_kw > 15 AND t.power_kw <= 50 THEN '4'
            WHEN t.power_kw > 50 AND t.power_kw <= 450 THEN '3' WHEN t.power_kw > 450 AND t.power_kw <= 10000 THEN '2'
            WHEN t.power_kw > 10000 AND t.power_kw <= 1e9 THEN '1' END AS point_type,
       k.created_at + CASE WHEN tf.kind = 'AT' THEN INTERVAL 15 DAY ELSE INTERVAL 7 DAY END AS deadline,
       k.closed_at, k.priority, c.start_date AS contract_start
FROM cases k
LEFT JOIN processes p USING (process_id)
LEFT JOIN supply_points sp ON sp.supply_point_id = k.supply_point_id
LEFT JOIN municipalities m ON m.municipality_id = sp.municipality_id
LEFT JOIN provinces pr ON pr.province_id = m.province_id
LEFT JOIN contracts c ON c.contract_id = k.contract_id
LEFT JOIN distributors d ON d.distributor_id = c.distributor_id
LEFT JOIN terms t ON t.contract_id = c.contract_id
LEFT JOIN tariffs tf ON tf.tariff_id = t.tariff_id
"""

ENRICHED_COLUMNS = [
    "case_id",
    "version_id",
    "process",
    "created_at",
    "contract_id",
    "distributor_id",
    "distributor_ref",
    "distributor_name",
    "province_code",
    "province_name",
    "tariff_name",
    "tariff_kind",
    "power_kw",
    "point_type",
    "deadline",
    "closed_at",
    "priority",
    "contract_start",
]


def supply_point_provinces(tables: SwitchingTables) -> DataFrame:
    """Supply point -> province code and name; broken links give nulls."""
    provinces = tables.provinces.select(
        "province_id", F.col("code").alias("province_code"), F.col("name").alias("province_name")
    )
    municipalities = tables.municipalities.select("municipality_id", "province_id").join(
        provinces, "province_id", "left"
    )
    return (
        tables.supply_points.select("supply_point_id", "municipality_id")
        .join(municipalities, "municipality_id", "left")
        .select("supply_point_id", "province_code", "province_name")
    )


def contract_profiles(tables: SwitchingTables, terms: str = "first") -> DataFrame:
    """Per contract and first (or last) version: distributor, start date and terms."""
    distributors = tables.distributors.select(
        "distributor_id",
        F.col("ref2").alias("distributor_ref"),
        F.col("name").alias("distributor_name"),
    )
    contracts = (
        tables.contracts.select("contract_id", "distributor_id", F.col("start_date").alias("contract_start"))
        .join(distributors, "distributor_id", "left")
    )
    return contracts.join(contract_terms(tables, terms), "contract_id", "left")


CASE_FIELDS = ["case_id", "created_at", "process_id", "supply_point_id", "contract_id", "closed_at", "priority"]


def with_case_fields(cases: DataFrame, tables: SwitchingTables, *terms: str) -> DataFrame:
    """``cases`` (any rows that have the columns ``CASE_FIELDS``) with process, province and contract terms.

    With both ``first`` and ``last`` terms, the column ``terms`` of each row tells which it gets.
    """
    profiles = [contract_profiles(tables, which).withColumn("terms", F.lit(which)) for which in terms]
    profiles = reduce(DataFrame.unionByName, profiles) if len(terms) > 1 else profiles[0].drop("terms")
    processes = tables.processes.select("process_id", F.col("name").alias("case_process"))
    return (
        cases.join(processes, "process_id", "left")
        .join(supply_point_provinces(tables), "supply_point_id", "left")
        .join(profiles, ["contract_id", "terms"] if len(terms) > 1 else "contract_id", "left")
        .withColumn("point_type", point_type("power_kw"))
        .withColumn("deadline", answer_deadline("created_at", "tariff_kind"))
    )


def enriched_cases(tables: SwitchingTables, terms: str = "first") -> DataFrame:
    """One row per distinct case and first (or last) version of its contract.

    Exact repeats of a case give identical enriched rows, so they are
    dropped once at the end, on a ``case_id`` partitioning that the usual
    next step -- a join to step events on ``case_id`` -- reuses.
    """
    out = with_case_fields(tables.raw("switch_cases").select(*CASE_FIELDS), tables, terms)
    return out.select(
        "case_id",
        "version_id",
        F.col("case_process").alias("process"),
        "created_at",
        "contract_id",
        "distributor_id",
        "distributor_ref",
        "distributor_name",
        "province_code",
        "province_name",
        "tariff_name",
        "tariff_kind",
        "power_kw",
        "point_type",
        "deadline",
        "closed_at",
        "priority",
        "contract_start",
        "supply_point_id",
    ).repartition("case_id").distinct()


def single_step_cases(tables: SwitchingTables, as_of: _dt.datetime | None = None) -> DataFrame:
    """Cases with exactly one distinct step header (ever, or with message_at <= as_of)."""
    seen = None if as_of is None else F.col("message_at") <= F.lit(as_of).cast("timestamp_ntz")
    headers = tables.headers("case_id", "message_at", where=seen)
    counted = (
        headers.groupBy("case_id")
        .agg(F.count("*").alias("n_headers"), F.min("header_id").alias("header_id"))
        .filter(F.col("n_headers") == 1)
    )
    cases = tables.raw("switch_cases").select("case_id")
    return counted.join(cases, "case_id", "left_semi").select("case_id", "header_id")


def open_cases_as_of(tables: SwitchingTables, t: _dt.datetime) -> DataFrame:
    """Cases neither closed nor started (contract start) at ``t``."""
    at = F.lit(t).cast("timestamp_ntz")
    cases = tables.cases("closed_at", "contract_id", where=F.col("closed_at").isNull() | (F.col("closed_at") > at))
    starts = tables.contracts.select("contract_id", F.col("start_date").alias("contract_start"))
    return (
        cases.join(starts, "contract_id", "left")
        .filter(F.col("contract_start").isNull() | (P.as_ts("contract_start") > at))
        .select("case_id", "closed_at", "contract_start")
    )


def manual_candidates(tables: SwitchingTables, priority: str, first: str, last: str) -> DataFrame:
    """Single-header request cases with CRM ``priority`` whose contract started in the range.

    These are requests resolved by hand outside the message flow; the
    contract start date dates the resolution.  The window of each month is
    closed, so a start on a first day counts in two months.
    """
    start, _ = P.month_bounds(first)
    _, end = P.month_bounds(last)
    processes = tables.processes.filter(F.col("name").isin(*REQUEST_PROCESSES)).select(
        "process_id", F.col("name").alias("process")
    )
    starts = tables.contracts.filter(
        (F.col("start_date") >= F.lit(start.date())) & (F.col("start_date") <= F.lit(end.date()))
    ).select("contract_id", F.col("start_date").alias("resolved_on"))
    cases = (
        tables.cases("process_id", "priority", "contract_id", where=F.col("priority") == priority)
        .join(processes, "process_id")
        .join(starts, "contract_id")
    )
    return single_step_cases(tables).join(cases, "case_id").select(
        "case_id", "header_id", "process", "resolved_on"
    )


def manual_resolutions(tables: SwitchingTables, month: str, priority: str) -> DataFrame:
    """Cases resolved by hand (priority '5' accepted, '4' rejected) in ``month``."""
    request_headers = (
        tables.details("header_id", "step", where=F.col("step") == "01").select("header_id").distinct()
    )
    return manual_candidates(tables, priority, month, month).join(
        request_headers, "header_id", "left_semi"
    ).select("case_id", "header_id", "process", "resolved_on")
