"""Rejection reasons of rejected answers.

A rejected answer lists zero or more reason ids.  The reported reason is the
smallest reason code among the known ids, compared as text (so '10' sorts
before '2'); unknown ids are ignored and no known reason gives '99'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.sources.tables import SwitchingTables

# Reference SQL of the reason per rejected answer header.
REJECT_REASON_PER_HEADER_SQL = """
WITH det AS (SELECT DISTINCT * FROM step_details WHERE step = '02' AND rejected),
ids AS (SELECT header_id, unnest(reject_reason_ids) AS reason_id FROM det),
known AS (SELECT i.header_id, r.reason_id, r.code FROM ids i JOIN reject_reasons r USING (reason_id))
SELECT h.header_id, coalesce(min(k.code), '99') AS reason, count(DISTINCT k.reason_id) AS n_reasons
FROM (SELECT DISTINCT header_id FROM det) h LEFT JOIN known k USING (header_id)
GROUP BY h.header_id
"""

NO_REASON = "99"


def listed_codes(tables: SwitchingTables, steps: DataFrame, *keys: str) -> DataFrame:
    """``keys, reason_id, code`` of every known reason that a step lists."""
    codes = tables.reject_reasons.select(F.col("reason_id"), F.col("code"))
    return steps.select(*keys, F.explode("reject_reason_ids").alias("reason_id")).join(codes, "reason_id")


def rejected_answers(tables: SwitchingTables) -> DataFrame:
    return tables.details(
        "header_id", "step", "rejected", "reject_reason_ids", where=(F.col("step") == "02") & F.col("rejected").eqNullSafe(True)
    )


def detail_reasons(tables: SwitchingTables) -> DataFrame:
    """``detail_id -> reason`` for every rejected answer detail with a known reason."""
    listed = listed_codes(tables, rejected_answers(tables), "detail_id")
    return listed.groupBy("detail_id").agg(F.min("code").alias("reason"))


def reject_reason_per_header(tables: SwitchingTables) -> DataFrame:
    """One row per rejected answer header: smallest known code and number of known reasons."""
    answers = rejected_answers(tables)
    headers = answers.select("header_id").distinct()
    listed = (
        listed_codes(tables, answers, "header_id")
        .groupBy("header_id")
        .agg(F.min("code").alias("reason"), F.countDistinct("reason_id").alias("n_reasons"))
    )
    return headers.join(listed, "header_id", "left").select(
        "header_id",
        F.coalesce("reason", F.lit(NO_REASON)).alias("reason"),
        F.coalesce("n_reasons", F.lit(0)).cast("bigint").alias("n_reasons"),
    )
