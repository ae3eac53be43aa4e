"""Contract terms from the linked list of contract versions.

A contract's versions form a linked list (``previous_id`` / ``next_id``).
The first version (no predecessor) gives the terms the contract started
with, the last one (no successor) its current terms.  A contract without
such a version falls back to the tariff and power stored on the contract; a
version with a null tariff or power keeps the null.  A broken link can give
a contract two first (or last) versions, and then it has a row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.sources.tables import SwitchingTables

# Reference SQL of the first and last contract terms, for checking the plans.
FIRST_CONTRACT_TERMS_SQL = """
SELECT c.contract_id, v.version_id,
       CASE WHEN v.version_id IS NULL THEN c.tariff_id ELSE v.tariff_id END AS tariff_id,
       t.name AS tariff_name, t.kind AS tariff_kind,
       CASE WHEN v.version_id IS NULL THEN c.power_kw ELSE v.power_kw END AS power_kw
FROM contracts c
LEFT JOIN contract_versions v ON v.contract_id = c.contract_id AND v.previous_id IS NULL
LEFT JOIN tariffs t ON t.tariff_id = CASE WHEN v.version_id IS NULL THEN c.tariff_id ELSE v.tariff_id END
"""
LAST_CONTRACT_TERMS_SQL = FIRST_CONTRACT_TERMS_SQL.replace("v.previous_id IS NULL", "v.next_id IS NULL")

TERM_COLUMNS = ["contract_id", "version_id", "tariff_id", "tariff_name", "tariff_kind", "power_kw"]


def contract_terms(tables: SwitchingTables, which: str = "first") -> DataFrame:
    """One row per contract and first (or last) version, with tariff name and kind."""
    if which not in ("first", "last"):
        raise ValueError("which must be 'first' or 'last'")
    link = "previous_id" if which == "first" else "next_id"
    versions = tables.contract_versions.filter(F.col(link).isNull()).select(
        "contract_id",
        "version_id",
        F.col("tariff_id").alias("v_tariff_id"),
        F.col("power_kw").alias("v_power_kw"),
    )
    contracts = tables.contracts.select("contract_id", "tariff_id", "power_kw")
    has_version = F.col("version_id").isNotNull()
    terms = contracts.join(versions, "contract_id", "left").select(
        "contract_id",
        "version_id",
        F.when(has_version, F.col("v_tariff_id")).otherwise(F.col("tariff_id")).alias("tariff_id"),
        F.when(has_version, F.col("v_power_kw")).otherwise(F.col("power_kw")).alias("power_kw"),
    )
    tariffs = tables.tariffs.select(
        "tariff_id", F.col("name").alias("tariff_name"), F.col("kind").alias("tariff_kind")
    )
    return terms.join(tariffs, "tariff_id", "left").select(*TERM_COLUMNS)


def first_contract_terms(tables: SwitchingTables) -> DataFrame:
    return contract_terms(tables, "first")


def last_contract_terms(tables: SwitchingTables) -> DataFrame:
    return contract_terms(tables, "last")
