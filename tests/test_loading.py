"""Ingestion: counts against DuckDB, clean tables, strict schemas, reruns."""

from __future__ import annotations

import pytest

from switchyard import load_tables, schemas
from switchyard.sources.loading import LOAD_COLUMNS, load_counts, publish_clean_tables
from switchyard.sources.tables import SchemaMismatch, read_table
from tests.conftest import folder

ORPHAN_SQL = {
    "step_details": "SELECT count(*) FROM (SELECT DISTINCT * FROM step_details) x WHERE header_id IS NOT NULL AND header_id NOT IN (SELECT header_id FROM step_headers)",
    "step_headers": "SELECT count(*) FROM (SELECT DISTINCT * FROM step_headers) x WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT case_id FROM switch_cases)",
    "switch_cases": "SELECT count(*) FROM (SELECT DISTINCT * FROM switch_cases) x WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT contract_id FROM contracts)",
    "contract_versions": "SELECT count(*) FROM contract_versions WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT contract_id FROM contracts)",
}


def test_load_counts(spark, duck_odd):
    df = load_counts(load_tables(spark, folder("odd")))
    assert df.columns == LOAD_COLUMNS
    got = {r.table_name: r for r in df.collect()}
    assert set(got) == set(schemas.TABLES)
    for name in schemas.TABLES:
        read, kept = duck_odd.execute(f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) FROM {name}").fetchone()
        r = got[name]
        assert (r.rows_read, r.rows_kept, r.rows_repeated) == (read, kept, read - kept), name
        orphans = duck_odd.execute(ORPHAN_SQL[name]).fetchone()[0] if name in ORPHAN_SQL else 0
        assert r.orphans == orphans, name


def test_publish_and_rerun(spark, tmp_path):
    out = str(tmp_path / "clean")
    tables = load_tables(spark, folder("sf0.001"))
    first = sorted(tuple(r) for r in publish_clean_tables(tables, out).collect())
    cases = spark.read.parquet(f"{out}/switch_cases")
    n_cases = cases.count()
    assert n_cases == cases.select("case_id").distinct().count()
    assert "orphan" in cases.columns
    second = sorted(tuple(r) for r in publish_clean_tables(tables, out).collect())
    assert first == second
    assert spark.read.parquet(f"{out}/switch_cases").count() == n_cases


def test_strict_read_rejects_other_schema(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "tariff_id string, name string").write.parquet(f"{tmp_path}/tariffs.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "tariffs", strict=True)
