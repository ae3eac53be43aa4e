"""Building-block jobs against brute-force SQL on DuckDB (odd-rows copy)."""

from __future__ import annotations

import datetime as dt

import pytest

from switchyard import jobs
from switchyard.operators import contracts
from switchyard.operators.cases import ENRICHED_CASES_SQL, MANUAL_RESOLUTIONS_SQL, OPEN_CASES_AS_OF_SQL, SINGLE_STEP_CASES_SQL
from switchyard.operators.steps import CLOSING_EVENTS_SQL, STEP_CATALOG_SQL, STEP_LOG_SQL
from switchyard.operators.reasons import REJECT_REASON_PER_HEADER_SQL
from switchyard.functions.codes import REGULATOR_TARIFF_CODES_SQL
from tests.conftest import assert_same_rows, folder, rows_of_duck, rows_of_spark


def _check(spark, con, df, sql):
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duck(con, sql, df.columns))


@pytest.fixture(scope="module")
def odd_path():
    return folder("odd")


def test_enriched_cases(spark, duck_odd, odd_path):
    df = jobs.enriched_cases(spark, odd_path)
    assert df.columns[:2] == ["case_id", "first_version_id"]
    _check(spark, duck_odd, df, ENRICHED_CASES_SQL)


def test_step_log(spark, duck_odd, odd_path):
    _check(spark, duck_odd, jobs.step_log(spark, odd_path), STEP_LOG_SQL)


def test_step_catalog(spark, duck_odd, odd_path):
    _check(spark, duck_odd, jobs.step_catalog(spark, odd_path), STEP_CATALOG_SQL)
    chosen = jobs.step_catalog(spark, odd_path, ["C1", "XX"])
    assert {r.process for r in chosen.collect()} == {"C1"}


@pytest.mark.parametrize("which", ["first", "last"])
def test_contract_terms(spark, duck_odd, odd_path, which):
    df = getattr(jobs, f"{which}_contract_terms")(spark, odd_path)
    sql = contracts.FIRST_CONTRACT_TERMS_SQL if which == "first" else contracts.LAST_CONTRACT_TERMS_SQL
    _check(spark, duck_odd, df, sql)


def test_reject_reason_per_header(spark, duck_odd, odd_path):
    _check(spark, duck_odd, jobs.reject_reason_per_header(spark, odd_path), REJECT_REASON_PER_HEADER_SQL)


def test_single_step_cases(spark, duck_odd, odd_path):
    _check(spark, duck_odd, jobs.single_step_cases(spark, odd_path), SINGLE_STEP_CASES_SQL.format(where=""))
    t = dt.datetime(2015, 1, 1)
    _check(
        spark,
        duck_odd,
        jobs.single_step_cases(spark, odd_path, t),
        SINGLE_STEP_CASES_SQL.format(where="WHERE message_at <= TIMESTAMP '2015-01-01 00:00:00'"),
    )


@pytest.mark.parametrize("priority", ["4", "5"])
def test_manual_resolutions(spark, duck_odd, odd_path, priority):
    df = jobs.manual_resolutions(spark, odd_path, "2015-03", priority)
    _check(spark, duck_odd, df, MANUAL_RESOLUTIONS_SQL.format(priority=priority, start="2015-03-01", end="2015-04-01"))


def test_open_cases_as_of(spark, duck_odd, odd_path):
    t = dt.datetime(2015, 7, 1)
    _check(spark, duck_odd, jobs.open_cases_as_of(spark, odd_path, t), OPEN_CASES_AS_OF_SQL.format(t="2015-07-01 00:00:00"))


def test_closing_events(spark, duck_odd, odd_path):
    _check(spark, duck_odd, jobs.closing_events(spark, odd_path), CLOSING_EVENTS_SQL)


def test_regulator_tariff_codes(spark, duck_odd, odd_path):
    df = jobs.regulator_tariff_codes(spark, odd_path)
    _check(spark, duck_odd, df, REGULATOR_TARIFF_CODES_SQL)
    codes = {r.name: r.code for r in df.collect()}
    assert codes.get(" 2.0A") is None and codes.get("2.0TD") is None and codes["2.0DHA"] == "2"
