"""Audits against brute-force SQL on DuckDB (odd-rows copy) or Python."""

from __future__ import annotations

import pytest

from switchyard import jobs
from switchyard.plans.analytics import SUPPLY_POINT_SWITCH_HISTORY_SQL
from tests.conftest import assert_same_rows, folder, rows_of_duck, rows_of_spark

DUPLICATES_SQL = """
SELECT '{t}' AS table_name, {k} AS id, count(*) AS n_rows,
       count(DISTINCT md5(CAST(to_json(x) AS VARCHAR))) AS n_distinct,
       count(DISTINCT md5(CAST(to_json(x) AS VARCHAR))) = 1 AS exact
FROM {t} x GROUP BY {k} HAVING count(*) > 1
"""


@pytest.fixture(scope="module")
def odd_path():
    return folder("odd")


def _check(con, df, sql):
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duck(con, sql, df.columns))


def test_duplicate_row_audit(spark, duck_odd, odd_path):
    from switchyard.schemas import TABLES

    sql = " UNION ALL ".join(DUPLICATES_SQL.format(t=t, k=k) for t, (_, k, _) in TABLES.items())
    df = jobs.duplicate_row_audit(spark, odd_path)
    assert df.count() > 0
    _check(duck_odd, df, sql)


def test_supply_point_switch_history(spark, duck_odd, odd_path):
    _check(duck_odd, jobs.supply_point_switch_history(spark, odd_path), SUPPLY_POINT_SWITCH_HISTORY_SQL)


def test_orphan_reference_audit(spark, duck_odd, odd_path):
    df = jobs.orphan_reference_audit(spark, odd_path)
    got = {(r.from_column, r.to_table): (r.n_null, r.n_orphan) for r in df.collect()}
    assert len(got) == 13
    exp = duck_odd.execute(
        """WITH k AS (SELECT DISTINCT * FROM switch_cases)
        SELECT count(*) FILTER (WHERE contract_id IS NULL),
               count(*) FILTER (WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT contract_id FROM contracts))
        FROM k"""
    ).fetchone()
    assert got[("switch_cases.contract_id", "contracts")] == tuple(exp)
    exp = duck_odd.execute(
        """WITH d AS (SELECT DISTINCT * FROM step_details)
        SELECT count(*) FILTER (WHERE header_id IS NULL),
               count(*) FILTER (WHERE header_id NOT IN (SELECT header_id FROM step_headers))
        FROM d"""
    ).fetchone()
    assert got[("step_details.header_id", "step_headers")] == tuple(exp)


def _walk_chains(versions):
    """Brute force: walk every chain from its start, one version at a time."""
    by_id = {v[0]: v for v in versions}
    starts = {}
    for vid, cid, prev, nxt in versions:
        if prev is None:
            starts.setdefault(cid, []).append(vid)
    position, start_of = {}, {}
    for cid, heads in starts.items():
        for head in heads:
            seen, cur, pos = set(), head, 1
            while cur is not None and cur in by_id and by_id[cur][1] == cid and cur not in seen:
                if cur != head and by_id[cur][2] is None:
                    break
                seen.add(cur)
                position.setdefault(cur, pos)
                start_of.setdefault(cur, head)
                cur, pos = by_id[cur][3], pos + 1
    return position, start_of
