"""Multi-month analytics against the single-month summaries they are built from."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from switchyard import jobs
from switchyard.functions import periods as P
from switchyard.plans import analytics
from switchyard.plans import summaries as S
from switchyard.plans.summaries import CELL
from tests.conftest import folder

FIRST, LAST = "2015-02", "2015-04"
MONTHS = ["2015-01", "2015-02", "2015-03", "2015-04"]


@pytest.fixture(scope="module")
def odd_path():
    return folder("odd")


@pytest.fixture(scope="module")
def monthly(spark, odd_path):
    """n per (summary, month, cell) from single-month runs."""
    out = defaultdict(Counter)
    for kind in ("sent", "unanswered", "accepted", "rejected", "activated", "unactivated", "cancelled", "dropout"):
        fn = getattr(jobs, f"{kind}_requests")
        for m in MONTHS:
            for r in fn(spark, odd_path, m).collect():
                out[kind][(m, tuple(r[c] for c in CELL))] += r.n
    return out


def test_monthly_cell_series(spark, odd_path, monthly):
    df = jobs.monthly_cell_series(spark, odd_path, FIRST, LAST)
    for r in df.collect():
        key = (r.month, tuple(r[c] for c in CELL))
        for col, kind in [("sent", "sent"), ("accepted", "accepted"), ("rejected", "rejected"),
                          ("activated", "activated"), ("cancelled", "cancelled"), ("dropouts", "dropout")]:
            assert r[col] == monthly[kind].get(key, 0)
    expected = {k for kind in ("sent", "accepted", "rejected", "activated", "cancelled", "dropout")
                for k in monthly[kind] if k[0] in MONTHS[1:]}
    assert {(r.month, tuple(r[c] for c in CELL)) for r in df.collect()} == expected


def test_flow_balance(spark, odd_path, monthly):
    df = jobs.flow_balance(spark, odd_path, FIRST, LAST)
    g = lambda kind, m, cell: monthly[kind].get((m, cell), 0)
    seen = set()
    for r in df.collect():
        cell = tuple(r[c] for c in CELL)
        m = r.month
        prev = MONTHS[MONTHS.index(m) - 1]
        req = g("unanswered", prev, cell) + g("sent", m, cell) - g("accepted", m, cell) - g("rejected", m, cell) \
            - g("unanswered", m, cell) - g("cancelled", m, cell)
        act = g("unactivated", prev, cell) + g("accepted", m, cell) - g("activated", m, cell) \
            - g("cancelled", m, cell) - g("unactivated", m, cell)
        assert (r.request_residual, r.activation_residual) == (req, act)
        seen.add((m, cell))
    expected = set()
    for kind in ("sent", "accepted", "rejected", "activated", "cancelled", "unanswered", "unactivated"):
        expected |= {k for k in monthly[kind] if k[0] in MONTHS[1:]}
    for kind in ("unanswered", "unactivated"):
        expected |= {(MONTHS[MONTHS.index(m) + 1], c) for m, c in monthly[kind] if m in MONTHS[:-1]}
    assert seen == expected


def test_backlog_month_ends(spark, odd_path, monthly):
    df = jobs.backlog_month_ends(spark, odd_path, FIRST, LAST)
    for r in df.collect():
        for col in ("unanswered", "unactivated"):
            exp = sum(n for (m, cell), n in monthly[col].items() if m == r.month and cell[6] == r.change_type)
            assert r[col] == exp


def test_rejection_reason_trends(spark, odd_path):
    df = jobs.rejection_reason_trends(spark, odd_path, FIRST, LAST).collect()
    for m in MONTHS[1:]:
        by_reason = Counter()
        for r in jobs.rejected_by_reason(spark, odd_path, m).collect():
            by_reason[r.reason] += r.n
        got = {r.reason: r.n for r in df if r.month == m}
        assert got == dict(by_reason)
        shares = [r.share for r in df if r.month == m]
        assert not shares or abs(sum(shares) - 1.0) < 1e-9


def test_sent_rollup(spark, odd_path, monthly):
    df = jobs.sent_rollup(spark, odd_path, "2015-03").collect()
    sent = {cell: n for (m, cell), n in monthly["sent"].items() if m == "2015-03"}
    total = [r.n for r in df if r.level == "total"]
    assert total == [sum(sent.values())]
    by_prov = Counter()
    for cell, n in sent.items():
        by_prov[cell[3]] += n
    assert {r.province_code: r.n for r in df if r.level == "province"} == dict(by_prov)


def test_distributor_deadline_scorecard(spark, odd_path):
    df = jobs.distributor_deadline_scorecard(spark, odd_path, 2015).collect()
    answers, ontime = Counter(), Counter()
    for m in [f"2015-{i:02d}" for i in range(1, 13)]:
        for kind in ("accepted", "rejected"):
            for r in getattr(jobs, f"{kind}_requests")(spark, odd_path, m).collect():
                answers[r.distributor_id] += r.n
                ontime[r.distributor_id] += r.ontime
    got = {r.distributor_id: (r.answers, r.answers_ontime) for r in df if r.answers}
    assert got == {d: (answers[d], ontime[d]) for d in answers}
    for r in df:
        if r.answers:
            assert abs(r.answer_ontime_rate - r.answers_ontime / r.answers) < 1e-12


def test_approx_answer_delay_quantiles(spark, odd_path):
    df = jobs.approx_answer_delay_quantiles(spark, odd_path, 2015).collect()
    timeline = jobs.case_lifecycle_timeline(spark, odd_path).filter(F.year("answered_on") == 2015)
    dist = spark.read.parquet(f"{odd_path}/switch_cases.parquet").select("case_id", "contract_id").distinct().join(
        spark.read.parquet(f"{odd_path}/contracts.parquet").select("contract_id", "distributor_id"), "contract_id", "left")
    values = defaultdict(list)
    for r in timeline.join(dist, "case_id", "left").collect():
        values[r.distributor_id].append(r.answer_days)
    for r in df:
        vals = sorted(values[r.distributor_id])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            exact_rank = max(1, int(-(-q * len(vals) // 1)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(vals))


def test_approx_distinct_supply_points(spark, odd_path):
    df = jobs.approx_distinct_supply_points(spark, odd_path, FIRST, LAST).collect()
    for r in df:
        assert r.supply_points > 0
    assert {r.month for r in df} <= set(MONTHS[1:])


def test_active_customers_equal_checking_every_activation(tables_odd):
    first, last = "2014-11", "2015-02"
    rows = S.placed_rows(tables_odd, ["activated", "dropout"], "2000-01", last).collect()
    cell = lambda r: tuple(r[c] for c in S.CELL)
    dropouts = [r for r in rows if r.summary == "dropout"]
    same = lambda a, d: a.contract_id == d.contract_id if a.contract_id is not None else a.case_id is not None and a.case_id == d.case_id
    spans = [(cell(a), a.t, min((d.t for d in dropouts if same(a, d) and d.t >= a.t), default=None)) for a in rows if a.summary == "activated"]
    active = lambda at: Counter(c for c, t, end in spans if t < at and (end is None or end >= at))
    expected = {}
    for month in P.month_range(first, last):
        start, end = P.month_bounds(month)
        within = lambda kind: Counter(cell(r) for r in rows if r.summary == kind and start <= r.t < end)
        parts = active(start), within("activated"), within("dropout"), active(end)
        for c in set().union(*parts):
            opening, activated, dropped, closing = (p[c] for p in parts)
            expected[c, month] = (opening, activated, dropped, closing, opening + activated - dropped - closing)
    found = analytics.active_customer_balance(tables_odd, first, last).collect()
    assert {(cell(r), r.month): (r.opening, r.activated, r.dropouts, r.closing, r.residual) for r in found} == expected
    assert len(found) == len(expected) and any(d for _, _, d, _, _ in expected.values())
