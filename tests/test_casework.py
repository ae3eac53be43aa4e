"""Per-case views: masking, timelines, follow-up lists and dossiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchyard import jobs
from switchyard.schemas import PERSONAL_FIELDS
from tests.conftest import folder


@pytest.fixture(scope="module")
def odd_path():
    return folder("odd")


def _py_mask(text):
    if text is None:
        return None
    return " ".join(w[0] + "." * max(len(w) - 2, 0) + w[-1] for w in text.split())


def test_mask_personal_data_brute_force(spark, odd_path):
    raw = spark.read.parquet(f"{odd_path}/step_details.parquet").select("detail_id", *PERSONAL_FIELDS).distinct()
    expected = sorted(
        (r.detail_id, *[_py_mask(r[c]) for c in PERSONAL_FIELDS]) for r in raw.collect()
    )
    got = sorted(tuple(r) for r in jobs.mask_personal_data(spark, odd_path).collect())
    assert got == expected


def test_unanswered_case_list_matches_summary(spark, odd_path):
    cases = jobs.unanswered_case_list(spark, odd_path, "2015-03")
    summary = jobs.unanswered_requests(spark, odd_path, "2015-03")
    listed = set()
    for r in summary.collect():
        listed |= {int(x) for x in (r.case_list or "").split(",") if x}
    got = [r.case_id for r in cases.collect()]
    assert len(got) == len(set(got)) and set(got) == listed


def test_late_answer_cases_are_late(spark, odd_path):
    late = jobs.late_answer_cases(spark, odd_path, "2015-03")
    rows = late.collect()
    assert all(r.bucket in ("late", "verylate") and r.days_late >= 0 for r in rows)
    keys = [(r.case_id, r.detail_id, r.outcome) for r in rows]
    assert len(keys) == len(set(keys))
    counted = sum(r.late + r.verylate for r in jobs.accepted_requests(spark, odd_path, "2015-03").collect())
    counted += sum(r.late + r.verylate for r in jobs.rejected_requests(spark, odd_path, "2015-03").collect())
    assert len(rows) <= counted


def test_case_dossiers(spark, odd_path):
    plain = jobs.case_dossiers(spark, odd_path)
    assert plain.count() == spark.read.parquet(f"{odd_path}/switch_cases.parquet").select("case_id").distinct().count()
    busy = plain.filter(F.size("steps") > 3).first()
    steps = busy.steps
    order = [(s.created_at, s.header_id) for s in steps]
    assert order == sorted(order)
    assert len({s.header_id for s in steps}) == len(steps)
    masked = jobs.case_dossiers(spark, odd_path, [busy.case_id], mask=True).first()
    assert masked.case_id == busy.case_id
    for a, b in zip(steps, masked.steps):
        for field in PERSONAL_FIELDS:
            if a.details and a.details.get(field):
                assert b.details[field] == _py_mask(a.details[field])
    if busy.holder_name:
        assert masked.holder_name == _py_mask(busy.holder_name)
