"""The eight monthly summaries against their reference SQL on DuckDB.

Checked on the sf0.01 exports and on the odd-rows copy (nulls, repeated
rows, repeated keys), for a mid-range month and for January 2014, whose
first day bounds the closed windows of two months.
"""

from __future__ import annotations

import pytest

from switchyard.plans import summaries as S
from switchyard.plans.summaries_sql import summary_sql
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [(kind, False) for kind in S.SUMMARIES] + [("rejected", True)]


@pytest.mark.parametrize("kind,by_reason", CASES)
def test_summary_matches_sql_sf001(tables_sf001, duck_sf001, kind, by_reason):
    df = S.summary(tables_sf001, kind, "2015-06", by_reason=by_reason)
    assert df.columns == S.output_columns(kind, by_reason)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duck(duck_sf001, summary_sql(kind, "2015-06", by_reason), df.columns))


@pytest.mark.parametrize("month", ["2014-01", "2016-03"])
@pytest.mark.parametrize("kind,by_reason", CASES)
def test_summary_matches_sql_odd(tables_odd, duck_odd, kind, by_reason, month):
    df = S.summary(tables_odd, kind, month, by_reason=by_reason)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duck(duck_odd, summary_sql(kind, month, by_reason), df.columns))


@pytest.mark.parametrize("kind", S.SUMMARIES)
def test_range_equals_single_months(tables_odd, kind):
    """A range of months gives, month by month, what single-month runs give."""
    ranged = S.monthly_summary(tables_odd, kind, "2014-12", "2015-02")
    cols = [c for c in ranged.columns if c != "month"]
    for month in ("2014-12", "2015-01", "2015-02"):
        one = S.summary(tables_odd, kind, month)
        from pyspark.sql import functions as F

        assert rows_of_spark(ranged.filter(F.col("month") == month), cols) == rows_of_spark(one, cols)


def test_rejected_by_reason_adds_up(tables_sf001):
    from pyspark.sql import functions as F

    by_reason = S.summary(tables_sf001, "rejected", "2015-06", by_reason=True)
    total = S.summary(tables_sf001, "rejected", "2015-06")
    summed = by_reason.groupBy(*S.CELL).agg(F.sum("n").alias("n"))
    assert rows_of_spark(summed, S.CELL + ["n"]) == rows_of_spark(total, S.CELL + ["n"])


def test_empty_month_has_no_rows(tables_odd):
    for kind in ("sent", "accepted", "activated", "cancelled", "dropout"):
        assert S.summary(tables_odd, kind, "1999-01").count() == 0
