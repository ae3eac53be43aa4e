"""Scalar column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from switchyard.functions import codes, periods, scalars


def _one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "power,band",
    [(None, None), (Decimal("-1"), None), (Decimal("0"), None), (Decimal("0.001"), "5"), (Decimal("15"), "5"),
     (Decimal("15.001"), "4"), (Decimal("50"), "4"), (Decimal("450"), "3"), (Decimal("450.5"), "2"),
     (Decimal("10000"), "2"), (Decimal("10000.001"), "1"), (Decimal("999999999"), "1")],
)
def test_point_type_bands(spark, power, band):
    assert _one(spark, scalars.point_type("v"), power, "decimal(12,3)") == band


@pytest.mark.parametrize(
    "name,code", [("2.0A", "1"), ("2.0DHA", "2"), ("3.1A LB", "4"), ("6.5", "9"), (" 2.0A", None), ("2.0TD", None), (None, None)]
)
def test_tariff_code(spark, name, code):
    assert _one(spark, codes.tariff_code("v"), name, "string") == code


def test_province_and_reason_codes(spark):
    assert _one(spark, codes.province_code("v"), "08", "string") == "08000"
    assert _one(spark, codes.reason_code("v"), "03", "string") == "3"
    assert _one(spark, codes.reason_code("v"), "10", "string") == "10"
    assert _one(spark, codes.reason_code("v"), "F1", "string") == "F1"


def test_elapsed_days_truncates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2015, 1, 1, 10), dt.datetime(2015, 1, 3, 9)), (dt.datetime(2015, 1, 5, 10), dt.datetime(2015, 1, 4))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r.d for r in df.select(scalars.elapsed_days("a", "b").alias("d")).collect()]
    assert got == [1, -1]


def test_clamped_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2015, 1, 5, 10), dt.date(2015, 1, 4)), (dt.datetime(2015, 1, 1), dt.date(2015, 1, 16)), (None, dt.date(2015, 1, 1))],
        "a timestamp_ntz, b date",
    )
    assert [r.d for r in df.select(scalars.clamped_days("a", "b").alias("d")).collect()] == [0, 15, 0]


def test_answer_bucket_bounds(spark):
    created = dt.datetime(2015, 1, 1)
    deadline = created + dt.timedelta(days=7)
    rows = [(deadline, "ontime"), (deadline + dt.timedelta(microseconds=1), "late"),
            (deadline + dt.timedelta(days=15), "late"), (deadline + dt.timedelta(days=15, seconds=1), "verylate")]
    df = spark.createDataFrame([(t, deadline) for t, _ in rows], "t timestamp_ntz, d timestamp_ntz")
    got = [r.b for r in df.select(scalars.answer_bucket("t", "d").alias("b")).collect()]
    assert got == [b for _, b in rows]


def test_case_list_sorted_with_repeats(spark):
    df = spark.createDataFrame([(1, 10), (1, 2), (1, 10), (1, None), (2, None)], "g int, c long")
    got = {r.g: r.l for r in df.groupBy("g").agg(scalars.case_list("c").alias("l")).collect()}
    assert got == {1: "2,10,10", 2: None}


def test_mean_days_half_even(spark):
    from switchyard.plans.report import details_from_rows

    base = dict(province="08000", distributor_ref="0031", change_type="C3", point_type="5", tariff_code="1",
                summary="accepted", reason=None, month=24180)
    rows = [dict(base, bucket="ontime", days=450 // 300 if i < 150 else 2, case_id=i) for i in range(300)]
    rows += [dict(base, bucket="late", days=d, case_id=1000 + i) for i, d in enumerate([0, 0, 0, 1])]
    schema = ("province string, distributor_ref string, change_type string, point_type string, tariff_code string, "
              "summary string, reason string, month int, bucket string, days long, case_id long")
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    got = {r.delay_code: r.mean_days for r in details_from_rows(df).collect()}
    assert got == {"00": Decimal("1.5"), "05": Decimal("0.2")}


def test_month_helpers(spark):
    assert periods.month_bounds("2014-12") == (dt.datetime(2014, 12, 1), dt.datetime(2015, 1, 1))
    assert periods.month_range("2014-11", "2015-02") == ["2014-11", "2014-12", "2015-01", "2015-02"]
    df = spark.createDataFrame([(dt.datetime(2015, 2, 1),), (dt.datetime(2015, 2, 1, 0, 0, 1),)], "t timestamp_ntz")
    got = [r.m for r in df.select(periods.closed_window_months("t").alias("m")).collect()]
    n = periods.month_number("2015-02")
    assert got == [[n - 1, n], [n]]
