"""Learned views, measured on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from switchyard import jobs
from tests.conftest import folder


def test_activation_forecast_covers_waiting_requests(spark):
    path = folder("odd")
    forecast = jobs.activation_delay_forecast(spark, path, "2015-03").collect()
    assert all(r.remaining_days >= 0 for r in forecast)
    assert all(r.expected_days is not None for r in forecast)
    waiting = jobs.unactivated_requests(spark, path, "2015-03")
    assert len({r.detail_id for r in forecast}) == len(forecast)
    assert len(forecast) <= waiting.agg(F.sum("n")).first()[0]
