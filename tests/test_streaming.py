"""Streams over the step details: exact counts, arrival in pieces, restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchyard import load_tables
from switchyard.schemas import STEP_DETAILS
from switchyard.streaming.case_state import case_states, header_states, run_case_state
from switchyard.streaming.step_counts import run_step_counts, step_counts
from tests.conftest import folder


def _arriving_copy(spark, tmp_path, pieces=4):
    """The odd step details split into files that arrive one by one; repeats land in different files."""
    src = folder("odd")
    details = spark.read.schema(STEP_DETAILS).parquet(f"{src}/step_details.parquet")
    target = tmp_path / "arrivals"
    out = f"{target}/step_details.parquet"
    details.repartition(pieces).write.parquet(out)
    for name in ("step_headers", "switch_cases"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_step_counts_equal_batch(spark, tmp_path):
    path = _arriving_copy(spark, tmp_path)
    streamed = run_step_counts(spark, path, files_per_batch=1)
    batch = step_counts(spark.read.schema(STEP_DETAILS).parquet(f"{path}/step_details.parquet"))
    cols = ["step_name", "month", "n", "last_written"]
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == sorted(tuple(r) for r in batch.select(*cols).collect())
    distinct = spark.read.parquet(f"{path}/step_details.parquet").select("detail_id").distinct().count()
    assert streamed.agg(F.sum("n")).first()[0] == distinct


def test_step_counts_restart_adds_only_new_rows(spark, tmp_path):
    path = _arriving_copy(spark, tmp_path, pieces=2)
    first = {(r.step_name, r.month): r.n for r in run_step_counts(spark, path).collect()}
    again = {(r.step_name, r.month): r.n for r in run_step_counts(spark, path).collect()}
    assert again == first
    # A later file repeats rows already counted: nothing changes.
    spark.read.parquet(f"{path}/step_details.parquet").limit(50).write.mode("append").parquet(f"{path}/step_details.parquet")
    assert {(r.step_name, r.month): r.n for r in run_step_counts(spark, path).collect()} == first


def test_case_state_equal_batch(spark, tmp_path):
    path = _arriving_copy(spark, tmp_path)
    streamed = run_case_state(spark, path, files_per_batch=1)
    headers = load_tables(spark, path).headers("case_id", "created_at")
    batch = case_states(header_states(spark.read.schema(STEP_DETAILS).parquet(f"{path}/step_details.parquet")), headers)
    cols = ["case_id", "last_header_id", "last_step", "last_at", "n_steps"]
    got = sorted(tuple(r) for r in streamed.select(*cols).collect())
    assert got == sorted(tuple(r) for r in batch.select(*cols).collect())
    assert len({r[0] for r in got}) == len(got)
    again = sorted(tuple(r) for r in run_case_state(spark, path).select(*cols).collect())
    assert again == got


def test_a_detail_counts_once_its_header_arrives(spark, tmp_path):
    src, target = folder("odd"), f"{tmp_path}/arrivals"
    headers = spark.read.parquet(f"{src}/step_headers.parquet")
    spark.read.schema(STEP_DETAILS).parquet(f"{src}/step_details.parquet").write.parquet(f"{target}/step_details.parquet")
    headers.where("header_id % 2 = 0").write.parquet(f"{target}/step_headers.parquet")
    early = run_case_state(spark, target).agg(F.sum("n_steps")).first()[0]
    headers.where("header_id % 2 = 1").write.mode("append").parquet(f"{target}/step_headers.parquet")
    late = sorted(map(tuple, run_case_state(spark, target).collect()))
    tables = load_tables(spark, target)
    assert late == sorted(map(tuple, case_states(header_states(tables.raw("step_details")), tables.headers("case_id", "created_at")).collect()))
    assert early < sum(r[-1] for r in late)
