"""The command line runs jobs and writers end to end."""

from __future__ import annotations

import os

from switchyard.__main__ import JOBS, main
from tests.conftest import folder


def test_every_job_is_reachable():
    assert {"sent_requests", "monthly_switching_report", "streamed_case_state", "load_switching_tables"} <= set(JOBS)


def test_run_and_report(spark, tmp_path, capsys):
    path = folder("sf0.001")
    main(["run", "sent_rollup", path, "--month", "2015-03", "--out", str(tmp_path / "rollup")])
    assert spark.read.parquet(str(tmp_path / "rollup")).count() > 0
    main(["report", path, "--month", "2015-03", "--out", str(tmp_path / "xml")])
    assert [f for f in os.listdir(tmp_path / "xml") if not f.startswith(".")] == ["SI_R2-000_E_201503_01.xml"]
