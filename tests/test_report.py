"""The monthly report: cells, detail lines, incomplete cells and the files."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from switchyard import jobs, load_tables
from switchyard.functions.codes import TARIFF_CODES
from switchyard.plans import exports, report
from switchyard.plans.summaries import CELL, SUMMARIES
from tests.conftest import folder

MONTH = "2015-03"


@pytest.fixture(scope="module")
def odd_path():
    return folder("odd")


@pytest.fixture(scope="module")
def summaries(spark, odd_path):
    return {kind: jobs.__dict__[f"{kind}_requests"](spark, odd_path, MONTH).collect() for kind in SUMMARIES}


def _key(r):
    return (r.province_code + "000" if r.province_code else None, r.distributor_ref, r.change_type, r.point_type,
            TARIFF_CODES.get(r.tariff_name))


def test_cells_sum_the_summaries(spark, odd_path, summaries):
    expected = {}
    for kind, rows in summaries.items():
        col = report.COUNT_COLUMNS[kind]
        for r in rows:
            k = _key(r)
            if None in k:
                continue
            expected.setdefault(k, dict.fromkeys(report.COUNT_COLUMNS.values(), 0))[col] += r.n
    cells = jobs.monthly_switching_report(spark, odd_path, MONTH)
    assert cells.columns == report.REPORT_COLUMNS
    got = {tuple(r[c] for c in report.REPORT_KEY): {c: r[c] for c in report.COUNT_COLUMNS.values()} for r in cells.collect()}
    assert got == expected
    assert cells.filter((F.col("repositions") != 0) | (F.col("unpaid") != 0)).count() == 0


def test_incomplete_cells(spark, odd_path, summaries):
    expected = set()
    for kind, rows in summaries.items():
        for r in rows:
            if None in _key(r):
                expected.add((f"{kind}_requests", r.distributor_id, r.province_code, r.tariff_name, r.change_type, r.point_type, r.n))
    df = jobs.incomplete_cells(spark, odd_path, MONTH)
    got = {(r.summary, r.distributor_id, r.province_code, r.tariff_name, r.change_type, r.point_type, r.n) for r in df.collect()}
    assert got == expected
    for r in df.collect():
        if r.tariff_name == " 2.0A":
            assert "tariff_code" in r.problem


def test_detail_lines(spark, odd_path, summaries):
    lines = jobs.report_detail_lines(spark, odd_path, MONTH).collect()
    assert all(r["count"] > 0 for r in lines)
    assert {r.list for r in lines} <= {"pending", "accepted", "rejected", "activation-pending", "activated"}
    for r in lines:
        timed = r.list in ("accepted", "rejected", "activated")
        assert (r.mean_days is not None) == timed
        assert (r.issues == 0) if r.list in ("activation-pending", "activated") else r.issues is None
        assert (r.reason is not None) == (r.list == "rejected")
        if r.reason:
            assert not r.reason.startswith("0")
    pending = sum(r["count"] for r in lines if r.list == "pending")
    complete = [r for r in summaries["unanswered"] if None not in _key(r)]
    assert pending == sum(r.n for r in complete)


def test_report_xml(spark, odd_path, tmp_path):
    tables = load_tables(spark, odd_path)
    path = report.write_report_xml(tables, MONTH, "R2-000", 1, str(tmp_path))
    assert path.endswith("SI_R2-000_E_201503_01.xml")
    root = ET.parse(path).getroot()
    assert root.tag == "MensajeSolicitudesRealizadas"
    assert root.find("Cabecera/Periodo").text == "201503"
    cells = root.findall("SolicitudesRealizadas/DatosSolicitudes")
    keys = [tuple(c.find(t).text for t in ("Provincia", "Distribuidor", "TipoCambio", "TipoPunto", "TarifaATR")) for c in cells]
    assert keys == sorted(keys)
    assert len(cells) == jobs.monthly_switching_report(spark, odd_path, MONTH).count()
    with pytest.raises(FileExistsError):
        report.write_report_xml(tables, MONTH, "R2-000", 1, str(tmp_path))


def test_empty_month_has_no_container(spark, odd_path, tmp_path):
    path = report.write_report_xml(load_tables(spark, odd_path), "1999-01", "R2-000", 1, str(tmp_path))
    root = ET.parse(path).getroot()
    assert root.find("SolicitudesRealizadas") is None and root.find("Cabecera") is not None


def test_summary_export_files(spark, odd_path, tmp_path):
    written = exports.write_summary_exports(load_tables(spark, odd_path), MONTH, str(tmp_path))
    assert len(written) == 8
    stacked = jobs.monthly_summary_export(spark, odd_path, MONTH)
    for kind, path in written.items():
        with open(path, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0].split("\t")[: len(CELL)] == CELL
        assert len(lines) - 1 == stacked.filter(F.col("summary") == f"{kind}_requests").count()


def test_backfill_resumes(spark, odd_path, tmp_path):
    tables = load_tables(spark, odd_path)
    out = str(tmp_path / "backfill")
    first = exports.run_backfill(tables, "2015-01", "2015-02", "R2-000", 1, out)
    assert first == ["2015-01", "2015-02"]
    again = exports.run_backfill(tables, "2015-01", "2015-03", "R2-000", 1, out)
    assert again == ["2015-03"]
    cells = spark.read.parquet(f"{out}/cells")
    ranged = jobs.monthly_report_backfill(spark, odd_path, "2015-01", "2015-03")
    cols = [c for c in ranged.columns]
    assert sorted(tuple(r[c] for c in cols) for r in cells.select(*cols).collect()) == sorted(
        tuple(r[c] for c in cols) for r in ranged.collect()
    )
    single = jobs.monthly_switching_report(spark, odd_path, "2015-02")
    assert ranged.filter(F.col("month") == "2015-02").count() == single.count()


def test_backfill_continues_after_a_stop_between_file_and_mark(spark, odd_path, tmp_path, monkeypatch):
    tables = load_tables(spark, odd_path)
    out = str(tmp_path / "stopped")
    with monkeypatch.context() as patch:
        patch.setattr(exports.files, "touch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            exports.run_backfill(tables, "2015-01", "2015-01", "R2-000", 1, out)
    left = next((tmp_path / "stopped" / "xml").glob("*.xml"))
    written = left.stat().st_mtime_ns
    assert exports.run_backfill(tables, "2015-01", "2015-01", "R2-000", 1, out) == ["2015-01"]
    assert left.stat().st_mtime_ns == written
