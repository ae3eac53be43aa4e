"""Counts beside the eight summaries, the fact table, the report as rows and version chains."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter

from pyspark.sql import functions as F

from switchyard import jobs, load_tables
from switchyard.plans import summaries
from tests.conftest import folder

MONTH = "2015-06"
VISITS_SQL = """
SELECT coalesce(r.code, '99') AS reason, count(*) AS n FROM (SELECT DISTINCT * FROM v) x
LEFT JOIN (SELECT intervention_id, min(code) AS code FROM (SELECT intervention_id, unnest(reject_reason_ids) AS reason_id FROM v)
           JOIN reject_reasons USING (reason_id) GROUP BY ALL) r USING (intervention_id)
LEFT JOIN (SELECT k.case_id, greatest(count(w.version_id), 1) AS copies FROM (SELECT DISTINCT * FROM switch_cases) k
           LEFT JOIN contract_versions w ON w.contract_id = k.contract_id AND w.previous_id IS NULL GROUP BY k.case_id) c USING (case_id),
     range(coalesce(c.copies, 1))
WHERE process IN ('C1', 'C2', 'A3') AND step = '04' AND message_at BETWEEN TIMESTAMP '2015-06-01' AND TIMESTAMP '2015-07-01'
GROUP BY ALL
"""


def test_rejections_after_visits_by_reason(spark, duck_sf001):
    path = folder("sf0.01")
    duck_sf001.execute(f"CREATE VIEW v AS SELECT * FROM read_parquet('{path}/intervention_steps.parquet')")
    expected = dict(duck_sf001.execute(VISITS_SQL).fetchall())
    rows = jobs.step_reject_lines(spark, path, MONTH).collect()
    got = Counter()
    for r in rows:
        got[r.reason] += r.n
        assert r.n == r.ontime + r.late + r.verylate
    assert expected and got == expected


def test_facts_give_the_summaries_back(spark):
    tables = load_tables(spark, folder("sf0.001"))
    facts = summaries.switching_fact_table(tables, "2015-05", MONTH).where(F.col("month") == MONTH).collect()
    counted = Counter((r.summary, *[r[c] for c in summaries.CELL]) for r in facts)
    for kind in summaries.SUMMARIES:
        for r in summaries.summary(tables, kind, MONTH).collect():
            assert counted.pop((f"{kind}_requests", *[r[c] for c in summaries.CELL])) == r.n
    assert not counted


def test_a_rerun_replaces_whole_months_only(spark, tmp_path):
    out = str(tmp_path / "facts")
    rows = lambda *r: spark.createDataFrame(r, "case_id int, month string")
    summaries.write_fact_table(rows((1, "2015-05"), (2, "2015-06")), out)
    summaries.write_fact_table(rows((3, "2015-06")), out)
    assert sorted(r.case_id for r in spark.read.parquet(out).collect()) == [1, 3]


def test_unpaid_dropouts_are_dropouts(spark):
    tables = load_tables(spark, folder("sf0.01"))
    key = lambda r: tuple(r[c] for c in summaries.CELL)
    total, unpaid = Counter(), 0
    for month in ("2015-05", MONTH, "2015-07"):
        total = {key(r): r.n for r in summaries.dropout_requests(tables, month).collect()}
        for r in summaries.unpaid_dropouts(tables, month).collect():
            unpaid += r.n
            assert r.n <= total[key(r)]
    assert unpaid > 0


def test_issue_counts_need_an_incident(spark):
    rows = jobs.activation_issue_counts(spark, folder("sf0.01"), MONTH).collect()
    assert rows and {r.list for r in rows} <= {"activated", "unactivated"}
    assert all(r.ontime_issues + r.late_issues + r.verylate_issues > 0 for r in rows)


def test_report_document_holds_every_cell(spark):
    path = folder("sf0.001")
    rows = jobs.report_document(spark, path, MONTH, "R2-000").orderBy("position").collect()
    cells = jobs.monthly_switching_report(spark, path, MONTH).collect()
    assert [r.position for r in rows] == list(range(len(cells) + 1))
    assert rows[0].fragment == "<Cabecera><CodigoAgente>R2-000</CodigoAgente><TipoMercado>E</TipoMercado><TipoAgente>C</TipoAgente><Periodo>201506</Periodo></Cabecera>"
    cells.sort(key=lambda r: (r.province, r.distributor_ref, r.change_type, r.point_type, r.tariff_code))
    names = {"DetallePendientesRespuesta": "unanswered", "DetalleAceptadas": "accepted", "DetalleRechazadas": "rejected",
             "DetallePdteActivacion": "unactivated", "DetalleActivadas": "activated"}
    for row, cell in zip(rows[1:], cells):
        element = ET.fromstring(row.fragment)
        assert "\n" not in row.fragment and row.fragment.startswith("<DatosSolicitudes><Provincia>")
        assert (element.findtext("Provincia"), element.findtext("TarifaATR")) == (cell.province, cell.tariff_code)
        assert int(element.findtext("TotalSolicitudesEnviadas")) == cell.sent
        counts = Counter()
        for child in element:
            if child.tag in names:
                counts[names[child.tag]] += int(child[-1].text)
        assert counts == Counter({k: cell[k] for k in names.values() if cell[k]})
