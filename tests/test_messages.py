"""Bulk message audit on small hand-built messages."""

from __future__ import annotations

from switchyard.sources.code_tables import code_rows, code_table
from switchyard.sources.messages import AUDIT_COLUMNS, xml_audit

GOOD = (
    "<Mensaje><Cabecera><CodigoDelProceso>C1</CodigoDelProceso><CodigoDePaso>01</CodigoDePaso>"
    "<CodigoDeSolicitud>201301017241</CodigoDeSolicitud><FechaSolicitud>2015-01-02 10:11:12</FechaSolicitud>"
    "<Codigo>ES4725558552168239CS0F</Codigo></Cabecera><Comentarios>Reclamació &amp; revisar</Comentarios>"
    "</Mensaje>"
)


def test_archived_messages_are_mostly_valid(tables_sf001):
    messages = tables_sf001.clean("message_texts", "body")
    rows = xml_audit(messages, xml_col="body").collect()
    assert len(rows) == messages.select("message_id").distinct().count()
    assert 0.97 < sum(r.valid for r in rows) / len(rows) < 1
    assert {"malformed", "step", "request_time"} <= {r.problems for r in rows}


def test_xml_audit(spark):
    rows = [
        (1, GOOD),
        (2, GOOD[: len(GOOD) // 2]),  # made up: a message cut off in transit
        (3, GOOD.replace("C1<", "Z9<").replace("ES4725558552168239CS0F", "ES47")),
        (4, GOOD.replace("<FechaSolicitud>2015-01-02 10:11:12</FechaSolicitud>", "")),
        (5, None),
        (6, GOOD.replace("&amp;", "&")),  # made up: an unescaped ampersand
    ]
    df = xml_audit(spark.createDataFrame(rows, "message_id long, xml string"))
    assert df.columns == AUDIT_COLUMNS
    got = {r.message_id: (r.well_formed, r.valid, r.problems) for r in df.collect()}
    assert got[1] == (True, True, "")
    assert got[2][0] is False and got[2][2] == "malformed"
    assert got[3] == (True, False, "process,cups")
    assert got[4] == (True, False, "request_time")
    assert got[5][0] is False
    assert got[6][0] is False


def test_code_table(spark, tmp_path):
    path = tmp_path / "codes.tsv"
    path.write_text("code\tdescription\n08\tBarcelona\n\n 03 \t Falta documentació \n", encoding="utf-8")
    rows = [tuple(r) for r in code_table(spark, str(path), header=True).collect()]
    assert rows == [("08", "Barcelona"), ("03", "Falta documentació")]


def test_code_rows(spark):
    lines = spark.createDataFrame([(1, "08000\tTeño  "), (2, ""), (3, "\tRebuda"), (4, "2")], "n long, line string")
    rows = [tuple(r) for r in code_rows(lines, lines.n).collect()]
    assert rows == [(1, "08000", "Teño"), (3, None, "Rebuda"), (4, "2", None)]
