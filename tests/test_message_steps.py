"""Messages become steps.  All messages here are made up for the tests, the damaged ones too."""

from __future__ import annotations

import datetime as dt

import pytest

from switchyard import load_tables, schemas
from switchyard.sources.message_steps import import_messages, message_import, message_steps


def message(content="", code="7", cups="ES1", sent="2015-01-02 03:04:05", process="C1", step="02", closing="</Mensaje>"):
    head = f"<CodigoDelProceso>{process}</CodigoDelProceso><CodigoDePaso>{step}</CodigoDePaso><CodigoDeSolicitud>{code}</CodigoDeSolicitud>"
    return f"<Mensaje><Cabecera>{head}<Codigo>{cups}</Codigo><FechaSolicitud>{sent}</FechaSolicitud></Cabecera>{content}{closing}"


def write(spark, folder, name, rows):
    schema = (schemas.TABLES | schemas.OPTIONAL_TABLES)[name][0]
    full = [tuple(row.get(f.name) for f in schema) for row in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Case 1 has request code 7 at ES1 (given twice), 2 and 3 share code 8 at ES2, and 4 has no supply point."""
    folder = str(tmp_path_factory.mktemp("messages"))
    at = dt.datetime(2015, 1, 1)
    case = lambda i, code, point: {"case_id": i, "created_at": at, "request_date": at.date(), "process_id": 1, "request_code": code, "supply_point_id": point}
    write(spark, folder, "switch_cases", [case(1, "7", 1), case(1, "7", 1), case(2, "8", 2), case(3, "8", 2), case(4, "9", None)])
    write(spark, folder, "supply_points", [{"supply_point_id": i, "cups": f"ES{i}", "street": "x"} for i in (1, 2)])
    return folder


REJECTED = message("<Rechazo><Motivo> 01 </Motivo><Motivo>01</Motivo><Motivo><![CDATA[2]]></Motivo></Rechazo>")
PROBLEMS = {
    "malformed": [None, "", REJECTED[:-5], message("<Comentarios>a & b</Comentarios>"), message(closing="</mensaje>"), message() + "x", message() + "<b/>"],
    "incomplete": [message(step=" "), message(cups=""), message().replace("<Codigo>ES1</Codigo>", ""), "<Mensaje/>"],
    "bad_date": [message(sent="2015-02-30 00:00:00"), message(sent="2015-02-03"), message("<Aceptacion><Fecha>2015-13-01</Fecha></Aceptacion>"), message(sent="2015-02-03T04:05:06")],
    "no_case": [message(code="5"), message(cups="ES2"), message(cups="es1"), message(code="9", cups="")[:0] + message(code="9")],
    "several_cases": [message(code="8", cups="ES2")],
}


def steps(spark, exports, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "message_id long, body string")
    return {r.message_id: r for r in message_steps(load_tables(spark, exports), table).collect()}


def test_every_problem(spark, exports):
    cases = [(problem, text) for problem, texts in PROBLEMS.items() for text in texts]
    found = steps(spark, exports, [text for _, text in cases])
    assert [found[i].problem for i in range(len(cases))] == [problem for problem, _ in cases]
    for row in found.values():
        given = [row[c] is not None for c in ("process", "step", "request_code", "cups", "message_at", "reasons")]
        assert all(given) if row.problem in ("no_case", "several_cases") else not any(given)
        assert row.case_id is None


def test_fields_of_each_kind(spark, exports):
    texts = [
        REJECTED,
        "<?xml version='1.0'?>\n<!-- </Mensaje> -->\n" + message("\n  <Aceptacion>\n <Fecha> 2015-03-04 </Fecha></Aceptacion>") + "\n<!-- end -->\n",
        message("<DatosActivacion><Fecha>2016-02-29</Fecha></DatosActivacion>", process="C2", step="05"),
        message("<Solicitud><Titular>x</Titular></Solicitud><Comentarios><![CDATA[a & </Mensaje> b]]></Comentarios>", step="01"),
        REJECTED,
        message("<Rechazo/>"),
    ]
    found = steps(spark, exports, texts)
    assert [(r.event_on, r.rejected, r.reasons, r.repeat_of) for _, r in sorted(found.items())] == [
        (None, True, ["01", "01", "2"], None),
        (dt.date(2015, 3, 4), False, [], None),
        (dt.date(2016, 2, 29), None, [], None),
        (None, None, [], None),
        (None, True, ["01", "01", "2"], 0),
        (None, True, [], None),
    ]
    assert {(r.case_id, r.problem, r.message_at) for r in found.values()} == {(1, None, dt.datetime(2015, 1, 2, 3, 4, 5))}


def test_a_rerun_adds_nothing_twice(spark, exports, tmp_path):
    out = str(tmp_path / "out")
    archive = lambda texts: write(spark, exports, "message_texts", [{"message_id": i, "received_at": dt.datetime(2015, 1, 1), "body": t} for i, t in texts])
    read = lambda name: sorted(r.message_id for r in spark.read.parquet(f"{out}/{name}").collect())
    first = [(1, REJECTED), (2, REJECTED), (3, None), (4, message()), (4, message())]
    archive(first)
    for _ in range(2):
        import_messages(load_tables(spark, exports), out)
        assert (read("steps"), read("quarantine")) == ([1, 4], [3])
    archive([*first, (5, message()), (6, message(step="05")), (7, "cut")])
    import_messages(load_tables(spark, exports), out)
    assert (read("steps"), read("quarantine")) == ([1, 4, 6], [3, 7])
    assert spark.read.parquet(f"{out}/quarantine").where("message_id = 7").first().body == "cut"


def test_archive(tables_sf001):
    rows = message_import(tables_sf001)
    counts = {r.problem: r["count"] for r in rows.groupBy("problem").count().collect()}
    assert sum(counts.values()) == tables_sf001.raw("message_texts").select("message_id").distinct().count()
    assert counts[None] > 0.9 * sum(counts.values()) and {"malformed", "incomplete", "bad_date"} <= counts.keys()


def test_each_text_is_parsed_once(tables_sf001):
    plan = message_import(tables_sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_xml(") + plan.lower().count("xmltostructs(") == 1
