"""The regulator's monthly switching report.

All eight summaries feed one set of counted rows per month.  From them:

* ``report_cells``: one row per report cell -- province ('08' -> '08000'),
  distributor code, change type, point type, regulator tariff code -- with
  the count of every summary.  Distributors sharing a code add up.
* ``incomplete_cells``: summary cells that cannot be placed (a null key
  field or a tariff outside the regulator's list), set aside for audit.
* ``report_detail_lines``: delay lines per cell for the pending, accepted,
  rejected (per reason), activation-pending and activated lists.
* ``write_report_xml``: the report document, one file per month named
  ``SI_{agent}_E_{yyyymm}_{seq}.xml``, cells sorted by key.

The counted rows are aggregated on the cell key with map-side partial
aggregation; only the finished, per-cell XML fragments meet in one task,
sorted, to become the single report file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions import periods as P
from switchyard.functions.codes import province_code, reason_code, tariff_code
from switchyard.functions.scalars import case_list
from switchyard.plans.summaries import CELL, SUMMARIES, weighted_rows
from switchyard.sources import files
from switchyard.sources.tables import SwitchingTables

REPORT_KEY = ["province", "distributor_ref", "change_type", "point_type", "tariff_code"]
# Count column of each summary in the report.
COUNT_COLUMNS = {
    "sent": "sent",
    "unanswered": "unanswered",
    "accepted": "accepted",
    "rejected": "rejected",
    "activated": "activated",
    "unactivated": "unactivated",
    "cancelled": "cancelled",
    "dropout": "dropouts",
}
REPORT_COLUMNS = REPORT_KEY + list(COUNT_COLUMNS.values()) + ["repositions", "unpaid"]
# Detail list of each bucketed summary.
DETAIL_LISTS = {
    "unanswered": "pending",
    "accepted": "accepted",
    "rejected": "rejected",
    "unactivated": "activation-pending",
    "activated": "activated",
}
DELAY_CODES = {"ontime": "00", "late": "05", "verylate": "15"}
DETAIL_COLUMNS = REPORT_KEY + ["list", "delay_code", "reason", "count", "mean_days", "issues"]


def summary_name(kind: str) -> str:
    return f"{kind}_requests"


def report_rows(tables: SwitchingTables, first: str, last: str | None = None) -> DataFrame:
    """Weighted rows of all eight summaries, tagged, with the report key fields."""
    rows = weighted_rows(tables, SUMMARIES, first, last).select(
        "month", "summary", *CELL, "case_id", "bucket", "days", "reason", "weight"
    )
    return rows.withColumn("province", province_code("province_code")).withColumn(
        "tariff_code", tariff_code("tariff_name")
    )


def _complete() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REPORT_KEY])


def cells_from_rows(rows: DataFrame) -> DataFrame:
    counts = [
        F.sum(F.when(F.col("summary") == kind, F.col("weight")).otherwise(0)).alias(col) for kind, col in COUNT_COLUMNS.items()
    ]
    return (
        rows.filter(_complete())
        .groupBy("month", *REPORT_KEY)
        .agg(*counts)
        .withColumn("repositions", F.lit(0).cast("bigint"))
        .withColumn("unpaid", F.lit(0).cast("bigint"))
        .select(P.label_of("month").alias("month"), *REPORT_COLUMNS)
    )


def report_cells(tables: SwitchingTables, month: str) -> DataFrame:
    """One row per report cell of ``month`` with the count of each summary."""
    return cells_from_rows(report_rows(tables, month)).drop("month")


def report_cells_range(tables: SwitchingTables, first: str, last: str) -> DataFrame:
    """Report cells of every month of the range, with a ``month`` column."""
    return cells_from_rows(report_rows(tables, first, last))


def _problem() -> Column:
    checks = [
        F.when(F.col("province_code").isNull(), "province_code"),
        F.when(F.col("distributor_ref").isNull(), "distributor_ref"),
        F.when(F.col("change_type").isNull(), "change_type"),
        F.when(F.col("point_type").isNull(), "point_type"),
        F.when(F.col("tariff_name").isNull(), "tariff_name").when(
            F.col("tariff_code").isNull(), "tariff_code"
        ),
    ]
    return F.concat_ws(",", *checks)


def incomplete_from_rows(rows: DataFrame) -> DataFrame:
    tagged = (
        rows.filter(~_complete())
        .withColumn("summary", F.concat(F.col("summary"), F.lit("_requests")))
        .withColumn("problem", _problem())
    )
    return (
        tagged.groupBy("month", "summary", *CELL, "problem")
        .agg(F.sum("weight").alias("n"), case_list("case_id", "weight").alias("case_list"))
        .select(P.label_of("month").alias("month"), *CELL, "summary", "problem", "n", "case_list")
    )


def incomplete_cells(tables: SwitchingTables, month: str) -> DataFrame:
    """Summary cells of ``month`` that cannot be placed in a report cell."""
    return incomplete_from_rows(report_rows(tables, month)).drop("month")


def _described_lines(rows: DataFrame) -> DataFrame:
    """Counts per report cell, summary, delay and reason; those that the report details have a ``list``."""
    if "weight" not in rows.columns:  # each row counts once
        rows = rows.withColumn("weight", F.lit(1).cast("bigint"))
    list_of = F.create_map(*[F.lit(x) for kv in DETAIL_LISTS.items() for x in kv])
    delay_of = F.create_map(*[F.lit(x) for kv in DELAY_CODES.items() for x in kv])
    lines = (
        rows.filter(_complete())
        .withColumn("line_reason", F.when(F.col("summary") == "rejected", reason_code("reason")))
        .groupBy("month", *REPORT_KEY, "summary", "bucket", "line_reason")
        .agg(F.sum("weight").alias("count"), F.sum(F.coalesce("days", F.lit(0)) * F.col("weight")).alias("days"))
        .withColumn("list", F.element_at(list_of, F.col("summary")))
    )
    timed = F.col("list").isin("accepted", "rejected", "activated")
    mean = F.bround(
        F.col("days").cast("decimal(20,0)") / F.col("count").cast("decimal(20,0)"), 1
    ).cast("decimal(10,1)")
    return lines.select(
        P.label_of("month").alias("month"),
        *REPORT_KEY,
        "summary",
        "list",
        F.element_at(delay_of, F.col("bucket")).alias("delay_code"),
        F.col("line_reason").alias("reason"),
        "count",
        F.when(timed, mean).alias("mean_days"),
        F.when(F.col("list").isin("activation-pending", "activated"), F.lit(0).cast("bigint")).alias("issues"),
    )


def details_from_rows(rows: DataFrame) -> DataFrame:
    return _described_lines(rows).filter("list IS NOT NULL").drop("summary")


def report_detail_lines(tables: SwitchingTables, month: str) -> DataFrame:
    """Delay detail lines per report cell of ``month``."""
    return details_from_rows(report_rows(tables, month)).drop("month")


# -- XML document -----------------------------------------------------------

_LIST_ELEMENTS = {
    "pending": ("DetallePendientesRespuesta", 0),
    "accepted": ("DetalleAceptadas", 1),
    "rejected": ("DetalleRechazadas", 2),
    "activation-pending": ("DetallePdteActivacion", 3),
    "activated": ("DetalleActivadas", 4),
}


def _escape(col: Column) -> Column:
    out = F.regexp_replace(col.cast("string"), "&", "&amp;")
    out = F.regexp_replace(out, "<", "&lt;")
    return F.regexp_replace(out, ">", "&gt;")


def _el(name: str, value: Column, indent: int) -> Column:
    pad = "  " * indent
    return F.concat(F.lit(f"{pad}<{name}>"), _escape(value), F.lit(f"</{name}>\n"))


def _detail_xml() -> Column:
    """XML of one detail line, in the element order of its list."""
    lst, code = F.col("list"), F.col("delay_code")
    mean = F.col("mean_days").cast("string")
    n = F.col("count").cast("string")
    issues = F.col("issues").cast("string")

    def block(tag, *inner):
        return F.concat(F.lit(f"      <{tag}>\n"), *inner, F.lit(f"      </{tag}>\n"))

    return (
        F.when(lst == "pending", block("DetallePendientesRespuesta", _el("TipoRetraso", code, 4), _el("NumSolicitudesPendientes", n, 4)))
        .when(lst == "accepted", block("DetalleAceptadas", _el("TipoRetraso", code, 4), _el("TMSolicitudesAceptadas", mean, 4), _el("NumSolicitudesAceptadas", n, 4)))
        .when(lst == "rejected", block("DetalleRechazadas", _el("TipoRetraso", code, 4), _el("TMSolicitudesRechazadas", mean, 4), _el("MotivoRechazo", F.col("reason"), 4), _el("NumSolicitudesRechazadas", n, 4)))
        .when(lst == "activation-pending", block("DetallePdteActivacion", _el("TipoRetraso", code, 4), _el("NumIncidencias", issues, 4), _el("NumSolicitudesPdteActivacion", n, 4)))
        .otherwise(block("DetalleActivadas", _el("TipoRetraso", code, 4), _el("TMActivacion", mean, 4), _el("NumIncidencias", issues, 4), _el("NumSolicitudesActivadas", n, 4)))
    )


def cell_fragments(rows: DataFrame, agent: str) -> DataFrame:
    """One ``DatosSolicitudes`` XML fragment per cell (month, key, xml), with its counts and detail lines."""
    order = F.create_map(*[F.lit(x) for k, (_, i) in _LIST_ELEMENTS.items() for x in (k, i)])
    line = F.struct(F.element_at(order, F.col("list")).alias("order"), F.coalesce("reason", F.lit("")).alias("reason"), "delay_code", _detail_xml().alias("xml"))
    counts = [F.sum(F.when(F.col("summary") == kind, F.col("count")).otherwise(0)).alias(name) for kind, name in COUNT_COLUMNS.items()]
    cells = (
        _described_lines(rows)
        .groupBy("month", *REPORT_KEY)
        .agg(*counts, F.sort_array(F.collect_list(F.when(F.col("list").isNotNull(), line))).alias("lines"))
        .withColumns({"repositions": F.lit(0), "unpaid": F.lit(0)})
    )
    details = F.array_join(F.transform("lines", lambda x: x["xml"]), "")
    head = F.concat(
        F.lit("    <DatosSolicitudes>\n"),
        _el("Provincia", F.col("province"), 3),
        _el("Distribuidor", F.col("distributor_ref"), 3),
        _el("Comer_entrante", F.lit(agent), 3),
        _el("Comer_saliente", F.lit("0"), 3),
        _el("TipoCambio", F.col("change_type"), 3),
        _el("TipoPunto", F.col("point_type"), 3),
        _el("TarifaATR", F.col("tariff_code"), 3),
        _el("TotalSolicitudesEnviadas", F.col("sent"), 3),
        _el("SolicitudesAnuladas", F.col("cancelled"), 3),
        _el("Reposiciones", F.col("repositions"), 3),
        _el("ClientesSalientes", F.col("dropouts"), 3),
        _el("NumImpagados", F.col("unpaid"), 3),
    )
    return cells.select("month", *REPORT_KEY, F.concat(head, details, F.lit("    </DatosSolicitudes>")).alias("xml"))


def report_name(agent: str, month: str, sequence: int) -> str:
    year, mon = P.parse_month(month)
    return f"SI_{agent}_E_{year:04d}{mon:02d}_{sequence:02d}.xml"


def _document_lines(spark, fragments: DataFrame, months: list[str], agent: str) -> DataFrame:
    """All lines of the documents of ``months``: header, sorted cells, footer."""
    head_rows = []
    for m in months:
        year, mon = P.parse_month(m)
        head_rows.append((m, f"{year:04d}{mon:02d}"))
    heads = spark.createDataFrame(head_rows, "month string, period string")
    has_cells = fragments.groupBy("month").count()
    heads = heads.join(has_cells, "month", "left")
    header = F.concat(
        F.lit('<?xml version=\'1.0\' encoding=\'utf-8\'?>\n'),
        F.lit('<MensajeSolicitudesRealizadas xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" '
              'xsi:noNamespaceSchemaLocation="SolicitudesRealizadas_v1.0.xsd">\n'),
        F.lit("  <Cabecera>\n"),
        _el("CodigoAgente", F.lit(agent), 2),
        _el("TipoMercado", F.lit("E"), 2),
        _el("TipoAgente", F.lit("C"), 2),
        _el("Periodo", F.col("period"), 2),
        F.lit("  </Cabecera>"),
        F.when(F.col("count") > 0, F.lit("\n  <SolicitudesRealizadas>")).otherwise(F.lit("")),
    )
    footer = F.concat(
        F.when(F.col("count") > 0, F.lit("  </SolicitudesRealizadas>\n")).otherwise(F.lit("")),
        F.lit("</MensajeSolicitudesRealizadas>"),
    )
    empty_key = [F.lit(None).cast("string").alias(c) for c in REPORT_KEY]
    return (
        heads.select("month", F.lit(0).alias("part"), *empty_key, header.alias("value"))
        .unionByName(fragments.select("month", F.lit(1).alias("part"), *REPORT_KEY, F.col("xml").alias("value")))
        .unionByName(heads.select("month", F.lit(2).alias("part"), *empty_key, footer.alias("value")))
    )


def write_reports(
    tables: SwitchingTables, months: list[str], agent: str, sequence: int, out_dir: str
) -> dict[str, str]:
    """Write the report file of each month in one job; returns month -> file path."""
    rows = report_rows(tables, months[0], months[-1]).filter(
        F.col("month").isin(*[P.month_number(m) for m in months])
    )
    return write_reports_from_rows(tables.spark, rows, months, agent, sequence, out_dir)


def write_reports_from_rows(spark, rows: DataFrame, months: list[str], agent: str, sequence: int, out_dir: str):
    fragments = cell_fragments(rows, agent)
    lines = _document_lines(spark, fragments, months, agent)
    scratch = files.scratch_beside(out_dir)
    (
        lines.repartition("month")
        .sortWithinPartitions("month", "part", *REPORT_KEY)
        .select("month", "value")
        .write.mode("overwrite")
        .partitionBy("month")
        .text(scratch)
    )
    targets = {f"month={m}": f"{out_dir.rstrip('/')}/{report_name(agent, m, sequence)}" for m in months}
    files.promote_part_files(spark, scratch, targets)
    files.remove_own_scratch(spark, scratch)
    return {m: targets[f"month={m}"] for m in months}


def write_report_xml(tables: SwitchingTables, month: str, agent: str, sequence: int, out_dir: str) -> str:
    """Write the XML report of ``month``; returns its path."""
    return write_reports(tables, [month], agent, sequence, out_dir)[month]


def report_document(tables: SwitchingTables, month: str, agent: str) -> DataFrame:
    """The report document of ``month`` as rows: its header at position 0, then one element per cell."""
    fragments = cell_fragments(report_rows(tables, month), agent)
    # Cells are combinations of the fixed reference tables, so their number has a fixed bound.
    position = F.row_number().over(Window.orderBy(*REPORT_KEY)).cast("bigint")
    year, mon = P.parse_month(month)
    fields = {"CodigoAgente": agent, "TipoMercado": "E", "TipoAgente": "C", "Periodo": f"{year:04d}{mon:02d}"}
    header = F.concat(F.lit("<Cabecera>"), *[_el(name, F.lit(value), 0) for name, value in fields.items()], F.lit("</Cabecera>"))
    head = tables.spark.range(1).select(F.lit(0).cast("bigint").alias("position"), header.alias("fragment"))
    document = head.unionByName(fragments.select(position.alias("position"), F.col("xml").alias("fragment")))
    return document.select("position", F.trim(F.regexp_replace("fragment", r">\n\s*<", "><")).alias("fragment"))
