"""Bulk audit of exchanged switching messages.

Switching steps travel between retailer and distributor as XML messages.
Each message has a header naming the process, the step, the request code,
the request time and the supply point (``Codigo``, its CUPS), and an optional
free-text comment.  ``xml_audit`` parses a whole column of message texts with Spark's
XML reader and reports, per message, whether it is well formed and whether
its content is valid:

* well formed -- the text parses as XML (a parse failure fills the corrupt
  record column);
* valid -- every header field is present and typed: the process is one of
  the switching processes, the step a two-digit code, the request code
  digits only, the request time a timestamp and the CUPS 'ES', 16 digits,
  two control letters and an optional two-character border point suffix.

Parsing and checks are built-in expressions, so the audit runs inside
whole-stage code generation on every executor, one message at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Root element and header fields of a switching message.
ROOT = "Mensaje"
HEADER_FIELDS = (
    "CodigoDelProceso",
    "CodigoDePaso",
    "CodigoDeSolicitud",
    "FechaSolicitud",
    "Codigo",
)
PROCESS_CODES = ("C1", "C2", "A3", "B1", "M1", "D1", "R1", "W1", "E1")
CUPS_PATTERN = r"^ES[0-9]{16}[A-Z]{2}([0-9][A-Z])?$"
CORRUPT = "_corrupt_record"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("Cabecera", T.StructType([T.StructField(f, T.StringType()) for f in HEADER_FIELDS])),
        T.StructField("Comentarios", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
AUDIT_COLUMNS = ["message_id", "well_formed", "valid", "problems"]


def _field_checks(header: Column) -> list[tuple[str, Column]]:
    """(problem, failing condition) for each header field."""
    def field(name):
        return header[name]

    return [
        ("process", ~F.coalesce(field("CodigoDelProceso").isin(*PROCESS_CODES), F.lit(False))),
        ("step", ~F.coalesce(field("CodigoDePaso").rlike("^[0-9]{2}$"), F.lit(False))),
        ("request_code", ~F.coalesce(field("CodigoDeSolicitud").rlike("^[0-9]+$"), F.lit(False))),
        (
            "request_time",
            F.try_to_timestamp(field("FechaSolicitud"), F.lit("yyyy-MM-dd HH:mm:ss")).isNull(),
        ),
        ("cups", ~F.coalesce(field("Codigo").rlike(CUPS_PATTERN), F.lit(False))),
    ]


def xml_audit(messages: DataFrame, id_col: str = "message_id", xml_col: str = "xml") -> DataFrame:
    """One row per message: well formed, valid, and the failing checks comma-separated."""
    parsed = messages.select(
        F.col(id_col).alias("message_id"),
        F.from_xml(
            F.col(xml_col),
            MESSAGE_SCHEMA,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "rowTag": ROOT},
        ).alias("m"),
    )
    well_formed = F.col(f"m.{CORRUPT}").isNull() & F.col("m").isNotNull()
    checks = _field_checks(F.col("m.Cabecera"))
    problems = F.concat_ws(
        ",",
        F.when(~well_formed, F.lit("malformed")),
        *[F.when(well_formed & bad, F.lit(name)) for name, bad in checks],
    )
    return parsed.select(
        "message_id",
        well_formed.alias("well_formed"),
        (well_formed & (problems == "")).alias("valid"),
        problems.alias("problems"),
    )
