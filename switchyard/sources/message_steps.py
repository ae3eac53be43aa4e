"""Turning archived switching messages into step rows.

``message_steps`` reads each message text with Spark's XML reader and finds the
case it belongs to by request code and supply point.  ``import_messages`` keeps two
tables up to date with the archive: the steps, and a quarantine of messages that
cannot be used, with their texts and what is wrong with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.sources import files
from switchyard.sources.messages import CORRUPT, HEADER_FIELDS, ROOT
from switchyard.sources.tables import SwitchingTables

COLUMNS = ["message_id", "process", "step", "request_code", "cups", "message_at", "event_on", "rejected", "reasons", "case_id", "repeat_of", "problem"]

_SCHEMA = (
    f"Cabecera struct<{', '.join(f'{name}: string' for name in HEADER_FIELDS)}>, Aceptacion struct<Fecha: string>, "
    f"DatosActivacion struct<Fecha: string>, Rechazo struct<Motivo: array<string>>, {CORRUPT} string"
)
# What may hold a closing tag that closes nothing.
_ASIDE = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
_DATE, _TIME = r"^\d{4}-\d\d-\d\d$", r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"


def _filled(value: Column) -> Column:
    value = F.trim(value)
    return F.when(value != "", value)


def _read(messages: DataFrame) -> DataFrame:
    """Fields of each message, and whether it is ``malformed``, ``incomplete`` or has a ``bad_date``."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "rowTag": ROOT}
    parsed = messages.select("message_id", "body", F.from_xml("body", _SCHEMA, options).alias("m"))
    # The reader stops at the end of the root element, whatever follows.
    goes_on = F.regexp_replace("body", _ASIDE, "").rlike(rf"</{ROOT}\s*>\s*\S")
    fields = {
        "process": "CodigoDelProceso",
        "step": "CodigoDePaso",
        "request_code": "CodigoDeSolicitud",
        "cups": "Codigo",
        "sent": "FechaSolicitud",
    }
    day = _filled(F.coalesce("m.Aceptacion.Fecha", "m.DatosActivacion.Fecha"))
    rows = parsed.select(
        "message_id",
        "body",
        *[_filled(F.col(f"m.Cabecera.{element}")).alias(name) for name, element in fields.items()],
        day.alias("day"),
        F.when(F.col("m.Rechazo").isNotNull(), True).when(F.col("m.Aceptacion").isNotNull(), False).alias("rejected"),
        F.transform(F.coalesce("m.Rechazo.Motivo", F.array().cast("array<string>")), lambda x: F.trim(F.coalesce(x, F.lit("")))).alias("reasons"),
        (F.col("body").isNull() | F.col("m").isNull() | F.col(f"m.{CORRUPT}").isNotNull() | goes_on).alias("malformed"),
    )
    rows = rows.withColumn("message_at", F.when(F.col("sent").rlike(_TIME), F.col("sent").try_cast("timestamp_ntz")))
    rows = rows.withColumn("event_on", F.when(F.col("day").rlike(_DATE), F.col("day").try_cast("date")))
    missing = F.greatest(*[F.col(name).isNull() for name in fields])
    bad_date = F.col("message_at").isNull() | (F.col("day").isNotNull() & F.col("event_on").isNull())
    problem = F.when(F.col("malformed"), "malformed").when(missing, "incomplete").when(bad_date, "bad_date")
    return rows.withColumn("problem", problem).drop("sent", "day", "malformed")


def _cases_by_request(tables: SwitchingTables) -> DataFrame:
    """The smallest and largest case of each request code and supply point."""
    points = tables.supply_points.select("supply_point_id", "cups")
    cases = tables.raw("switch_cases").select("request_code", "supply_point_id", "case_id").join(points, "supply_point_id")
    return cases.groupBy("request_code", "cups").agg(F.min("case_id").alias("low"), F.max("case_id").alias("high"))


def message_steps(tables: SwitchingTables, messages: DataFrame) -> DataFrame:
    """One row per message (``message_id``, ``body``) with the step that it reports and its case.

    ``problem`` is ``malformed``, ``incomplete`` (a header field is missing) or ``bad_date``, and then
    nothing else is given, or ``no_case`` or ``several_cases``.  ``repeat_of`` is the first message
    with the very same text.
    """
    rows = _read(messages).withColumnRenamed("problem", "unusable").withColumn("text", F.sha2("body", 256))
    # Equal texts have equal problems, so they are counted without being read.
    first = messages.groupBy(F.sha2("body", 256).alias("text")).agg(F.min("message_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = rows.join(first, "text", "left").join(_cases_by_request(tables), ["request_code", "cups"], "left")
    usable = F.col("unusable").isNull()
    problem = F.when(~usable, F.col("unusable")).when(F.col("low").isNull(), "no_case").when(F.col("low") != F.col("high"), "several_cases")
    given = {name: F.col(name) for name in COLUMNS[1:9]} | {
        "case_id": F.when(F.col("low") == F.col("high"), F.col("low")),
        "repeat_of": F.when(F.col("first") != F.col("message_id"), F.col("first")),
    }
    return found.select("body", "message_id", *[F.when(usable, value).alias(name) for name, value in given.items()], problem.alias("problem"))


def archived_messages(tables: SwitchingTables) -> DataFrame:
    return tables.clean("message_texts", "body")


def message_import(tables: SwitchingTables) -> DataFrame:
    """The step, case and problem of every archived message."""
    return message_steps(tables, archived_messages(tables)).drop("body")


def import_messages(tables: SwitchingTables, out_dir: str) -> None:
    """Add the archive's new messages to ``<out_dir>/steps`` and ``<out_dir>/quarantine``.

    Messages that either table has are left alone, so a run can be repeated, also one that stopped half
    way.  A text that came several times makes one step, no matter in which runs.  Messages
    stay in quarantine until someone takes their rows out; the next run then reads them anew.
    """
    spark, steps, quarantine = tables.spark, f"{out_dir.rstrip('/')}/steps", f"{out_dir.rstrip('/')}/quarantine"
    known = {place: spark.read.parquet(place) for place in (steps, quarantine) if files.exists(spark, f"{place}/_SUCCESS")}
    new = archived_messages(tables)
    for table in known.values():
        new = new.join(table.select("message_id"), "message_id", "left_anti")
    rows = message_steps(tables, new)
    good = rows.where("problem IS NULL AND repeat_of IS NULL").withColumn("text_sha256", F.sha2("body", 256)).drop("body", "repeat_of", "problem")
    if steps in known:
        good = good.join(known[steps].select("text_sha256"), "text_sha256", "left_anti")
    good.select(*[c for c in COLUMNS if c not in ("repeat_of", "problem")], "text_sha256").write.mode("append").parquet(steps)
    rows.where("problem IS NOT NULL").write.mode("append").parquet(quarantine)
