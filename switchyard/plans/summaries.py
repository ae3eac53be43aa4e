"""The eight monthly request summaries of the switching report.

Each summary counts step rows per report cell (distributor, province,
tariff, change type, point type) with the sorted list of their case ids:

* sent        -- requests (step 01) created in the month;
* unanswered  -- requests still without answer at the month end ``E``;
* accepted    -- answers (02) accepted in the closed window ``[S, E]``, plus
                 requests accepted by hand (CRM priority '5');
* rejected    -- answers rejected in ``[S, E]`` (by message time), plus
                 requests rejected by hand (priority '4');
* activated   -- activations dated in the month, against 66/81 day limits;
* unactivated -- accepted requests not activated or cancelled at ``E``;
* cancelled   -- cancellations accepted in the month;
* dropout     -- customers leaving in the month, placed by the contract's
                 current (last) terms.

Two more counts use the same cells but are no part of the report's eight:

* unpaid         -- dropouts of the month for unpaid bills;
* visit_rejected -- requests rejected in ``[S, E]`` after a field visit.

All summaries work on a range of months in one pass.  A dated event is
mapped to the month index (or, for closed windows, the two indices) it
counts in; a month-end state is expanded over the month indices where it
holds.  One month is simply a range of length one, so a range gives, month
by month, exactly what single-month runs give.

However many summaries are asked for, the work is one filtered scan of step details
joined to their header (by ``header_id``) and to the enriched case (by ``case_id``), then one
aggregation per month and cell with map-side partial aggregation, which
keeps heavily loaded cells cheap until the final merge.  Only requests waiting for
activation need a second scan, of the steps that end the wait.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions import periods as P
from switchyard.functions.scalars import (
    REQUEST_PROCESSES,
    activation_bucket,
    answer_bucket,
    case_list,
    change_type,
    clamped_days,
    elapsed_days,
)
from switchyard.operators.cases import CASE_FIELDS, with_case_fields
from switchyard.operators.reasons import NO_REASON, listed_codes
from switchyard.operators.steps import (
    activation_step,
    cancellation_step,
    closing_events,
    dropout_step,
    is_step,
    step_rows,
)
from switchyard.sources.tables import SwitchingTables

SUMMARIES = (
    "sent",
    "unanswered",
    "accepted",
    "rejected",
    "activated",
    "unactivated",
    "cancelled",
    "dropout",
)
CELL = [
    "distributor_id",
    "distributor_ref",
    "distributor_name",
    "province_code",
    "province_name",
    "tariff_name",
    "change_type",
    "point_type",
]
# Counts placed by the contract's current terms instead of its first.
BY_LAST_TERMS = ("dropout", "unpaid")
UNPAID_MOTIVE = "04"
CELL_KEY = ["distributor_id", "province_code", "tariff_name", "change_type", "point_type"]
BUCKETS = ("ontime", "late", "verylate")
EVENT_KINDS = (*SUMMARIES, "unpaid", "visit_rejected")


class Span:
    """A range of report months as indices and as scan bounds."""

    def __init__(self, first: str, last: str | None = None):
        last = last or first
        self.first, self.last = first, last
        self.lo, self.hi = P.month_number(first), P.month_number(last)
        if self.hi < self.lo:
            raise ValueError(f"empty month range {first}..{last}")
        self.start = P.month_bounds(first)[0]
        self.end = P.month_bounds(last)[1]

    def start_ts(self) -> Column:
        return ts_lit(self.start)

    def end_ts(self) -> Column:
        return ts_lit(self.end)

    def in_range(self, month: Column) -> Column:
        return month.between(self.lo, self.hi)


def ts_lit(value) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


# -- step rows and what they count in ----------------------------------------

_FIELDS = ("header_id", "process", "step", "created_at", "accepted_on", "activated_on", "rejected")
_EVENT = "struct<summary: string, month: int, t: timestamp_ntz, reason: string, manual: boolean, low: int, high: int>"


def _event(summary: str, month=None, t=None, reason=None, manual=False, low=None, high=None) -> Column:
    values = (F.lit(summary), month, t, reason, F.lit(manual), low, high)
    return F.struct(*[F.lit(None) if v is None else v for v in values]).cast(_EVENT)


def _dated(span: Span) -> dict[str, tuple]:
    """For each summary of dated steps: its steps, the months that one counts in, and its time."""
    first, last = F.lit(span.start.date()), F.lit(span.end.date())
    answer, is_rejected = is_step(REQUEST_PROCESSES, "02"), F.col("rejected").eqNullSafe
    within = lambda day: (F.col(day) >= first) & (F.col(day) < last)
    on = lambda day: (F.array(P.month_index(day)), P.as_ts(day))
    sent = (F.col("created_at") >= span.start_ts()) & (F.col("created_at") < span.end_ts())
    window = F.col("accepted_on").between(first, last)
    return {
        "sent": (is_step(REQUEST_PROCESSES, "01") & sent, *on("created_at")),
        "accepted": (answer & is_rejected(False) & window, P.closed_window_months("accepted_on"), P.as_ts("accepted_on")),
        "rejected": (answer & is_rejected(True), P.closed_window_months("message_at"), F.col("message_at")),
        "activated": (activation_step() & within("activated_on"), *on("activated_on")),
        "cancelled": (cancellation_step() & is_rejected(False) & within("accepted_on"), *on("accepted_on")),
        "dropout": (dropout_step() & within("activated_on"), *on("activated_on")),
        "unpaid": (is_step(["B1"], "05") & (F.col("motive") == UNPAID_MOTIVE) & within("activated_on"), *on("activated_on")),
    }


def lone_headers(tables: SwitchingTables) -> DataFrame:
    """The first header of each case that has it alone at some month end, or has no other.

    ``lo`` and ``hi`` are the first and last month at whose end the case has exactly this header
    (``hi`` is null if no other follows), and ``only`` says that it never gets another.

    Headers are counted per case and first month end at or after their message time (a
    partial aggregate, so a case with a message loop stays cheap); the windows then sort
    at most one row per month and case.
    """
    buckets = (
        tables.headers("case_id", "message_at")
        .groupBy("case_id", P.first_end_at_or_after("message_at").alias("lo"))
        .agg(F.count("*").alias("n"), F.min("header_id").alias("header_id"))
    )
    case = Window.partitionBy("case_id")
    by_time = case.orderBy(F.col("lo").asc_nulls_last())
    return (
        buckets.withColumns(
            {"rank": F.row_number().over(by_time), "hi": F.lead("lo").over(by_time) - 1, "buckets": F.count("*").over(case)}
        )
        .filter("case_id IS NOT NULL AND rank = 1 AND n = 1")
        .select("header_id", "lo", "hi", (F.col("buckets") == 1).alias("only"))
    )


def _with_reason(tables: SwitchingTables, rows: DataFrame) -> DataFrame:
    """Rejected rows with the smallest code, as text, of the known reasons that their step lists."""
    codes = tables.reject_reasons.agg(F.collect_list(F.struct("reason_id", "code"))).scalar()
    listed = F.filter("codes", lambda c: F.array_contains("reject_reason_ids", c["reason_id"]))
    code = F.coalesce(F.array_min(F.transform(listed, lambda c: c["code"])), F.lit(NO_REASON))
    answered = (F.col("summary") == "rejected") & F.col("reason").isNull()
    return rows.withColumn("codes", codes).withColumn("reason", F.when(answered, code).otherwise(F.col("reason"))).drop("codes", "reject_reason_ids")


def step_events(tables: SwitchingTables, span: Span, kinds) -> DataFrame:
    """What the step rows count in, from one scan of the details joined to their headers once.

    Rows without a month are requests that may be waiting for an answer, or resolved by hand;
    their case tells in which months.
    """
    dated = {kind: of for kind, of in _dated(span).items() if kind in kinds}
    steps = [condition for condition, *_ in dated.values()]
    accepted = is_step(REQUEST_PROCESSES, "02") & F.col("rejected").eqNullSafe(False) & (F.col("accepted_on") <= F.lit(span.end.date()))
    by_hand = [kind for kind in ("accepted", "rejected") if kind in kinds]
    request = F.col("step") == "01"
    if "unactivated" in kinds:
        steps.append(accepted)
    if "unanswered" in kinds or by_hand:
        steps.append(request if by_hand else request & (F.col("created_at") < span.end_ts()))
    fields = _FIELDS + ("reject_reason_ids",) * ("rejected" in kinds) + ("motive",) * ("unpaid" in kinds)
    rows = step_rows(tables, reduce(Column.__or__, steps), fields)
    found = []
    for kind, (condition, months, t) in dated.items():
        own = F.filter(F.when(condition, months).otherwise(F.array().cast("array<int>")), span.in_range)
        found.append(F.transform(own, lambda m: _event(kind, m, t)))
    if "unactivated" in kinds:
        ends = P.expand_months(P.first_end_at_or_after("accepted_on"), None, span.lo, span.hi)
        own = F.when(accepted, ends).otherwise(F.array().cast("array<int>"))
        found.append(F.transform(own, lambda m: _event("unactivated", m, P.month_end_of(m))))
    if "unanswered" in kinds or by_hand:
        rows = rows.join(lone_headers(tables), "header_id", "left")
        maybe = lambda condition, event: F.when(request & condition, F.array(event)).otherwise(F.array().cast(f"array<{_EVENT}>"))
        found += [maybe(F.col("only"), _event(kind, reason=F.lit(NO_REASON) if kind == "rejected" else None, manual=True)) for kind in by_hand]
    if "unanswered" in kinds:
        low = F.greatest(F.col("lo"), P.first_end_after("created_at"), F.lit(span.lo))
        high = F.least(F.col("hi"), F.lit(span.hi))
        found.append(maybe(F.col("lo").isNotNull() & (low <= high), _event("unanswered", low=low, high=high)))
    if "rejected" not in kinds:
        return rows.select("case_id", "detail_id", "process", F.inline(F.concat(*found)))
    return _with_reason(tables, rows.select("case_id", "detail_id", "process", "reject_reason_ids", F.inline(F.concat(*found))))


def with_case_months(rows: DataFrame, span: Span) -> DataFrame:
    """Requests that wait for an answer or were resolved by hand, in the months that their case tells."""
    request = F.col("case_process").isin(*REQUEST_PROCESSES)
    priority = F.when(F.col("summary") == "accepted", "5").otherwise("4")
    resolved = F.when(request & (F.col("priority") == priority), P.closed_window_months("contract_start"))
    high = F.least("high", P.last_end_before("closed_at"), P.last_end_before("contract_start"))
    waiting = F.when(request & (F.col("low") <= high), F.sequence("low", high))
    months = F.when(F.col("manual"), resolved).when(F.col("summary") == "unanswered", waiting).otherwise(F.array("month"))
    rows = rows.withColumn("months", F.filter(months, span.in_range)).withColumn("month", F.explode("months"))
    t = F.when(F.col("manual"), P.as_ts("contract_start")).otherwise(P.month_end_of("month"))
    return rows.withColumn("t", F.coalesce("t", t)).drop("months", "low", "high")


def open_closing_events(tables: SwitchingTables, span: Span) -> DataFrame:
    """Per case with activations or cancellations: how many of them are still to come at each month end."""
    end = P.last_end_before("event_on")
    still = [F.count_if(F.col("event_on").isNull() | (end >= month)) for month in range(span.lo, span.hi + 1)]
    return closing_events(tables).groupBy("case_id").agg(F.array(*still).alias("still_open"))


def visit_rejected_events(tables: SwitchingTables, span: Span) -> DataFrame:
    """Requests that a field visit found impossible to carry out."""
    visits = tables.visits(
        "case_id",
        "process",
        "step",
        "message_at",
        "reject_reason_ids",
        where=is_step(REQUEST_PROCESSES, "04")
        & (F.col("message_at") >= span.start_ts())
        & (F.col("message_at") <= span.end_ts()),
    ).withColumnRenamed("intervention_id", "detail_id")
    reasons = listed_codes(tables, visits, "detail_id").groupBy("detail_id").agg(F.min("code").alias("reason"))
    months = F.filter(P.closed_window_months("message_at"), span.in_range)
    event = F.transform(months, lambda m: _event("visit_rejected", m, F.col("message_at"), F.coalesce("reason", F.lit(NO_REASON))))
    return visits.join(reasons, "detail_id", "left").select("case_id", "detail_id", "process", F.inline(event))


# -- rows and cells ---------------------------------------------------------


def weighted_rows(tables: SwitchingTables, kinds, first: str, last: str | None = None) -> DataFrame:
    """Counted rows of several summaries over a month range, tagged by ``summary``, each counting ``weight`` times.

    All summaries come from one scan of the step details.  Their events are joined to their
    cases, contracts and supply points once.  Each row gets its report cell, its delay bucket and its elapsed days.

    An accepted request without activation or cancellation waits once; otherwise it
    counts once for each such event of its case that is dated after the month end or undated.
    """
    span = Span(first, last)
    kinds = list(kinds)
    unknown = [k for k in kinds if k not in EVENT_KINDS]
    if unknown:
        raise ValueError(f"unknown summaries {unknown}")
    parts = []
    if set(kinds) - {"visit_rejected"}:
        parts.append(step_events(tables, span, kinds))
    if "visit_rejected" in kinds:
        parts.append(visit_rejected_events(tables, span))
    rows = reduce(DataFrame.unionByName, parts).withColumn("terms", F.when(F.col("summary").isin(*BY_LAST_TERMS), "last").otherwise("first"))
    # Events first: only the cases they touch are joined to contracts and supply points.
    rows = rows.join(tables.cases(*CASE_FIELDS), "case_id", "left").withColumn("weight", F.lit(1).cast("bigint"))
    if "unactivated" in kinds:
        still = F.element_at("still_open", F.col("month") - span.lo + 1)
        weight = F.when((F.col("summary") == "unactivated") & F.col("still_open").isNotNull(), still).otherwise(1)
        rows = rows.join(open_closing_events(tables, span), "case_id", "left").withColumn("weight", weight).filter("weight > 0").drop("still_open")
    terms = sorted({"last" if k in BY_LAST_TERMS else "first" for k in kinds})
    rows = with_case_months(with_case_fields(rows, tables, *terms), span)
    rows = rows.withColumn("change_type", change_type("process"))
    kind = F.col("summary")
    answered = kind.isin("accepted", "rejected", "visit_rejected", "unanswered", "unactivated")
    rows = rows.withColumn(
        "bucket",
        F.when(answered, answer_bucket("t", "deadline")).when(kind == "activated", activation_bucket("t", "created_at")),
    )
    return rows.withColumn(
        "days",
        F.when(kind == "unactivated", F.coalesce(elapsed_days("created_at", "t"), F.lit(0)).cast("bigint"))
        .when(kind.isin("accepted", "rejected", "visit_rejected", "activated"), clamped_days("created_at", "t")),
    )


def placed_rows(tables: SwitchingTables, kinds, first: str, last: str | None = None) -> DataFrame:
    """The rows of ``weighted_rows``, repeated as often as they count."""
    rows = weighted_rows(tables, kinds, first, last)
    if "unactivated" in kinds:
        rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int")))).drop("copy")
    return rows.drop("weight")


def summary_rows(tables: SwitchingTables, kind: str, first: str, last: str | None = None) -> DataFrame:
    """Counted rows of one summary: one per event and enriched case row, with its bucket."""
    return placed_rows(tables, [kind], first, last)


def _bucket_counts(with_days: bool):
    out = [
        F.sum(F.when(F.col("bucket") == b, F.col("weight")).otherwise(0)).cast("bigint").alias(b) for b in BUCKETS
    ]
    if with_days:
        out += [
            F.sum(F.when(F.col("bucket") == b, F.col("days") * F.col("weight")).otherwise(0)).cast("bigint").alias(f"{b}_days")
            for b in BUCKETS
        ]
    return out


def output_columns(kind: str, by_reason: bool = False) -> list[str]:
    cell = CELL + (["reason"] if by_reason else [])
    if kind in ("sent", "cancelled", *BY_LAST_TERMS):
        return cell + ["n", "case_list"]
    if kind == "unanswered":
        return cell + ["n", "ontime", "late", "verylate", "case_list"]
    if kind in ("accepted", "rejected", "visit_rejected"):
        return cell + ["n", "case_list", *BUCKETS, *[f"{b}_days" for b in BUCKETS]]
    return cell + [
        "n",
        "case_list",
        *[f"{b}_issues" for b in BUCKETS],
        *BUCKETS,
        *[f"{b}_days" for b in BUCKETS],
    ]


def summarize(rows: DataFrame, kind: str, by_reason: bool = False) -> DataFrame:
    """Aggregate weighted rows per month and cell (and reason)."""
    group = ["month", *CELL] + (["reason"] if by_reason else [])
    aggs = [F.sum("weight").alias("n"), case_list("case_id", "weight").alias("case_list")]
    if kind in ("unanswered", "accepted", "rejected", "visit_rejected", "activated", "unactivated"):
        aggs += _bucket_counts(kind != "unanswered")
    out = rows.groupBy(*group).agg(*aggs)
    if kind in ("activated", "unactivated"):
        for b in BUCKETS:
            out = out.withColumn(f"{b}_issues", F.lit(0).cast("bigint"))
    return out.select(P.label_of("month").alias("month"), *output_columns(kind, by_reason))


def monthly_summary(
    tables: SwitchingTables, kind: str, first: str, last: str | None = None, by_reason: bool = False
) -> DataFrame:
    """One summary for every month of ``first..last`` (a ``month`` column leads)."""
    if kind not in EVENT_KINDS:
        raise ValueError(f"unknown summary {kind!r}")
    return summarize(weighted_rows(tables, [kind], first, last), kind, by_reason)


def summary(tables: SwitchingTables, kind: str, month: str, by_reason: bool = False) -> DataFrame:
    """One summary for one month, one row per cell."""
    return monthly_summary(tables, kind, month, month, by_reason).drop("month")


def sent_requests(tables, month):
    return summary(tables, "sent", month)


def unanswered_requests(tables, month):
    return summary(tables, "unanswered", month)


def accepted_requests(tables, month):
    return summary(tables, "accepted", month)


def rejected_requests(tables, month):
    return summary(tables, "rejected", month)


def rejected_by_reason(tables, month):
    return summary(tables, "rejected", month, by_reason=True)


def activated_requests(tables, month):
    return summary(tables, "activated", month)


def unactivated_requests(tables, month):
    return summary(tables, "unactivated", month)


def cancelled_requests(tables, month):
    return summary(tables, "cancelled", month)


def dropout_requests(tables, month):
    return summary(tables, "dropout", month)


def unpaid_dropouts(tables, month):
    """Customers dropped for unpaid bills, a part of ``dropout_requests``."""
    return summary(tables, "unpaid", month)


def step_reject_lines(tables, month):
    """Requests rejected after a field visit, per cell and reason.

    A visit whose case is not in the exports counts in the cell without
    place or terms, and no id is listed for it.
    """
    rows = weighted_rows(tables, ["visit_rejected"], month)
    known = F.when(F.col("created_at").isNotNull(), F.col("case_id"))
    return summarize(rows.withColumn("case_id", known), "visit_rejected", by_reason=True).drop("month")


def activation_issue_counts(tables, month):
    """Field incidents of the requests activated in, or still waiting at the end of, ``month``."""
    incidents = (
        tables.visits("case_id", "process", "step", where=is_step(["C2", "A3"], "03") & F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.count("*").alias("issues"))
    )
    rows = weighted_rows(tables, ("activated", "unactivated"), month).join(incidents, "case_id")
    sums = [F.sum(F.when(F.col("bucket") == b, F.col("issues") * F.col("weight")).otherwise(0)).cast("bigint").alias(f"{b}_issues") for b in BUCKETS]
    return rows.groupBy(F.col("summary").alias("list"), *CELL).agg(*sums)


def switching_fact_table(tables, first, last):
    """Every row that one of the eight summaries counts in a month of the range.

    Counting its rows per month, summary and cell gives the summaries back.
    """
    return placed_rows(tables, SUMMARIES, first, last).select(
        P.label_of("month").alias("month"),
        F.concat("summary", F.lit("_requests")).alias("summary"),
        *CELL,
        "case_id",
        F.col("t").alias("event_at"),
        "bucket",
        "days",
    )


def write_fact_table(facts: DataFrame, out_dir: str) -> None:
    """Write the facts split by month; months not among them stay as they are."""
    facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out_dir)
