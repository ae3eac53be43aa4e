"""Scalar column functions shared by the report jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchyard.functions.periods import as_ts

# Processes whose requests the report counts, and the change type of each:
# C3 is a change of retailer, C4 a direct entry into the free market.
CHANGE_TYPES = {"C1": "C3", "C2": "C3", "A3": "C4", "B1": "C4"}
REQUEST_PROCESSES = ("C1", "C2", "A3")

# Supply point type by contracted power p in kW: the band (low, high] gives
# the type; anything outside every band has no type.
POWER_BANDS = (
    (Decimal(0), Decimal(15), "5"),
    (Decimal(15), Decimal(50), "4"),
    (Decimal(50), Decimal(450), "3"),
    (Decimal(450), Decimal(10000), "2"),
    (Decimal(10000), Decimal(1000000000), "1"),
)

# Days a distributor has to answer a request: 15 for high-voltage tariffs
# (kind 'AT'), 7 otherwise; answers are late up to 15 days past it.
ANSWER_DAYS_HIGH_VOLTAGE = 15
ANSWER_DAYS_OTHER = 7
LATE_GRACE_DAYS = 15
# Activation limits counted from the case creation: on time up to 66 days,
# late up to 81, very late after that.
ACTIVATION_ONTIME_DAYS = 66
ACTIVATION_LATE_DAYS = 81


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def days(n: int) -> Column:
    return F.expr(f"INTERVAL '{int(n)}' DAY")


def change_type(process) -> Column:
    """Change type of a step's process (null for processes outside the report)."""
    p = _c(process)
    expr = F.lit(None).cast("string")
    for code in sorted(set(CHANGE_TYPES.values())):
        names = [k for k, v in CHANGE_TYPES.items() if v == code]
        expr = F.when(p.isin(*names), F.lit(code)).otherwise(expr)
    return expr


def request_change_type(process) -> Column:
    """Change type for request steps: C1/C2 -> C3, A3 -> C4, others null."""
    p = _c(process)
    return F.when(p.isin("C1", "C2"), "C3").when(p == "A3", "C4")


def step_name(process, step) -> Column:
    return F.concat(_c(process), F.lit("_"), _c(step))


def point_type(power_kw) -> Column:
    p = _c(power_kw)
    expr = F.lit(None).cast("string")
    for low, high, code in reversed(POWER_BANDS):
        expr = F.when((p > F.lit(low)) & (p <= F.lit(high)), F.lit(code)).otherwise(expr)
    return expr


def answer_deadline(created_at, tariff_kind) -> Column:
    """Creation time plus 15 days for high-voltage tariffs, else plus 7."""
    c = _c(created_at)
    return F.when(_c(tariff_kind) == "AT", c + days(ANSWER_DAYS_HIGH_VOLTAGE)).otherwise(
        c + days(ANSWER_DAYS_OTHER)
    )


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", as_ts(start), as_ts(end))


def delay_bucket(t, ontime_until, late_until) -> Column:
    """'ontime' if t <= ontime_until, 'late' if t <= late_until, else 'verylate'."""
    tt = as_ts(t)
    return (
        F.when(tt <= _c(ontime_until), "ontime")
        .when(tt <= _c(late_until), "late")
        .otherwise("verylate")
    )


def answer_bucket(t, deadline) -> Column:
    d = _c(deadline)
    return delay_bucket(t, d, d + days(LATE_GRACE_DAYS))


def activation_bucket(t, created_at) -> Column:
    c = _c(created_at)
    return delay_bucket(t, c + days(ACTIVATION_ONTIME_DAYS), c + days(ACTIVATION_LATE_DAYS))


def clamped_days(start, end) -> Column:
    """Whole days from ``start`` to ``end``; 0 when ``end`` is earlier (or unknown)."""
    return F.coalesce(
        F.when(as_ts(end) >= as_ts(start), elapsed_days(start, end)), F.lit(0)
    ).cast("bigint")


def case_list(case_id, weight=None) -> Column:
    """Aggregate: case ids ascending, comma-joined, repeats kept (``weight`` times each), nulls skipped."""
    ids = F.collect_list(_c(case_id))
    if weight is not None:
        # Rows that count once, nearly all, are kept as plain ids.
        more = F.when((_c(weight) > 1) & _c(case_id).isNotNull(), F.array_repeat(_c(case_id), (_c(weight) - 1).cast("int")))
        ids = F.concat(ids, F.flatten(F.collect_list(more)))
    ids = F.sort_array(ids)
    return F.when(F.size(ids) > 0, F.array_join(ids, ","))
