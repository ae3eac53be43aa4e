"""Report months and their bounds.

A report month ``'yyyy-mm'`` covers ``[S, E)`` where ``S`` is its first day
and ``E`` the first day of the next month, both at midnight.  Some counts use
the closed window ``[S, E]``, so an event at exactly ``E`` counts in two
months.  Months are also handled as integer indices (``year * 12 + month -
1``) so that a whole range of months can be computed in one pass: each event
is mapped to the month indices it counts in, and state at month ends is
expanded over the indices where it holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def _one_micro() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def parse_month(month: str) -> tuple[int, int]:
    year, mon = month.split("-")
    year, mon = int(year), int(mon)
    if not 1 <= mon <= 12:
        raise ValueError(f"bad month {month!r}")
    return year, mon


def month_number(month: str) -> int:
    year, mon = parse_month(month)
    return year * 12 + mon - 1


def month_label(number: int) -> str:
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


def month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    """``(S, E)``: midnight of the month's first day and of the next month's first day."""
    year, mon = parse_month(month)
    start = _dt.datetime(year, mon, 1)
    end = _dt.datetime(year + 1, 1, 1) if mon == 12 else _dt.datetime(year, mon + 1, 1)
    return start, end


def month_range(first: str, last: str) -> list[str]:
    lo, hi = month_number(first), month_number(last)
    if hi < lo:
        raise ValueError(f"empty month range {first}..{last}")
    return [month_label(n) for n in range(lo, hi + 1)]


def as_ts(col) -> Column:
    """A date or timestamp column as a zoneless timestamp (dates at midnight)."""
    return F.to_timestamp_ntz(F.col(col) if isinstance(col, str) else col)


def month_index(ts) -> Column:
    """Month index of a timestamp or date column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c) - 1


def label_of(index) -> Column:
    """``'yyyy-mm'`` label of a month index column."""
    c = F.col(index) if isinstance(index, str) else index
    return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"))


def month_end_of(index) -> Column:
    """``E`` of a month index: midnight on the first day of the next month."""
    c = F.col(index) if isinstance(index, str) else index
    nxt = c + 1
    return F.to_timestamp_ntz(
        F.make_date(F.floor(nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1))
    )


def first_end_at_or_after(ts) -> Column:
    """Smallest month index whose end ``E`` is ``>= ts``."""
    return month_index(as_ts(ts) - _one_micro())


def first_end_after(ts) -> Column:
    """Smallest month index whose end ``E`` is ``> ts``."""
    return month_index(as_ts(ts))


def last_end_before(ts) -> Column:
    """Largest month index whose end ``E`` is ``< ts``."""
    return month_index(as_ts(ts) - _one_micro()) - 1


def closed_window_months(ts) -> Column:
    """Month indices whose closed window ``[S, E]`` holds ``ts``.

    The month of ``ts`` and, when ``ts`` is exactly midnight on a first day,
    also the month before (whose ``E`` it is).
    """
    t = as_ts(ts)
    idx = month_index(t)
    on_bound = t == F.to_timestamp_ntz(F.trunc(t.cast("date"), "month"))
    return F.when(on_bound, F.array(idx - 1, idx)).otherwise(F.array(idx))


def expand_months(lo: Column, hi: Column, first: int, last: int) -> Column:
    """Month indices in ``[lo, hi]`` clipped to ``[first, last]``; null bounds are open."""
    low = F.lit(first) if lo is None else F.greatest(F.coalesce(lo, F.lit(first)), F.lit(first))
    high = F.lit(last) if hi is None else F.least(F.coalesce(hi, F.lit(last)), F.lit(last))
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
