"""Report periods: shift, calendar month and date range.

Each period is a half-open or closed interval of zone-less timestamps, so the
filter is a plain comparison that Spark can push into a Parquet scan of a
stored orders table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """``lo <= t <= hi`` when ``closed_right`` else ``lo <= t < hi``."""
    lo: dt.datetime
    hi: dt.datetime
    closed_right: bool

    def contains(self, ts) -> Column:
        c = F.col(ts) if isinstance(ts, str) else ts
        lo = F.lit(self.lo).cast("timestamp_ntz")
        hi = F.lit(self.hi).cast("timestamp_ntz")
        upper = (c <= hi) if self.closed_right else (c < hi)
        return (c >= lo) & upper

    def months(self) -> tuple[str, str]:
        """First and last month (``yyyy-MM``) that the period touches."""
        last = self.hi if self.closed_right else self.hi - dt.timedelta(microseconds=1)
        return f"{self.lo:%Y-%m}", f"{last:%Y-%m}"


def _hhmm(text: str) -> dt.time:
    h, m = text.split(":")
    return dt.time(int(h), int(m))


def shift(day: str | dt.date, start: str = "06:00", end: str = "14:00") -> Period:
    """A shift on ``day``; both edges inclusive. An end not after the start is on the next day."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    lo = dt.datetime.combine(d, _hhmm(start))
    hi = dt.datetime.combine(d, _hhmm(end))
    if hi <= lo:
        hi += dt.timedelta(days=1)
    return Period(lo, hi, closed_right=True)


def month(month_text: str) -> Period:
    """Calendar month ``yyyy-MM`` as ``[first day 00:00, next first day 00:00)``."""
    y, m = (int(x) for x in month_text.split("-"))
    lo = dt.datetime(y, m, 1)
    hi = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return Period(lo, hi, closed_right=False)


def date_range(first: str | dt.date, last: str | dt.date) -> Period:
    """Days ``first`` to ``last`` inclusive: ``[first 00:00, last + 1 day 00:00)``."""
    f = dt.date.fromisoformat(first) if isinstance(first, str) else first
    la = dt.date.fromisoformat(last) if isinstance(last, str) else last
    return Period(dt.datetime.combine(f, dt.time()),
                  dt.datetime.combine(la + dt.timedelta(days=1), dt.time()), closed_right=False)


def in_period(df: DataFrame, period: Period, ts: str = "started_at") -> DataFrame:
    """Rows of a period. Of a table stored by month, only the files of its months are read."""
    inside = df.filter(period.contains(ts))
    return inside.filter(F.col("month").between(*period.months())) if "month" in df.columns else inside


def in_lines(df: DataFrame, lines=None) -> DataFrame:
    """Optional line subset; ``None`` or empty means all lines."""
    return df.filter(F.col("line").isin(*lines)) if lines else df
