"""Calendar keys of zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts_col: str = "started_at") -> dict[str, Column]:
    """day, iso_year and iso_week (ISO-8601 week numbering) of a timestamp."""
    day = F.to_date(F.col(ts_col))
    return {
        "day": day,
        "iso_year": F.extract(F.lit("YEAROFWEEK"), day).cast("int"),
        "iso_week": F.weekofyear(day).cast("int"),
    }


def month_text(ts) -> Column:
    """``yyyy-MM`` of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")
