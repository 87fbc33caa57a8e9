"""Column expressions shared by all jobs (JVM-side, no Python UDFs)."""

from crimpstat.functions.text import clean, num, parse_time, reading_count, readings_array
from crimpstat.functions.lines import with_canonical_line
from crimpstat.functions.calendar import calendar_columns, month_text
from crimpstat.functions.labels import capability_class, severity, round_half_even

__all__ = [
    "clean", "num", "parse_time", "reading_count", "readings_array", "with_canonical_line",
    "calendar_columns", "month_text", "capability_class", "severity",
    "round_half_even",
]
