"""Column expressions over arrays that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where array functions refer to it."""
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def covered(spans: Column) -> Column:
    """How many places ascending (start, length) spans cover together.

    Spans that start together must be ordered by length.
    """
    first = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans, first,
        lambda seen, s: F.struct(
            (seen.n + F.greatest(F.lit(0), s.start + s.length - F.greatest(s.start, seen.end))).cast("long").alias("n"),
            F.greatest(seen.end, s.start + s.length).cast("long").alias("end")),
        lambda seen: seen.n)
