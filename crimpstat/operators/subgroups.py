"""X-bar/R subgroups (chart points) of both logs.

Main log: every order side pools the readings of its rows per type, machine
and cross-section; n can exceed 3 and a lone reading gives n = 1, R = 0.
Pre-assembly: each row with all three readings and a time is one point.

Means are taken over the readings as exact decimals and converted once, so a
point's X-bar does not depend on the order in which Spark adds readings.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimpstat.functions.calendar import calendar_columns
from crimpstat.functions.text import READING_COLUMNS
from crimpstat.profile import MISSING_TYPE_LABEL, PREASSEMBLY_LINE

SUBGROUP_KEY = ("source_id", "order_id", "line", "block", "wire_type", "machine", "cross_section")
SERIES = ("line", "block", "wire_type", "cross_section")
POINT_KEY = ("origin", "source_id", "first_seq")
SUBGROUP_COLUMNS = (
    "origin", "source_id", "first_seq", "order_id", "line", "block", "wire_type", "machine",
    "cross_section", "started_at", "iso_year", "iso_week", "n", "xbar", "r", "lsl", "usl",
)
MAIN_SUBGROUP_COLUMNS = (
    "origin", "source_id", "order_id", "line", "block", "wire_type", "machine", "cross_section",
    "first_seq", "started_at", "iso_year", "iso_week", "n", "xbar", "r", "lsl", "usl",
)
READING_DECIMAL = "decimal(20,9)"
# Readings are added up as whole numbers of their last decimal place.
UNITS = 10 ** 9
# Below this size a double tells all numbers of nine places apart.
PLAIN_LIMIT = 1e6
# Scale of the division that forms a mean: 24 places, so converting the quotient
# to a double gives the double nearest the exact mean (ties at 4 places stay ties).
MEAN_DECIMAL = "decimal(38,24)"


def _sums(cols) -> tuple[F.Column, F.Column]:
    """Exact sum of the readings in units of their ninth place, null if one does not fit, and their sum as a double."""
    values = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]

    def units(v):
        near = F.rint(v * float(UNITS))
        return F.when((F.abs(v) < PLAIN_LIMIT) & (near / float(UNITS) == v), near.cast("long"))

    def large_units(v):
        kept = v.try_cast(READING_DECIMAL)
        return F.when(kept.cast("double") == v, kept)

    exact = F.coalesce(reduce(add, map(units, values)).cast("decimal(22,0)"),
                       (reduce(add, map(large_units, values)) * F.lit(UNITS)).cast("decimal(22,0)"))
    return exact, reduce(add, values)


def _mean(exact, plain, n) -> F.Column:
    """The exact mean; readings beyond the decimal's range or places are averaged as doubles."""
    total = exact.try_cast("decimal(28,0)") * F.lit(Decimal(1).scaleb(-9))
    return F.coalesce((total.try_cast(MEAN_DECIMAL) / n).cast("double"), plain / n)


def main_subgroups(blocked: DataFrame) -> DataFrame:
    """Pool measured, blocked rows into points; points without a time are dropped."""
    rows = blocked.filter(F.col("block").isNotNull() & (F.col("n_readings") > 0))
    exact, plain = _sums(READING_COLUMNS)
    per_row = rows.select(
        *SUBGROUP_KEY, "row_seq", "started_at", "lsl", "usl",
        exact.alias("row_sum"), plain.alias("row_plain"),
        F.col("n_readings").cast("long").alias("row_n"),
        F.least(*READING_COLUMNS).alias("row_min"),
        F.greatest(*READING_COLUMNS).alias("row_max"),
    )
    agg = per_row.groupBy(*SUBGROUP_KEY).agg(
        # Plain values rather than a struct: Spark adds those up in a hash table, without sorting the rows.
        F.min("row_seq").alias("first_seq"),
        F.min_by("started_at", "row_seq").alias("started_at"),
        F.sum("row_n").alias("n"),
        F.when(F.count("row_sum") == F.count("*"), F.sum("row_sum")).alias("total"),
        F.sum("row_plain").alias("plain_total"),
        F.min("row_min").alias("lo"),
        F.max("row_max").alias("hi"),
        F.min_by("lsl", F.when(F.col("lsl").isNotNull(), F.col("row_seq"))).alias("lsl"),
        F.min_by("usl", F.when(F.col("usl").isNotNull(), F.col("row_seq"))).alias("usl"),
    )
    points = agg.select(
        F.lit("main").alias("origin"), *SUBGROUP_KEY,
        "first_seq", "started_at", "n",
        _mean(F.col("total"), F.col("plain_total"), F.col("n")).alias("xbar"),
        (F.col("hi") - F.col("lo")).alias("r"),
        "lsl", "usl",
    ).filter(F.col("started_at").isNotNull())
    cal = calendar_columns("started_at")
    return points.withColumns({"iso_year": cal["iso_year"], "iso_week": cal["iso_week"]}) \
        .select(*MAIN_SUBGROUP_COLUMNS)


def preassembly_subgroups(typed: DataFrame, line: str = PREASSEMBLY_LINE,
                          missing_type: str = MISSING_TYPE_LABEL) -> DataFrame:
    """One point per complete (three readings, timed) pre-assembly row; no shuffle."""
    rows = typed.filter((F.col("n_readings") == 3) & F.col("started_at").isNotNull())
    return rows.select(
        F.lit("preassembly").alias("origin"), "source_id",
        F.col("row_seq").alias("first_seq"), "order_id",
        F.lit(line).alias("line"), F.lit(1).cast("int").alias("block"),
        F.coalesce(F.col("wire_type"), F.lit(missing_type)).alias("wire_type"),
        F.lit(line).alias("machine"), "cross_section", "started_at", "iso_year", "iso_week",
        F.lit(3).cast("long").alias("n"),
        _mean(*_sums(READING_COLUMNS), F.lit(3)).alias("xbar"),
        (F.greatest(*READING_COLUMNS) - F.least(*READING_COLUMNS)).alias("r"),
        "lsl", "usl",
    )


def all_subgroups(main: DataFrame, preassembly: DataFrame) -> DataFrame:
    return main.select(*SUBGROUP_COLUMNS).unionByName(preassembly.select(*SUBGROUP_COLUMNS))
