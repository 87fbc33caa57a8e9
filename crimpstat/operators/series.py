"""Series-level views of the chart points: catalog, weeks, names, detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimpstat.functions.labels import line_display_name, round_half_even, side_name
from crimpstat.operators.keys import join_on
from crimpstat.operators.sequence import DEFAULT_CHUNK, lookback
from crimpstat.operators.subgroups import SERIES
from crimpstat.profile import CHARTED_LINES, SIDE_NAMES


def series_catalog(points: DataFrame, line_order=CHARTED_LINES) -> DataFrame:
    """Selectable series with their point counts and the picker's line position.

    A blank type is not selectable; a blank cross-section is offered only when
    its (line, block, type) has no other cross-section.
    """
    counts = points.filter(F.col("wire_type").isNotNull()).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("subgroups"))
    sibling = Window.partitionBy("line", "block", "wire_type")
    has_section = F.max(F.col("cross_section").isNotNull().cast("int")).over(sibling)
    listed = counts.withColumn("__has", has_section).filter(
        F.col("cross_section").isNotNull() | (F.col("__has") == 0))
    pos = F.array_position(F.array(*[F.lit(x) for x in line_order]), F.col("line")).cast("int")
    return listed.select(*SERIES, F.when(pos > 0, pos).otherwise(99).alias("line_order"),
                         "subgroups")


def week_index(points: DataFrame) -> DataFrame:
    """ISO weeks of each series, ranked by their first point."""
    weeks = points.groupBy(*SERIES, "iso_year", "iso_week").agg(
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.count(F.lit(1)).alias("subgroups"),
    )
    w = Window.partitionBy(*SERIES).orderBy("first_started_at")
    return weeks.withColumn("week_order", F.rank().over(w).cast("long"))


def week_runs(indexed: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Maximal stretches of consecutive points (by idx) in one ISO week.

    Only the first point of each run survives the look-back step, so the final
    numbering window sees one row per run, not one per point.
    """
    keys = list(SERIES)
    slim = indexed.select(*keys, "idx", "iso_year", "iso_week")
    prev = lookback(slim, keys, "idx", 1, {
        "__prev_year": lambda fr: F.first("iso_year").over(fr(2)),
        "__prev_week": lambda fr: F.first("iso_week").over(fr(2)),
    }, chunk=chunk)
    starts = prev.filter((F.col("idx") == 0)
                         | ~F.col("__prev_year").eqNullSafe(F.col("iso_year"))
                         | ~F.col("__prev_week").eqNullSafe(F.col("iso_week")))
    last_idx = indexed.groupBy(*keys).agg(F.max("idx").alias("__max_idx"))
    w = Window.partitionBy(*keys).orderBy("idx")
    runs = starts.select(
        *keys, "iso_year", "iso_week",
        F.row_number().over(w).cast("long").alias("run"),
        F.col("idx").alias("first_idx"),
        (F.lead("idx").over(w) - 1).alias("__next"),
    )
    runs = join_on(runs, last_idx, keys, "inner", null_safe=keys)
    return runs.select(*keys, "run", "iso_year", "iso_week", "first_idx",
                       F.coalesce(F.col("__next"), F.col("__max_idx")).alias("last_idx"))


def display_names(series: DataFrame) -> DataFrame:
    """Line name, side name and chart title of each series."""
    name = line_display_name("line")
    side_title = F.coalesce(
        F.element_at(F.create_map(*[F.lit(v) for kv in SIDE_NAMES.items() for v in kv]),
                     F.col("block")), F.lit(""))
    tail = F.concat(F.coalesce(F.col("wire_type"), F.lit("")), F.lit("  "),
                    F.coalesce(F.col("cross_section"), F.lit("")))
    title = F.when(F.col("line") == "GM C121", F.concat(name, F.lit(" | "), tail)) \
        .otherwise(F.concat(name, F.lit(" | "), side_title, F.lit(" | "), tail))
    return series.select(*SERIES, name.alias("line_name"), side_name("block").alias("side"),
                         title.alias("title"))


def subgroup_detail(points: DataFrame) -> DataFrame:
    """Point table under a chart: formatted time, label, rounded X-bar and R."""
    suffix = F.coalesce(F.substring(F.col("order_id"), -4, 4), F.lit(""))
    label = F.concat(F.date_format("started_at", "dd.MM"), F.lit(" #"), suffix)
    return points.select(
        "origin", "source_id", "first_seq",
        F.date_format("started_at", "dd.MM.yyyy HH:mm").alias("time_text"),
        label.alias("label"), "order_id", "iso_week",
        round_half_even("xbar", 4).alias("xbar_4"),
        round_half_even("r", 4).alias("r_4"),
        "n", "lsl", "usl",
    )


def sigma_zones(limits: DataFrame) -> DataFrame:
    """Bands center +- k (ucl_x - center) / 3 for k = 1, 2, 3."""
    k = F.explode(F.sequence(F.lit(1), F.lit(3))).alias("k")
    bands = limits.select(*SERIES, "center", "ucl_x", k)
    step = (F.col("ucl_x") - F.col("center")) / 3
    return bands.select(*SERIES, F.col("k").cast("int").alias("k"),
                        (F.col("center") - F.col("k") * step).alias("low"),
                        (F.col("center") + F.col("k") * step).alias("high"))


def week_range(points: DataFrame, first_week, last_week, pad_days: int = 7) -> DataFrame:
    """Points of one series between the first point of ``first_week`` and the last
    point of ``last_week`` plus ``pad_days``; a one-week series is kept whole and
    a series missing either week gives no points. Weeks are (iso_year, iso_week).
    """
    keys = list(SERIES)
    fy, fw = first_week
    ly, lw = last_week
    in_first = (F.col("iso_year") == fy) & (F.col("iso_week") == fw)
    in_last = (F.col("iso_year") == ly) & (F.col("iso_week") == lw)
    bounds = points.groupBy(*keys).agg(
        F.min(F.when(in_first, F.col("started_at"))).alias("__lo"),
        F.max(F.when(in_last, F.col("started_at"))).alias("__hi"),
        F.count_distinct("iso_year", "iso_week").alias("__weeks"),
    )
    joined = join_on(points, bounds, keys, "inner", null_safe=keys)
    hi = F.col("__hi") + F.make_dt_interval(F.lit(pad_days))
    keep = (F.col("__weeks") <= 1) | (
        F.col("__lo").isNotNull() & F.col("__hi").isNotNull()
        & (F.col("started_at") >= F.col("__lo")) & (F.col("started_at") <= hi))
    return joined.filter(keep).drop("__lo", "__hi", "__weeks")
