"""Control-chart jobs: blocks, subgroups, limits, signals and the chart views.

All series are evaluated in one plan. A series is (line, block, wire_type,
cross_section) with nulls as values of their own; the machine splits
subgroups but not series. Main-log points on line ``GM C121`` share series
with pre-assembly points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimpstat.functions.calendar import month_text
from crimpstat.operators import blocks as blk
from crimpstat.operators import series as ser
from crimpstat.operators import signals as sig
from crimpstat.operators.keys import join_on
from crimpstat.operators.limits import (
    LIMIT_COLUMNS, ROLLING_COLUMNS, daily_summaries, limits_between, limits_from_points, limits_from_summaries,
    rolling_capability,
)
from crimpstat.operators.sequence import sequence_positions
from crimpstat.operators.subgroups import (
    MAIN_SUBGROUP_COLUMNS, SERIES, SUBGROUP_COLUMNS, all_subgroups as union_points,
    main_subgroups, preassembly_subgroups as preassembly_points,
)
from crimpstat.operators.typed import blocked_main_log, sheets_with_line, typed_preassembly_log
from crimpstat.profile import SIDE_MARKER_TYPE
from crimpstat.session import new_output_dir
from crimpstat.sinks.tables import write_and_read, write_by_month
from crimpstat.sources.tables import read_main_log, read_preassembly_log, read_workbooks
from crimpstat.plans.logs import previous_value

SIGNAL_COLUMNS = (
    "origin", "source_id", "first_seq", "line", "block", "wire_type", "cross_section", "order_id",
    "started_at", "idx", "xbar", "r", "center", "ucl_x", "ucl_r", "signal", "severity",
    "range_breach",
)
MARKER_BLOCK_COLUMNS = ("source_id", "row_seq", "order_id", "line", "wire_type", "contact", "block")


# ---------------------------------------------------------------- building blocks

def main_points(raw_main: DataFrame) -> DataFrame:
    return main_subgroups(blocked_main_log(raw_main))


def preassembly_points_of(raw_pre: DataFrame) -> DataFrame:
    return preassembly_points(typed_preassembly_log(raw_pre))


def points(spark: SparkSession, data_dir: str, chosen: Column | None = None, line: str | None = None) -> DataFrame:
    """Chart points of both logs, written once and shared by every step that needs them.

    A condition ``chosen`` on the series keeps all others from being built;
    with a ``line``, only sheets that name it are filled.
    """
    pts = _both_logs(spark, data_dir, line)
    if chosen is not None:
        pts = pts.filter(chosen)
    return write_and_read(spark, pts, f"{new_output_dir(spark, 'chart_points')}/subgroups")


def _both_logs(spark: SparkSession, data_dir: str, line: str | None = None) -> DataFrame:
    raw = read_main_log(spark, data_dir)
    if line is not None:
        raw = sheets_with_line(raw, line)
    return union_points(main_points(raw), preassembly_points_of(read_preassembly_log(spark, data_dir)))


@dataclass
class SpcTables:
    subgroups: DataFrame
    limits: DataFrame
    signals: DataFrame


def run_spc(spark: SparkSession, raw_main: DataFrame, raw_pre: DataFrame, out_dir: str,
            include_preassembly: bool = True) -> SpcTables:
    """The control-chart job: write subgroups, then limits and signals from the written points."""
    pts = main_points(raw_main).select(*SUBGROUP_COLUMNS)
    if include_preassembly:
        pts = union_points(pts, preassembly_points_of(raw_pre))
    subgroups = write_and_read(spark, pts, f"{out_dir}/subgroups")
    limits = write_and_read(spark, limits_from_points(subgroups).select(*LIMIT_COLUMNS),
                            f"{out_dir}/limits")
    flagged = sig.signals(subgroups, limits)
    signals = write_and_read(spark, flagged.select(*SIGNAL_COLUMNS), f"{out_dir}/signals")
    return SpcTables(subgroups, limits, signals)


def _signals_lazy(pts: DataFrame, extra=("machine", "iso_year", "iso_week")) -> DataFrame:
    limits = limits_from_points(pts)
    return sig.signals(pts, limits).select(*SIGNAL_COLUMNS, *extra)


# ---------------------------------------------------------------- published tables

def marker_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cable-side block of each main-log row of a charted order."""
    return blocked_main_log(read_main_log(spark, data_dir)).select(*MARKER_BLOCK_COLUMNS)


def order_side_summary(spark: SparkSession, data_dir: str,
                       marker: str = SIDE_MARKER_TYPE) -> DataFrame:
    """How each order's rows split into cable sides."""
    rows = blocked_main_log(read_main_log(spark, data_dir)).select(*MARKER_BLOCK_COLUMNS)
    is_marker = F.col("wire_type") == F.lit(marker)
    group = list(blk.GROUP)
    markers = rows.filter(is_marker).select(*group, "row_seq", "contact")
    markers = previous_value(markers, "contact", "__prev_contact", group=group)
    markers = markers.withColumn(
        "__first", F.min("row_seq").over(Window.partitionBy(*group, "contact")))
    # A return: the contact was marked before, and the marker just above has another contact.
    has_prev = F.col("row_seq") != F.min("row_seq").over(Window.partitionBy(*group))
    returns = markers.withColumn("__return", (
        (F.col("row_seq") > F.col("__first")) & has_prev
        & ~F.col("__prev_contact").eqNullSafe(F.col("contact"))).cast("long"))
    ret = returns.groupBy(*group).agg(F.sum("__return").alias("returns"))
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_marker).alias("marker_rows"),
        (F.count_distinct(F.when(is_marker, F.col("contact")))
         + F.max(F.when(is_marker & F.col("contact").isNull(), 1).otherwise(0))).cast("long")
        .alias("marker_contacts"),
        F.count_distinct("block").alias("sides"),
        F.count_if(F.col("block").isNull()).alias("unblocked_rows"),
    )
    out = join_on(agg, ret, group, "left")
    return out.select(*group, "rows", "marker_rows", "marker_contacts", "sides", "unblocked_rows",
                      F.coalesce(F.col("returns"), F.lit(0)).cast("long").alias("returns"))


def main_log_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-log X-bar/R points (written as the subgroups table)."""
    pts = main_points(read_main_log(spark, data_dir)).select(*MAIN_SUBGROUP_COLUMNS)
    return write_and_read(spark, pts, f"{new_output_dir(spark, 'main_subgroups')}/subgroups")


def preassembly_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-assembly X-bar/R points (written as the subgroups table)."""
    pts = preassembly_points_of(read_preassembly_log(spark, data_dir)).select(*SUBGROUP_COLUMNS)
    return write_and_read(spark, pts, f"{new_output_dir(spark, 'preassembly_subgroups')}/subgroups")


def all_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points of both logs in one table."""
    return points(spark, data_dir)


def series_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits and capability of every series (written as the limits table)."""
    lim = limits_from_points(points(spark, data_dir)).select(*LIMIT_COLUMNS)
    return write_and_read(spark, lim, f"{new_output_dir(spark, 'limits')}/limits")


def spc_signals_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with its series' limits, signal, severity and range breach."""
    out = new_output_dir(spark, "spc")
    return run_spc(spark, read_main_log(spark, data_dir), read_preassembly_log(spark, data_dir),
                   out).signals


def main_log_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and capability of main-log points, limits from main-log points alone."""
    pts = main_log_subgroups(spark, data_dir)
    limits = limits_from_points(pts)
    flagged = sig.rule_flags(
        sig.indexed_points(pts, limits, limit_columns=("center", "ucl_x", "ucl_r", "capability")))
    out = flagged.withColumn("signal", sig.first_signal())
    return out.select("source_id", "first_seq", "line", "block", "wire_type", "cross_section",
                      "idx", "xbar", "r", "center", "ucl_x", "signal", "range_breach",
                      "capability")


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four run rules evaluated independently for every point."""
    pts = points(spark, data_dir)
    flagged = sig.rule_flags(sig.indexed_points(pts, limits_from_points(pts)))
    return flagged.select("origin", "source_id", "first_seq", "idx", *sig.RULES)


def range_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points whose range exceeds the series' upper range limit."""
    s = _signals_lazy(points(spark, data_dir))
    return s.filter("range_breach").select(
        "origin", "source_id", "first_seq", "line", "block", "wire_type", "cross_section",
        "order_id", "started_at", "r", "ucl_r")


def sigma_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-, two- and three-sigma bands of every series."""
    return ser.sigma_zones(limits_from_points(points(spark, data_dir)))


def point_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma zone and side of every point."""
    pts = points(spark, data_dir)
    lim = limits_from_points(pts)
    dev = join_on(pts, lim.select(*SERIES, "center", "ucl_x"), SERIES, "inner", null_safe=SERIES)
    dev = dev.withColumns(sig.deviation_columns())
    return sig.zones(dev).select("origin", "source_id", "first_seq", "zone", "side")


def capability_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and points per capability class."""
    lim = limits_from_points(points(spark, data_dir))
    return lim.groupBy("capability").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("n_subgroups").cast("long").alias("subgroups"),
        F.avg("cpk").alias("mean_cpk"),
    )


def missing_capability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series without Cpk and why: missing tolerance or zero sigma."""
    pts = points(spark, data_dir)
    lim = limits_from_points(pts).filter(F.col("cpk").isNull())
    gaps = pts.groupBy(*SERIES).agg(
        F.count_if(F.col("lsl").isNull()).alias("points_without_lsl"),
        F.count_if(F.col("usl").isNull()).alias("points_without_usl"),
    )
    out = join_on(lim, gaps, SERIES, "inner", null_safe=SERIES)
    reason = F.when(F.col("lsl").isNull() | F.col("usl").isNull(), "no_tolerance") \
        .otherwise("zero_sigma")
    return out.select(*SERIES, reason.alias("reason"), "n_subgroups", "points_without_lsl",
                      "points_without_usl")


def monthly_series_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits and Cpk of every series from each month's points alone."""
    pts = points(spark, data_dir).withColumn("month", month_text("started_at"))
    lim = limits_from_points(pts, keys=[*SERIES, "month"])
    return lim.select(*SERIES, "month", "n_subgroups", "n_used", "center", "rbar", "ucl_x",
                      "lcl_x", "cp", "cpk", "capability")


def series_capability_trend(spark: SparkSession, data_dir: str, window: int = 25) -> DataFrame:
    """Rolling Cpk of every series over its last ``window`` points, beside the series' overall Cpk.

    Shows capability drifting inside a series long before its overall Cpk moves.
    """
    pts = points(spark, data_dir)
    limits = limits_from_points(pts)
    indexed = sig.indexed_points(pts, limits, limit_columns=("n_used", "cpk"))
    rolled = rolling_capability(indexed, window)
    return rolled.select(*SERIES, "origin", "source_id", "first_seq", "order_id", "started_at",
                         "idx", "xbar", "r", *ROLLING_COLUMNS,
                         F.col("cpk").alias("series_cpk"))


@dataclass
class ChartStore:
    """Chart points by month, and their daily summaries."""
    points: DataFrame
    summaries: DataFrame


def write_chart_store(spark: SparkSession, data_dir: str, out: str) -> ChartStore:
    """Store the points of both logs so that limits of any period need neither the logs nor most points."""
    pts = write_by_month(spark, _both_logs(spark, data_dir), f"{out}/points")
    return ChartStore(pts, write_and_read(spark, daily_summaries(pts), f"{out}/daily_summaries"))


def rolling_week_limits(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Limits and capability of every series over the last ``weeks`` weeks, for every week with points.

    The overlapping ranges are added up from daily summaries; no point is read again.
    """
    store = write_chart_store(spark, data_dir, new_output_dir(spark, "chart_store"))
    monday = F.date_trunc("week", F.col("day").cast("timestamp")).cast("date")
    daily = store.summaries.withColumn("week", monday)
    own = daily.select(*SERIES, "week").distinct()
    spread = daily.withColumn("week", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)), lambda k: F.date_add("week", k * 7))))
    limits = limits_from_summaries(spread, [*SERIES, "week"])
    return join_on(limits, own, [*SERIES, "week"], "left_semi", null_safe=SERIES).select(
        *SERIES, "week", "n_subgroups", "n_used", "center", "rbar", "ucl_x", "lcl_x", "cp", "cpk", "capability")


def process_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capability, signals and latest state of every series, from the latest upload of each workbook file."""
    from crimpstat.plans.upload_booking import without_superseded
    workbooks = read_workbooks(spark, data_dir)
    out = new_output_dir(spark, "status_board")
    tables = run_spc(spark, without_superseded(read_main_log(spark, data_dir), workbooks),
                     without_superseded(read_preassembly_log(spark, data_dir), workbooks), out)
    return series_status(tables.signals, tables.limits)


def series_status(signals: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per series: its capability, how often it signalled, its last point, and since when it signals."""
    signalled = F.col("signal") != "none"
    agg = signals.groupBy(*SERIES).agg(
        F.count_if(signalled).alias("signalled"),
        F.count_if("range_breach").alias("breaches"),
        F.max_by(F.struct("started_at", "xbar", "signal"), "idx").alias("last"),
        # The current run of signals begins just behind the last point without one.
        (F.coalesce(F.max(F.when(~signalled, F.col("idx"))), F.lit(-1)) + 1).alias("idx"),
    )
    begun = signals.filter(signalled).select(*SERIES, "idx", F.col("started_at").alias("signal_since"))
    state = join_on(agg, begun, [*SERIES, "idx"], "left", null_safe=SERIES)
    return join_on(limits, state, SERIES, "inner", null_safe=SERIES).select(
        *SERIES, "n_subgroups", "center", "cpk", "capability", "signalled", "breaches",
        F.col("last.started_at").alias("last_at"), F.col("last.xbar").alias("last_xbar"),
        F.col("last.signal").alias("last_signal"), "signal_since")


def out_of_control_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with points beyond three sigma, for follow-up."""
    s = _signals_lazy(points(spark, data_dir))
    out = F.col("signal") == "beyond_3sigma"
    agg = s.groupBy("origin", "source_id", "order_id").agg(
        F.count_if(out).alias("out_points"),
        F.count_if(F.col("severity") == "warning").alias("warning_points"),
        F.count(F.lit(1)).alias("points"),
        F.min(F.when(out, F.col("started_at"))).alias("first_out_at"),
        F.array_sort(F.collect_set(F.when(out, F.col("line")))).alias("lines"),
    )
    return agg.filter(F.col("out_points") > 0)


def machine_signal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal rates per line and crimping machine."""
    s = _signals_lazy(points(spark, data_dir))
    agg = s.groupBy("line", "machine").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("signal") != "none").alias("signalled"),
        F.count_if(F.col("signal") == "beyond_3sigma").alias("out_points"),
        F.count_if("range_breach").alias("breaches"),
    )
    return agg.withColumn("signal_rate", F.col("signalled") / F.col("points"))


def weekly_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of points by line and severity, with range breaches."""
    s = _signals_lazy(points(spark, data_dir))
    return s.groupBy("line", "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("severity") == "in_control").alias("in_control"),
        F.count_if(F.col("severity") == "warning").alias("warning"),
        F.count_if(F.col("severity") == "out_of_control").alias("out_of_control"),
        F.count_if("range_breach").alias("breaches"),
    )


def selected_series_chart(spark: SparkSession, data_dir: str, line: str = "1", block: int = 1,
                          wire_type: str = "PP", cross_section: str = "0.5",
                          first_week=(2026, 10), last_week=(2026, 12)) -> DataFrame:
    """One chosen series over a week range: limits from the kept points, then signals."""
    chosen = (F.col("line").eqNullSafe(line) & F.col("block").eqNullSafe(block)
              & F.col("wire_type").eqNullSafe(wire_type) & F.col("cross_section").eqNullSafe(cross_section))
    return week_charts(points(spark, data_dir, chosen, line), first_week, last_week).select(
        "origin", "source_id", "first_seq", "started_at", "idx", "xbar", "r", "center", "ucl_x",
        "lcl_x", "ucl_r", "signal", "severity", "range_breach", "cpk")


def week_charts(pts: DataFrame, first_week, last_week) -> DataFrame:
    """Charts of every given series over a week range, limits from the kept points alone."""
    kept = ser.week_range(pts, first_week, last_week)
    flagged = sig.rule_flags(sig.indexed_points(
        kept, limits_from_points(kept),
        limit_columns=("center", "ucl_x", "lcl_x", "ucl_r", "cpk", "capability")))
    return flagged.withColumn("signal", sig.first_signal()).withColumn("severity", sig.severity("signal"))


def week_range_charts(spark: SparkSession, data_dir: str, first_week=(2026, 10),
                      last_week=(2026, 12)) -> DataFrame:
    """Charts over a week range of every series the catalog offers."""
    pts = points(spark, data_dir)
    offered = join_on(pts, ser.series_catalog(pts), SERIES, "left_semi", null_safe=SERIES)
    return week_charts(offered, first_week, last_week).select(
        "origin", "source_id", "first_seq", *SERIES, "started_at", "idx", "xbar", "r", "center",
        "ucl_x", "lcl_x", "ucl_r", "signal", "severity", "range_breach", "cpk", "capability")


def judge_later_points(pts: DataFrame, cut: str, out: str) -> DataFrame:
    """Signals of the points from ``cut`` on, against limits of the earlier points.

    The frozen limits are written below ``out``. Run rules look back over later
    points only. A series without earlier points has neither limits nor signals.
    """
    return judge_against(pts, freeze_limits(pts, cut, out), cut)


def freeze_limits(pts: DataFrame, cut: str, out: str) -> DataFrame:
    """Write the limits of the points before ``cut`` below ``out``."""
    earlier = pts.filter(F.col("started_at") < F.lit(cut).cast("timestamp_ntz"))
    return write_and_read(pts.sparkSession, limits_from_points(earlier), f"{out}/frozen_limits")


def judge_against(pts: DataFrame, limits: DataFrame, cut: str) -> DataFrame:
    """Signals of the points from ``cut`` on against given limits; null for series that have none."""
    later = pts.filter(F.col("started_at") >= F.lit(cut).cast("timestamp_ntz"))
    flagged = sig.rule_flags(sig.indexed_points(later, limits, how="left"))
    known = F.col("center").isNotNull()
    return (flagged.withColumn("signal", F.when(known, sig.first_signal()))
            .withColumn("severity", F.when(known, sig.severity("signal"))))


def frozen_limit_signals(spark: SparkSession, data_dir: str, cut: str = "2026-03-01 00:00:00") -> DataFrame:
    """New production judged by the limits of an earlier period, which a drift cannot widen."""
    flagged = judge_later_points(points(spark, data_dir), cut, new_output_dir(spark, "frozen_limits"))
    return flagged.select(
        "origin", "source_id", "first_seq", *SERIES, "order_id", "started_at", "idx", "xbar", "r",
        "center", "ucl_x", "lcl_x", "ucl_r", "signal", "severity", "range_breach")


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series a chart user can pick, in picker order, with their point counts."""
    return ser.series_catalog(points(spark, data_dir))


def week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO weeks of each series ordered by their first point."""
    return ser.week_index(points(spark, data_dir))


def week_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of consecutive points lying in one ISO week."""
    pts = points(spark, data_dir)
    indexed = sequence_positions(pts, SERIES, sig.TIME_ORDER, F.to_date("started_at"), "idx",
                                 null_safe=SERIES)
    return ser.week_runs(indexed)


def series_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name, side name and chart title of every series."""
    return ser.display_names(points(spark, data_dir).select(*SERIES).distinct())


def subgroup_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point table shown under each chart."""
    return ser.subgroup_detail(points(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of single readings per main-log series."""
    rows = blocked_main_log(read_main_log(spark, data_dir)).filter(
        F.col("block").isNotNull() & (F.col("n_readings") > 0) & F.col("started_at").isNotNull())
    readings = rows.select(*SERIES, F.explode(F.array_compact(
        F.array("h_pull", "h_micro", "h_visual"))).alias("reading"))
    agg = readings.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("reading", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select(*SERIES, "readings", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p95"))
