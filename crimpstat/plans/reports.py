"""Production report jobs: period line summaries, trends, key figures and choices.

Samples and orders are computed over the whole log first; only then are they
restricted to a period (orders by their latest sample time, samples by their
own time), so a period never changes which row is a sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.operators import accounting as acc
from crimpstat.operators import periods, report
from crimpstat.operators.keys import join_on
from crimpstat.operators.ranking import competition_rank
from crimpstat.operators.typed import preassembly_rows
from crimpstat.plans.accounting import accounting_tables
from crimpstat.session import new_output_dir
from crimpstat.sinks.publication import Publication, published
from crimpstat.sinks.tables import write_and_read, write_by_month
from crimpstat.sources.tables import read_main_log, read_preassembly_log


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting_tables(read_main_log(spark, data_dir)).orders


def _preassembly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.preassembly_orders(preassembly_rows(read_preassembly_log(spark, data_dir)))


def preassembly_month_figures(rows: DataFrame, orders: DataFrame, period) -> DataFrame:
    """Pre-assembly pieces, sets and contacts of a period beside the unfiltered booking total."""
    totals = report.period_totals(periods.in_period(orders, period))
    booking = acc.preassembly_booking(rows).agg(
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("long").alias("booking_pieces"))
    return _side_by_side(totals, booking)


def _side_by_side(one: DataFrame, other: DataFrame) -> DataFrame:
    """Join two one-row tables on a constant key."""
    a = one.withColumn("__one", F.lit(1))
    b = other.withColumn("__one", F.lit(1))
    return a.join(b, "__one").drop("__one")


@dataclass
class ReportSources:
    """Both logs accounted for. Orders and samples are stored by month."""
    orders: DataFrame
    samples: DataFrame
    preassembly: DataFrame


def account_for_reports(raw_main: DataFrame, raw_pre: DataFrame, out: str) -> ReportSources:
    """Account for the whole of both logs once, for reports of any number of periods."""
    spark = raw_main.sparkSession
    samples = write_by_month(spark, acc.log_samples(raw_main).select(*acc.SAMPLE_COLUMNS),
                             f"{out}/samples")
    orders = write_by_month(spark, acc.order_rollup(samples).select(*acc.ORDER_COLUMNS), f"{out}/orders")
    pieces = acc.preassembly_pieces(preassembly_rows(raw_pre))
    return ReportSources(orders, samples, write_and_read(spark, pieces, f"{out}/preassembly"))


def write_report(sources: ReportSources, period: periods.Period, folder: str,
                 lines=None, with_trend: bool = True, with_rank: bool = True) -> dict[str, DataFrame]:
    """Publish the report of one period below ``folder`` and return its tables.

    Every report holds orders, line_summary, key_figures, booking_list and
    booking_totals, preassembly_figures and preassembly_booking_list (which
    ignores the period); with a trend also daily_trend and trend_statistics.
    """
    spark = sources.orders.sparkSession
    orders = periods.in_lines(periods.in_period(sources.orders, period), lines)
    samples = periods.in_lines(periods.in_period(sources.samples, period), lines)
    pre = sources.preassembly
    with Publication(spark, folder) as out:
        out.write("orders", report.order_detail(orders))
        out.write("line_summary", report.line_summary(orders, with_rank))
        out.write("key_figures", report.report_kpis(orders).drop("orders"))
        booking = out.write("booking_list", acc.booking_list(samples))
        out.write("booking_totals", acc.booking_totals(booking))
        out.write("preassembly_figures", preassembly_month_figures(pre, acc.preassembly_orders(pre), period))
        out.write("preassembly_booking_list", competition_rank(acc.preassembly_booking(pre), "pieces"))
        if with_trend:
            trend = out.write("daily_trend", report.daily_trend(orders).withColumn("label", F.date_format("day", "dd.MM")))
            out.write("trend_statistics", report.trend_stats(trend))
    return published(spark, folder)


def _report_of(spark: SparkSession, data_dir: str, period: periods.Period, job: str, lines, **options) -> DataFrame:
    out = new_output_dir(spark, job)
    sources = account_for_reports(read_main_log(spark, data_dir), read_preassembly_log(spark, data_dir), f"{out}/accounting")
    return write_report(sources, period, f"{out}/report", lines, **options)["line_summary"]


def monthly_production_report(spark: SparkSession, data_dir: str, month: str = "2026-03",
                              lines=None) -> DataFrame:
    """Line summary of one month; the full report is published beside it."""
    return _report_of(spark, data_dir, periods.month(month), f"monthly_report_{month}", lines)


def range_production_report(spark: SparkSession, data_dir: str, first: str = "2025-12-15",
                            last: str = "2026-01-15", lines=None) -> DataFrame:
    """Line summary of the days ``first`` to ``last``; the full report is published beside it."""
    return _report_of(spark, data_dir, periods.date_range(first, last), f"range_report_{first}", lines)


def shift_production_report(spark: SparkSession, data_dir: str, day: str = "2026-03-03",
                            start: str = "06:00", end: str = "14:00", lines=None) -> DataFrame:
    """Line summary of one shift (both edges inclusive); its report, without a trend, is published beside it."""
    return _report_of(spark, data_dir, periods.shift(day, start, end), f"shift_report_{day}", lines,
                      with_trend=False, with_rank=False)


#: Reports of one shift, one month and one range of days.
REPORTS = {"shift": periods.shift("2026-06-11"), "month": periods.month("2026-06"),
           "range": periods.date_range("2026-05-15", "2026-06-15")}


def complete_production_reports(spark: SparkSession, data_dir: str, reports=REPORTS) -> DataFrame:
    """Order detail of several reports from one accounting run; each report is published as a whole."""
    out = new_output_dir(spark, "production_reports")
    sources = account_for_reports(read_main_log(spark, data_dir), read_preassembly_log(spark, data_dir), f"{out}/accounting")
    orders = [write_report(sources, period, f"{out}/{name}", with_trend=name != "shift")["orders"]
              .select(F.lit(name).alias("report"), "source_id", "order_id", "line", "day", "contacts", "pieces")
              for name, period in reports.items()]
    return reduce(DataFrame.unionByName, orders)


def shift_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key figures of both sheets per shift, every order in exactly one shift, so that totals add up."""
    return report.shift_key_figures(_orders(spark, data_dir), _preassembly_orders(spark, data_dir))


def night_shift_orders(spark: SparkSession, data_dir: str, day: str = "2026-03-04",
                       start: str = "22:00", end: str = "06:00") -> DataFrame:
    """Orders of a shift that may cross midnight."""
    orders = periods.in_period(_orders(spark, data_dir), periods.shift(day, start, end))
    return orders.select("source_id", "order_id", "line", "started_at", "day", "contacts", "pieces")


def range_daily_trend(spark: SparkSession, data_dir: str, first: str = "2025-12-15",
                      last: str = "2026-01-15") -> DataFrame:
    """Pieces and orders per day over a date range."""
    orders = periods.in_period(_orders(spark, data_dir), periods.date_range(first, last))
    return report.daily_trend(orders)


def range_trend_stats(spark: SparkSession, data_dir: str, first: str = "2025-12-15",
                      last: str = "2026-01-15") -> DataFrame:
    """Mean, maximum and minimum daily pieces over a date range."""
    return report.trend_stats(range_daily_trend(spark, data_dir, first, last))


def report_kpis(spark: SparkSession, data_dir: str, first: str = "2025-12-29",
                last: str = "2026-01-04") -> DataFrame:
    """Key figures over a date range (default: an ISO week across a year boundary)."""
    orders = periods.in_period(_orders(spark, data_dir), periods.date_range(first, last))
    return report.report_kpis(orders)


def preassembly_month_kpis(spark: SparkSession, data_dir: str, month: str = "2026-03") -> DataFrame:
    """Pre-assembly pieces, sets and contacts of a month and the unfiltered booking total."""
    rows = preassembly_rows(read_preassembly_log(spark, data_dir))
    return preassembly_month_figures(rows, acc.preassembly_orders(rows), periods.month(month))


def preassembly_period_booking(spark: SparkSession, data_dir: str, month: str = "2026-03") -> DataFrame:
    """Pre-assembly booking list restricted to the orders of a period."""
    return preassembly_booking_of(read_preassembly_log(spark, data_dir), periods.month(month))


def preassembly_booking_of(raw_pre: DataFrame, period: periods.Period) -> DataFrame:
    rows = preassembly_rows(raw_pre)
    orders = periods.in_period(acc.preassembly_orders(rows), period)
    kept = join_on(rows.filter(F.col("order_id").isNotNull()),
                   orders.select("source_id", "order_id"), ["source_id", "order_id"], "left_semi")
    return acc.preassembly_booking(kept)


def report_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, months and first/last day a report user can choose from."""
    return report.report_domains(_orders(spark, data_dir))


def month_order_detail(spark: SparkSession, data_dir: str, month: str = "2026-01",
                       lines=("1", "2", "HPC UNCOOLED")) -> DataFrame:
    """Order table of a month restricted to chosen lines."""
    orders = periods.in_lines(periods.in_period(_orders(spark, data_dir), periods.month(month)),
                              list(lines))
    return report.order_detail(orders)


def daily_shift_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, contacts and pieces per day and shift (06-14, 14-22, 22-06, edges inclusive)."""
    return report.daily_shift_pieces(_orders(spark, data_dir))
