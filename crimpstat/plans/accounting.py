"""Sample-accounting jobs: samples, orders and booking lists for the ERP system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.operators import accounting as acc
from crimpstat.operators import report
from crimpstat.operators.typed import preassembly_rows
from crimpstat.session import new_output_dir
from crimpstat.sinks.booking_csv import write_booking_csv
from crimpstat.sinks.tables import write_and_read
from crimpstat.sources.tables import read_main_log, read_preassembly_log, read_workbooks


@dataclass
class AccountingTables:
    samples: DataFrame
    orders: DataFrame


def accounting_tables(raw_main: DataFrame) -> AccountingTables:
    """Samples and orders of a main log (only the sheets' header rows are written)."""
    samples = acc.log_samples(raw_main).select(*acc.SAMPLE_COLUMNS)
    return AccountingTables(samples, acc.order_rollup(samples).select(*acc.ORDER_COLUMNS))


def run_sample_accounting(spark: SparkSession, raw_main: DataFrame, out_dir: str) -> AccountingTables:
    """The accounting job: read the main log, write samples, then orders from the written samples."""
    samples = write_and_read(
        spark, acc.log_samples(raw_main).select(*acc.SAMPLE_COLUMNS),
        f"{out_dir}/samples")
    orders = write_and_read(spark, acc.order_rollup(samples).select(*acc.ORDER_COLUMNS),
                            f"{out_dir}/orders")
    return AccountingTables(samples, orders)


def sample_accounting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique physical samples of the main log (written as the samples table)."""
    out = new_output_dir(spark, "sample_accounting")
    samples = acc.log_samples(read_main_log(spark, data_dir))
    return write_and_read(spark, samples.select(*acc.SAMPLE_COLUMNS), f"{out}/samples")


def sample_accounting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with contacts, sets and pieces (the job writes samples and orders)."""
    out = new_output_dir(spark, "sample_accounting")
    return run_sample_accounting(spark, read_main_log(spark, data_dir), out).orders


def active_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, line, day) groups of the main log holding at least one reading."""
    return acc.active_order_days(acc.accounting_rows(read_main_log(spark, data_dir)))


def active_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-log rows of each order day that has a measurement, unmeasured rows included."""
    return acc.active_day_rows(acc.accounting_rows(read_main_log(spark, data_dir))).select(
        "source_id", "row_seq", "order_id", "line", "day", "started_at", "contact", "wire_type", "n_readings")


def duplicate_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts measured more than once in an order (rows not booked again)."""
    return acc.duplicate_samples(acc.accounting_rows(read_main_log(spark, data_dir))).select(
        "source_id", "order_id", "line", "contact", "wire_type", "rows", "first_row_seq",
        "last_row_seq", "days")


def booking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-log booking list: pieces per contact with its lines and rank."""
    return acc.booking_list(sample_accounting_samples(spark, data_dir))


def booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check totals of the booking list."""
    samples = accounting_tables(read_main_log(spark, data_dir)).samples
    booking = samples.groupBy("contact").agg(F.sum("pieces").cast("long").alias("pieces"))
    return acc.booking_totals(booking)


def booking_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the booking list as the ERP CSV, read it back and check its row count."""
    booking = acc.booking_list(sample_accounting_samples(spark, data_dir))
    out = new_output_dir(spark, "booking_csv")
    written = write_and_read(spark, booking, f"{out}/booking")
    path = write_booking_csv(written, f"{out}/csv")
    from crimpstat.sinks.booking_csv import read_booking_csv
    back = read_booking_csv(spark, path)
    expected = written.count()
    got = back.count()
    if got != expected:
        raise RuntimeError(f"booking CSV holds {got} rows, expected {expected}")
    return written.select("contact", "pieces", "lines")


def contact_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces per contact and month of the sample's own time."""
    return report.contact_monthly_usage(accounting_tables(read_main_log(spark, data_dir)).samples)


def daily_line_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, contacts and pieces per day and line."""
    return report.daily_line_pieces(accounting_tables(read_main_log(spark, data_dir)).orders)


def approx_distinct_contacts_per_line(spark: SparkSession, data_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Distinct contacts per line from a mergeable HLL sketch (exact for small counts)."""
    samples = accounting_tables(read_main_log(spark, data_dir)).samples
    return samples.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("contact", lg_config_k)).cast("long")
        .alias("approx_contacts"),
        F.count(F.lit(1)).alias("samples"),
    )


def workbook_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each workbook's main sheet contributed, with its upload data."""
    from crimpstat.operators.typed import filled_main_log
    from crimpstat.operators.keys import join_on
    raw = read_main_log(spark, data_dir)
    filled = filled_main_log(raw).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
    )
    samples = accounting_tables(raw).samples.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("samples"))
    listing = read_workbooks(spark, data_dir).groupBy("source_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("uploaded_at").alias("uploaded_at"),
        F.min("uploaded_by").alias("uploaded_by"),
    )
    out = join_on(filled, samples, ["source_id"], "left")
    out = join_on(out, listing, ["source_id"], "left")
    return out.select("source_id", "file_name", "uploaded_at", "uploaded_by", "rows", "orders",
                      F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
                      "first_started_at", "last_started_at")


# ---------------------------------------------------------------- pre-assembly

def preassembly_accounting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-assembly orders, one piece per filled reading (written as the orders table)."""
    orders = acc.preassembly_orders(preassembly_rows(read_preassembly_log(spark, data_dir)))
    return write_and_read(spark, orders.select(*acc.ORDER_COLUMNS),
                          f"{new_output_dir(spark, 'preassembly_accounting')}/orders")


def preassembly_booking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-assembly pieces per contact and type over the whole sheet, ranked."""
    from crimpstat.operators.ranking import competition_rank
    booking = acc.preassembly_booking(preassembly_rows(read_preassembly_log(spark, data_dir)))
    ranked = competition_rank(booking, "pieces").select("contact", "wire_type", "pieces", "rank")
    return write_and_read(spark, ranked, f"{new_output_dir(spark, 'preassembly_booking')}/booking")


def preassembly_row_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pre-assembly rows split into reading patterns per type."""
    rows = preassembly_rows(read_preassembly_log(spark, data_dir))
    def letter(c, ch):
        return F.when(F.col(c).isNotNull(), F.lit(ch)).otherwise(F.lit("_"))

    pattern = F.concat(letter("h_pull", "Z"), letter("h_micro", "M"), letter("h_visual", "P"))
    typed = rows.withColumn("pattern", pattern)
    return typed.groupBy("wire_type", "pattern").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("n_readings").cast("long").alias("pieces"),
        F.count_if((F.col("pattern") == "ZMP") & F.col("started_at").isNotNull()).alias("charted"),
    )
