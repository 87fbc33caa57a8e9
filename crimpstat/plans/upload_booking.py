"""ERP bookings of cumulative uploads: what counts this month, and what each upload changes.

A workbook file is uploaded again as it grows, so a later upload repeats the
rows of the earlier ones. Booking every upload in full would count pieces twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimpstat.operators import periods
from crimpstat.operators.keys import join_on
from crimpstat.plans.accounting import accounting_tables
from crimpstat.plans.reports import preassembly_booking_of
from crimpstat.plans.snapshots import latest_sources
from crimpstat.session import new_output_dir
from crimpstat.sinks.tables import write_and_read
from crimpstat.sources.tables import read_main_log, read_preassembly_log, read_workbooks


def without_superseded(raw: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Log rows of each file's latest upload, and of sources that no file lists."""
    listed = workbooks.select("source_id").distinct()
    old = join_on(listed, latest_sources(workbooks).select("source_id"), ["source_id"], "left_anti")
    return join_on(raw, old, ["source_id"], "left_anti")


def book_month(raw_main: DataFrame, raw_pre: DataFrame, workbooks: DataFrame, month: str, out: str) -> DataFrame:
    """Write the month's booking list of each sheet below ``out`` and return both in one table.

    A main-sheet sample counts by its own time, a pre-assembly row by the time
    of its order. Main-sheet rows have no wire type.
    """
    spark, period = raw_main.sparkSession, periods.month(month)
    samples = accounting_tables(without_superseded(raw_main, workbooks)).samples
    main = periods.in_period(samples, period).groupBy("contact").agg(F.sum("pieces").cast("long").alias("pieces"))
    pre = preassembly_booking_of(without_superseded(raw_pre, workbooks), period)
    columns = ["origin", "contact", "wire_type", "pieces"]
    main = main.withColumns({"origin": F.lit("main"), "wire_type": F.lit(None).cast("string")}).select(*columns)
    pre = pre.withColumn("origin", F.lit("preassembly")).select(*columns)
    return write_and_read(spark, main, f"{out}/main").unionByName(write_and_read(spark, pre, f"{out}/preassembly"))


def booking_changes(booked: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Pieces that each upload adds to or takes from its file's preceding upload, per contact.

    ``booked`` holds (source_id, contact, pieces) of all uploads, and a row with
    a null contact and 0 pieces for an upload without samples. Unlisted uploads
    are files of their own, without a name. Contacts that keep their pieces have no row.
    """
    listing = workbooks.groupBy("source_id").agg(
        F.min("file_name").alias("file_name"), F.min("uploaded_at").alias("uploaded_at"))
    uploads = join_on(booked.select("source_id").distinct(), listing, ["source_id"], "left")
    own_file = F.when(F.col("file_name").isNull(), F.col("source_id"))
    following = F.lead("source_id").over(
        Window.partitionBy("file_name", own_file).orderBy("uploaded_at", "source_id"))
    uploads = uploads.withColumn("next_id", following)
    carried = join_on(booked, uploads.filter(F.col("next_id").isNotNull()).select("source_id", "next_id"), ["source_id"])
    both = booked.select("source_id", "contact", "pieces", F.lit(0).alias("previous_pieces")).unionByName(
        carried.select(F.col("next_id").alias("source_id"), "contact", F.lit(0).alias("pieces"),
                       F.col("pieces").alias("previous_pieces")))
    summed = both.groupBy("source_id", "contact").agg(
        F.sum("previous_pieces").cast("long").alias("previous_pieces"), F.sum("pieces").cast("long").alias("pieces"))
    changed = summed.withColumn("change", F.col("pieces") - F.col("previous_pieces")).filter(F.col("change") != 0)
    return join_on(changed, uploads.select("source_id", "file_name"), ["source_id"]).select(
        "source_id", "contact", "file_name", "previous_pieces", "pieces", "change")


def month_end_booking(spark: SparkSession, data_dir: str, month: str = "2026-03") -> DataFrame:
    """The month's ERP booking of both sheets, cumulative uploads counted once."""
    return book_month(read_main_log(spark, data_dir), read_preassembly_log(spark, data_dir),
                      read_workbooks(spark, data_dir), month, new_output_dir(spark, f"month_end_{month}"))


def upload_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each upload of a workbook file changes in the pieces booked so far."""
    raw = read_main_log(spark, data_dir)
    samples = accounting_tables(raw).samples.select("source_id", "contact", "pieces")
    # An upload whose samples are all gone still takes back what the one before it booked.
    present = raw.select("source_id").distinct().select(
        "source_id", F.lit(None).cast("string").alias("contact"), F.lit(0).cast("long").alias("pieces"))
    booked = samples.unionByName(present).groupBy("source_id", "contact").agg(F.sum("pieces").alias("pieces"))
    written = write_and_read(spark, booked, f"{new_output_dir(spark, 'upload_booking')}/booked")
    return booking_changes(written, read_workbooks(spark, data_dir))
