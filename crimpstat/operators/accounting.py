"""Sample accounting: which physical samples were taken, per order and part number.

Main log. Order and line are cleaned, the line canonicalised (report rules),
both carried down the sheet; rows on a junk line are dropped; only then is the
start time parsed and carried down over the remaining rows. A row is measured
when it holds at least one reading. A sample is the first measured row of each
(source, order, line, contact, type): a later re-measurement of the same
contact is not a new sample, even on another day. Each sample is 3 pieces.

Pre-assembly log. One piece per filled reading cell, no deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimpstat.functions.lines import REPORT, with_canonical_line
from crimpstat.functions.text import READING_COLUMNS, clean, num, parse_time, reading_count, strip_ws
from crimpstat.operators.fill import DEFAULT_BUCKET_ROWS, forward_fill, nearest_above
from crimpstat.operators.keys import join_on
from crimpstat.operators.ranking import competition_rank
from crimpstat.profile import (
    EMPTY_TOKENS, MISSING_CONTACT_LABEL, PIECES_PER_SAMPLE, PREASSEMBLY_LINE, REPORT_DROPPED_LINES,
)
from crimpstat.session import new_output_dir
from crimpstat.sinks.tables import write_and_read

#: The cells of a main log that the accounting reads.
LOG_COLUMNS = ("source_id", "row_seq", "order_id", "line", "started_at", "wire_type", "contact", *READING_COLUMNS)
SAMPLE_KEY = ("source_id", "order_id", "line", "contact", "wire_type")
ORDER_KEY = ("source_id", "order_id", "line")
SAMPLE_COLUMNS = ("source_id", "row_seq", "order_id", "line", "contact", "wire_type",
                  "started_at", "day", "pieces")
ORDER_COLUMNS = ("source_id", "order_id", "line", "started_at", "day", "contacts", "sets", "pieces")


def accounting_headers(raw: DataFrame, dropped_lines=REPORT_DROPPED_LINES,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Order, line and time that hold from each row with a header cell on.

    Times written on junk lines are not carried on.
    """
    spark = raw.sparkSession
    cells = with_canonical_line(raw.filter(F.coalesce("order_id", "line", "started_at").isNotNull()), "line", "__name", REPORT)
    # Written once, as the fills below read them several times.
    written = write_and_read(spark, cells.select(
        "source_id", "row_seq", clean("order_id").alias("order_id"), F.col("__name").alias("line"),
        parse_time("started_at").alias("started_at")), f"{new_output_dir(spark, 'accounting_headers')}/cells")
    named = forward_fill(written, ["order_id", "line"], bucket_rows=bucket_rows)
    junk = F.coalesce(F.col("line").isin(*dropped_lines), F.lit(False))
    return forward_fill(named.withColumn("started_at", F.when(~junk, F.col("started_at"))), ["started_at"],
                        bucket_rows=bucket_rows)


def accounting_rows(raw: DataFrame, dropped_lines=REPORT_DROPPED_LINES,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS, measured_only: bool = False) -> DataFrame:
    """Main-log rows as the accounting report sees them (filled, junk lines dropped).

    The header rows, a few narrow columns, are written; the log itself is not.
    With ``measured_only``, rows without a reading still pass on their header cells but are not returned.
    """
    spark = raw.sparkSession
    headers = write_and_read(spark, accounting_headers(raw, dropped_lines, bucket_rows),
                             f"{new_output_dir(spark, 'accounting_headers')}/rows")
    readings = [num(c) for c in READING_COLUMNS]
    # Typed before the rows are dealt out, so that only what the accounting needs of a row is moved.
    typed = (raw.filter(F.coalesce(*readings).isNotNull()) if measured_only else raw).select(
        "source_id", "row_seq", clean("wire_type").alias("wire_type"), clean("contact").alias("contact"),
        reading_count(readings).alias("n_readings"))
    rows = nearest_above(typed, headers, ["order_id", "line", "started_at"], bucket_rows=bucket_rows)
    return rows.filter(F.coalesce(~F.col("line").isin(*dropped_lines), F.lit(True))).select(
        "source_id", "row_seq", "order_id", "wire_type", "contact", "n_readings",
        "line", "started_at", F.to_date("started_at").alias("day"))


def _placed(rows: DataFrame) -> DataFrame:
    """Rows with a known order, line and day."""
    return rows.filter(F.col("order_id").isNotNull() & F.col("line").isNotNull() & F.col("started_at").isNotNull())


def measured_rows(rows: DataFrame) -> DataFrame:
    """Rows with a reading and a known order, line and day."""
    return _placed(rows.filter(F.col("n_readings") > 0))


def active_order_days(rows: DataFrame) -> DataFrame:
    """(source, order, line, day) groups holding at least one reading."""
    keyed = rows.filter(F.col("order_id").isNotNull() & F.col("line").isNotNull()
                        & F.col("day").isNotNull())
    agg = keyed.groupBy("source_id", "order_id", "line", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("n_readings") > 0).alias("measured_rows"),
        F.sum("n_readings").cast("long").alias("readings"),
    )
    return agg.filter(F.col("measured_rows") > 0)


def active_day_rows(rows: DataFrame) -> DataFrame:
    """All rows of each order day that has a reading, rows without one included."""
    key = ["source_id", "order_id", "line", "day"]
    return join_on(rows, active_order_days(rows).select(*key), key, "left_semi")


def unmeasured_contacts(rows: DataFrame) -> DataFrame:
    """Contacts and types entered for an order but never measured in it, with the order's number of samples."""
    spark = rows.sparkSession
    known = rows.filter(F.col("order_id").isNotNull() & F.col("line").isNotNull())
    entered = write_and_read(spark, known.groupBy(*SAMPLE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("n_readings") > 0).alias("measured"),
        F.max((F.col("n_readings") > 0) & F.col("day").isNotNull()).alias("is_sample"),
        F.min(F.struct("row_seq", "started_at")).alias("first"),
    ), f"{new_output_dir(spark, 'entered_contacts')}/contacts")
    samples = entered.filter("is_sample").groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("order_samples"))
    missed = entered.filter((F.col("measured") == 0) & F.col("contact").isNotNull())
    return join_on(missed, samples, ORDER_KEY, "left").select(
        *SAMPLE_KEY, "rows", F.col("first.row_seq").alias("first_row_seq"), F.col("first.started_at").alias("started_at"),
        F.coalesce("order_samples", F.lit(0)).cast("long").alias("order_samples"))


def unique_samples(rows: DataFrame, pieces: int = PIECES_PER_SAMPLE) -> DataFrame:
    """First measured row of each sample key; a partial aggregate, so hot keys combine map-side."""
    return _first_rows(measured_rows(rows), pieces)


def log_samples(raw: DataFrame, pieces: int = PIECES_PER_SAMPLE) -> DataFrame:
    """The unique samples of a raw main log. Rows without a reading are left out early."""
    return _first_rows(_placed(accounting_rows(raw, measured_only=True)), pieces)


def _first_rows(measured: DataFrame, pieces: int) -> DataFrame:
    # Plain values rather than a struct: Spark adds those up in a hash table, without sorting the rows.
    return measured.groupBy(*SAMPLE_KEY).agg(
        F.min("row_seq").alias("row_seq"),
        F.min_by("started_at", "row_seq").alias("started_at"),
    ).select("source_id", "row_seq", "order_id", "line", "contact", "wire_type", "started_at",
             F.to_date("started_at").alias("day"), F.lit(pieces).cast("long").alias("pieces"))


def duplicate_samples(rows: DataFrame) -> DataFrame:
    """Sample keys measured on two or more rows (the extra rows are not booked)."""
    agg = measured_rows(rows).groupBy(*SAMPLE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_seq").alias("first_row_seq"),
        F.max("row_seq").alias("last_row_seq"),
        F.count_distinct("day").alias("days"),
    )
    return agg.filter(F.col("rows") >= 2)


def order_rollup(samples: DataFrame, pieces: int = PIECES_PER_SAMPLE) -> DataFrame:
    """Orders with their sample count, latest sample time, one set and physical pieces."""
    agg = samples.groupBy(*ORDER_KEY).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.max("started_at").alias("started_at"),
    )
    return agg.select(
        "source_id", "order_id", "line", "started_at", F.to_date("started_at").alias("day"),
        "contacts", F.lit(1).cast("long").alias("sets"),
        (F.col("contacts") * pieces).cast("long").alias("pieces"),
    )


def booking_list(samples: DataFrame) -> DataFrame:
    """Pieces per contact with the sorted, comma-joined lines it was sampled on."""
    agg = samples.groupBy("contact").agg(
        F.sum("pieces").cast("long").alias("pieces"),
        F.array_join(F.array_sort(F.collect_set("line")), ", ").alias("lines"),
    )
    return competition_rank(agg, "pieces").select("contact", "pieces", "lines", "rank")


def booking_totals(booking: DataFrame) -> DataFrame:
    return booking.agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("contact").alias("distinct_contacts"),
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("long").alias("pieces"),
    )


# ---------------------------------------------------------------- pre-assembly

def preassembly_orders(typed: DataFrame, line: str = PREASSEMBLY_LINE) -> DataFrame:
    """Pre-assembly orders: one piece per filled reading cell, latest filled time."""
    rows = typed.filter((F.col("n_readings") > 0) & F.col("order_id").isNotNull())
    agg = rows.groupBy("source_id", "order_id").agg(
        F.sum("n_readings").cast("long").alias("contacts"),
        F.max("started_at").alias("started_at"),
    )
    return agg.select(
        "source_id", "order_id", F.lit(line).alias("line"), "started_at",
        F.to_date("started_at").alias("day"), "contacts",
        F.lit(1).cast("long").alias("sets"), F.col("contacts").alias("pieces"),
    )


def preassembly_pieces(rows: DataFrame) -> DataFrame:
    """Readings per order, contact and type with their latest time: all that orders and bookings need of the rows."""
    return rows.filter(F.col("n_readings") > 0).groupBy("source_id", "order_id", "booking_contact", "wire_type").agg(
        F.sum("n_readings").cast("long").alias("n_readings"), F.max("started_at").alias("started_at"))


def booking_contact(raw_contact) -> F.Column:
    """Pre-assembly booking contact: stripped cell, blanks labelled as missing."""
    s = strip_ws(raw_contact)
    blank = s.isNull() | s.isin(*[t for t in EMPTY_TOKENS if t != "nan.0"])
    return F.when(blank, F.lit(MISSING_CONTACT_LABEL)).otherwise(s)


def preassembly_booking(rows: DataFrame) -> DataFrame:
    """Pieces per (contact, type) of pre-assembly rows that have readings.

    ``rows`` carries ``booking_contact`` (see :func:`booking_contact`), ``wire_type``
    and ``n_readings``.
    """
    return (rows.filter(F.col("n_readings") > 0)
            .groupBy(F.col("booking_contact").alias("contact"), "wire_type")
            .agg(F.sum("n_readings").cast("long").alias("pieces")))
