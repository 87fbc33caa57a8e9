"""Typed and header-filled logs.

``typed_main_log`` types every cell and fills nothing. ``filled_main_log`` is
the control-chart view: order, canonical line and start time are carried down
the sheet; ``blocked_main_log`` adds the cable side to rows of charted orders.
``typed_preassembly_log`` types and fills the pre-assembly sheet (order and time only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimpstat.functions.calendar import calendar_columns
from crimpstat.functions.lines import SPC, with_canonical_line
from crimpstat.functions.text import clean, num, parse_time, reading_count
from crimpstat.operators.accounting import booking_contact
from crimpstat.operators.blocks import on_charted_line, with_blocks
from crimpstat.operators.fill import BUCKET, DEFAULT_BUCKET_ROWS, by_sheet_bucket, forward_fill, nearest_above
from crimpstat.operators.keys import join_on
from crimpstat.profile import SIDE_MARKER_TYPE
from crimpstat.session import new_output_dir
from crimpstat.sinks.tables import write_and_read

#: Cells written on an order's first row and left blank below it.
HEADER_COLUMNS = ("order_id", "line", "started_at")
TYPED_MAIN_COLUMNS = (
    "source_id", "row_seq", "order_id", "line", "started_at", "wire_type", "contact", "machine",
    "cross_section", "lsl", "usl", "h_pull", "h_micro", "h_visual", "n_readings",
)
FILLED_MAIN_COLUMNS = (
    "source_id", "row_seq", "order_id", "line", "started_at", "day", "iso_year", "iso_week",
    "wire_type", "contact", "machine", "cross_section", "lsl", "usl", "h_pull", "h_micro",
    "h_visual", "n_readings",
)
TYPED_PREASSEMBLY_COLUMNS = (
    "source_id", "row_seq", "order_id", "started_at", "day", "iso_year", "iso_week", "wire_type",
    "contact", "cross_section", "lsl", "usl", "h_pull", "h_micro", "h_visual", "n_readings",
)


def typed_cells(skip=()) -> list:
    """Every main-log column cleaned and typed, but for those in ``skip``."""
    numbers = ("lsl", "usl", "h_pull", "h_micro", "h_visual")
    texts = ("order_id", "line", "wire_type", "contact", "machine", "cross_section")
    cells = {**{c: clean(c) for c in texts}, "started_at": parse_time("started_at"), **{c: num(c) for c in numbers}}
    return ["source_id", "row_seq", *[cells[c].alias(c) for c in TYPED_MAIN_COLUMNS if c in cells and c not in skip]]


def typed_main_log(raw: DataFrame, *more: str) -> DataFrame:
    """Every main-log cell cleaned and typed; nothing filled or dropped."""
    return raw.select(*typed_cells(), *more).withColumn("n_readings", reading_count())


def _carried_line(df: DataFrame) -> DataFrame:
    """The canonical line in a struct that is null for empty cells only.

    A written line is carried down even if it has no canonical name (only separators).
    """
    named = with_canonical_line(df, "line", "__name", SPC)
    return named.withColumn("line", F.when(F.col("line").isNotNull(), F.struct(F.col("__name").alias("name")))).drop("__name")


def filled_main_log(raw: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Control-chart view: order, line and time carried down each sheet."""
    dealt = by_sheet_bucket(raw, bucket_rows=bucket_rows)
    filled = forward_fill(_carried_line(typed_main_log(dealt, BUCKET)), HEADER_COLUMNS,
                          bucket_rows=bucket_rows, unshuffled=_carried_line(typed_main_log(raw)))
    return (filled.withColumn("line", F.col("line.name"))
            .withColumns(calendar_columns("started_at"))
            .select(*FILLED_MAIN_COLUMNS))


def sheets_with_line(raw: DataFrame, line: str) -> DataFrame:
    """All rows of the sheets that name ``line`` at all; no other sheet can have a row on it."""
    named = with_canonical_line(raw.select("source_id", "line").filter(F.col("line").isNotNull()), "line", "__name", SPC)
    return join_on(raw, named.filter(F.col("__name") == line).select("source_id").distinct(), ["source_id"], "left_semi")


def blocked_main_log(raw: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Filled rows of charted orders with their cable-side ``block``.

    Only rows with a header cell or a side marker are typed, filled, numbered and
    written; every row then looks up the nearest of them above it.
    """
    spark = raw.sparkSession
    out = new_output_dir(spark, "sheet_headers")
    written = write_and_read(spark, _carried_line(raw.filter(
        F.coalesce(*HEADER_COLUMNS).isNotNull() | F.col("wire_type").contains(SIDE_MARKER_TYPE)).select(
        *typed_cells(skip=TYPED_MAIN_COLUMNS[7:]))), f"{out}/cells")
    headers = forward_fill(written, HEADER_COLUMNS, bucket_rows=bucket_rows).withColumn("line", F.col("line.name"))
    headers = write_and_read(spark, headers, f"{out}/headers")
    states = write_and_read(spark, with_blocks(headers, bucket_rows=bucket_rows).select(
        "source_id", "row_seq", *HEADER_COLUMNS, "block"), f"{out}/blocks")
    # Typed before the rows are dealt out: numbers are smaller than their text, and each cell is read once.
    typed = raw.select(*typed_cells(skip=HEADER_COLUMNS))
    rows = nearest_above(typed, states, [*HEADER_COLUMNS, "block"], bucket_rows=bucket_rows).filter(on_charted_line())
    return (rows.withColumn("n_readings", reading_count())
            .withColumns(calendar_columns("started_at"))
            .select(*FILLED_MAIN_COLUMNS, "block"))


def preassembly_rows(raw: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Typed, filled pre-assembly rows plus the booking form of the contact."""
    def typed(df: DataFrame, *more) -> DataFrame:
        return df.select(
            "source_id", "row_seq", *more,
            clean("order_id").alias("order_id"),
            parse_time("started_at").alias("started_at"),
            clean("wire_type").alias("wire_type"),
            clean("contact").alias("contact"),
            clean("cross_section").alias("cross_section"),
            num("lsl").alias("lsl"),
            num("usl").alias("usl"),
            num("h_pull").alias("h_pull"),
            num("h_micro").alias("h_micro"),
            num("h_visual").alias("h_visual"),
            booking_contact("contact").alias("booking_contact"),
        ).withColumn("n_readings", reading_count())

    filled = forward_fill(typed(by_sheet_bucket(raw, bucket_rows=bucket_rows), BUCKET), ["order_id", "started_at"],
                          bucket_rows=bucket_rows, unshuffled=typed(raw))
    return filled.withColumns(calendar_columns("started_at"))


def typed_preassembly_log(raw: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Pre-assembly cells typed; order and time carried down each sheet."""
    return preassembly_rows(raw, bucket_rows).select(*TYPED_PREASSEMBLY_COLUMNS)
