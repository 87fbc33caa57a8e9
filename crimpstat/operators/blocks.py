"""Cable-side blocks of main-log rows.

Within an order (source, order, line) rows typed exactly ``CP`` mark a cable
side. The distinct marker contacts are numbered 1, 2, ... by their first
marker row, so a returning contact keeps its number (markers A, B, A give
blocks 1, 2, 1). Every row takes the number of the nearest marker at or above
it; rows above the first marker get none; an order without markers is all
block 1. An order that returns later in the sheet continues the same state.

A row's order and side can only change where the sheet has a header cell or a
marker. So the numbering works on those rows alone; each opens a range of
sheet rows, and all other rows look up the range they lie in. A very long
order is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimpstat.operators.fill import DEFAULT_BUCKET_ROWS, forward_fill
from crimpstat.operators.keys import join_on
from crimpstat.profile import CHARTED_LINES, SIDE_MARKER_TYPE

GROUP = ("source_id", "order_id", "line")


def on_charted_line(lines=CHARTED_LINES) -> F.Column:
    """Rows on a charted line with a known order."""
    return F.col("line").isin(*lines) & F.col("order_id").isNotNull()


def with_blocks(headers: DataFrame, marker: str = SIDE_MARKER_TYPE,
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``block`` (int) to filled header and marker rows; null where the order or line is unknown."""
    group = list(GROUP)
    known = headers.filter(F.col("order_id").isNotNull() & F.col("line").isNotNull())
    is_marker = F.col("wire_type") == F.lit(marker)
    firsts = (known.filter(is_marker)
              .groupBy(*group, "contact").agg(F.min("row_seq").alias("first_seq")))
    # A side's number is its contact's place in this list. In a struct, a missing contact is found like any other.
    sides = firsts.groupBy(*group).agg(F.sort_array(F.collect_list(
        F.struct("first_seq", F.struct("contact").alias("side"))))["side"].alias("sides"))

    with_sides = join_on(known, sides, group, "left")
    marked = with_sides.select(
        *headers.columns,
        F.col("sides").isNotNull().alias("__has_marker"),
        F.when(is_marker, F.array_position("sides", F.struct("contact"))).cast("int").alias("block"),
    )
    filled = forward_fill(marked, ["block"], group=group, bucket_rows=bucket_rows)
    return filled.select(*headers.columns, F.coalesce(
        F.col("block"), F.when(~F.col("__has_marker"), F.lit(1))).cast("int").alias("block")).unionByName(
        headers.filter(F.col("order_id").isNull() | F.col("line").isNull()), allowMissingColumns=True)
