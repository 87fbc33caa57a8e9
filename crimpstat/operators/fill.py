"""Values carried down a sheet, cut so that one long sheet never lands in one task.

A plain ``last(x, ignorenulls).over(partitionBy(source).orderBy(row))`` puts a
whole sheet into one task. Both functions here cut sheets into buckets of
consecutive ``row_seq`` values, work inside buckets, and open each bucket with
what the buckets above it end with. Those endings come from a partial aggregate
over the few columns concerned, so the rows themselves are shuffled once and
never written.

``forward_fill`` fills the gaps of columns, each on its own. ``nearest_above``
looks up the nearest row of another, usually much shorter, table at or above
each row. The results equal a single window over the whole sheet for every
bucket size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimpstat.operators.keys import join_on

DEFAULT_BUCKET_ROWS = 1 << 16
BUCKET = "__fill_bucket"
STATE = "__state_above"


def _bucket(order: str, bucket_rows: int) -> Column:
    return F.floor(F.col(order) / F.lit(bucket_rows)).alias(BUCKET)


def by_sheet_bucket(raw: DataFrame, order: str = "row_seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Deal raw rows out as the fill needs them, so that typing their cells runs in parallel too."""
    return raw.select("*", _bucket(order, bucket_rows)).repartition("source_id", BUCKET)


def _from_above(endings: DataFrame, group: list[str], cols: list[str]) -> DataFrame:
    """Per bucket the last known values of the buckets above it; one row per bucket is small."""
    above = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return endings.select(*group, BUCKET, *[F.last(c, ignorenulls=True).over(above).alias(c) for c in cols])


def forward_fill(df: DataFrame, cols, group=("source_id",), order: str = "row_seq",
                 bucket_rows: int = DEFAULT_BUCKET_ROWS, unshuffled: DataFrame | None = None) -> DataFrame:
    """Replace nulls in ``cols`` by the nearest earlier non-null value of the same group.

    Each column is filled on its own; rows before a group's first value stay null.
    ``order`` must be unique within a group and group keys must be non-null.

    Rows dealt out by :func:`by_sheet_bucket` are not shuffled again. Pass the
    same rows as they were before as ``unshuffled``: bucket endings are then
    added up where the rows are read, from the filled columns alone.
    """
    cols, group = list(cols), list(group)
    dealt = df if BUCKET in df.columns else df.select("*", _bucket(order, bucket_rows))
    read = df if unshuffled is None else unshuffled
    endings = (read.select(*group, order, *cols, _bucket(order, bucket_rows)).groupBy(*group, BUCKET)
               .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]))
    opening = _from_above(endings, group, cols).withColumnsRenamed({c: f"__above_{c}" for c in cols})

    so_far = Window.partitionBy(*group, BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = dealt.select(*[F.last(c, ignorenulls=True).over(so_far).alias(c) if c in cols else c
                           for c in dealt.columns])
    return join_on(local, opening, [*group, BUCKET], "left").select(
        *[F.coalesce(c, f"__above_{c}").alias(c) if c in cols else c for c in df.columns if c != BUCKET])


def nearest_above(rows: DataFrame, states: DataFrame, cols, group=("source_id",), order: str = "row_seq",
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Give each row the values ``cols`` of the nearest row of ``states`` at or above it.

    The rows of ``states`` open ranges of sheet rows, each ending where the next
    begins; a state counts as a whole, with its nulls. Rows above a group's first
    state get nulls. Columns of ``rows`` named in ``cols`` are replaced.
    """
    cols, group = list(cols), list(group)
    bucket = _bucket(order, bucket_rows)
    known = states.select(*group, order, bucket, F.struct(*cols).alias(STATE))
    endings = (rows.select(*group, bucket).distinct()
               .unionByName(known.groupBy(*group, BUCKET).agg(F.max_by(STATE, order).alias(STATE)),
                            allowMissingColumns=True)
               .groupBy(*group, BUCKET).agg(F.first(STATE, ignorenulls=True).alias(STATE)))
    opening = _from_above(endings, group, [STATE]).where(F.col(STATE).isNotNull())

    kept = rows.select(*[c for c in rows.columns if c not in cols], bucket, F.lit(True).alias("__is_row"))
    placed = kept.unionByName(known, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    # A bucket's opening state has no sheet row and sorts first; a state sorts before the row it stands on.
    so_far = Window.partitionBy(*group, BUCKET).orderBy(
        F.col(order).asc_nulls_first(), F.col("__is_row").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = placed.withColumn(STATE, F.last(STATE, ignorenulls=True).over(so_far)).where("__is_row")
    return found.select(*[c for c in rows.columns if c not in cols], *[F.col(STATE)[c].alias(c) for c in cols])
