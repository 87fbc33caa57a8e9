"""Typed logs, line names and row-level audits of the raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimpstat.functions.lines import REPORT, SPC, with_canonical_line
from crimpstat.functions.text import clean, num, parse_time
from crimpstat.operators import typed as typed_ops
from crimpstat.profile import CHARTED_LINES
from crimpstat.session import new_output_dir
from crimpstat.sinks.tables import write_and_read
from crimpstat.sources.tables import read_main_log, read_preassembly_log

QUALITY_FIELDS = ("started_at", "lsl", "usl", "h_pull", "h_micro", "h_visual")


def typed_inspection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every main-log cell cleaned and typed (text, number, time); nothing filled."""
    return typed_ops.typed_main_log(read_main_log(spark, data_dir)) \
        .select(*typed_ops.TYPED_MAIN_COLUMNS)


def filled_inspection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main log with order, line and time carried down each sheet, then lines canonicalised."""
    return typed_ops.filled_main_log(read_main_log(spark, data_dir))


def typed_preassembly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-assembly log typed, with order and time carried down each sheet."""
    return typed_ops.typed_preassembly_log(read_preassembly_log(spark, data_dir))


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_main_log(spark, data_dir).select(F.col("line").alias("raw_line")).distinct()


def line_canonical_spc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line spelling with its control-chart line name."""
    return with_canonical_line(_distinct_lines(spark, data_dir), "raw_line", "line", SPC)


def line_canonical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line spelling with its accounting-report line name."""
    return with_canonical_line(_distinct_lines(spark, data_dir), "raw_line", "line", REPORT)


def line_alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line spellings, their frequency and what both rule variants make of them."""
    usage = read_main_log(spark, data_dir).groupBy(F.col("line").alias("raw_line")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_id").alias("sources"),
    )
    named = with_canonical_line(usage, "raw_line", "report_line", REPORT)
    named = with_canonical_line(named, "raw_line", "spc_line", SPC)
    return named.select(
        "raw_line", "rows", "sources", "report_line", "spc_line",
        F.coalesce(F.col("spc_line").isin(*CHARTED_LINES), F.lit(False)).alias("charted"),
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows holding a present but unreadable time, tolerance or reading."""
    bad = {}
    for f in QUALITY_FIELDS:
        typed = parse_time(f) if f == "started_at" else num(f)
        bad[f] = clean(f).isNotNull() & typed.isNull()
    fields = F.array_compact(F.array(*[F.when(bad[f], F.lit(f)) for f in QUALITY_FIELDS]))
    # Raw texts of the bad cells; built from (is_bad, text) pairs so null-free.
    pairs = F.array(*[F.struct(bad[f].alias("bad"), F.col(f).alias("text")) for f in QUALITY_FIELDS])
    values = F.transform(F.filter(pairs, lambda p: p["bad"]), lambda p: p["text"])
    return raw.select("source_id", "row_seq", fields.alias("bad_fields"),
                      values.alias("bad_values")).filter(F.size("bad_fields") > 0)


def row_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-log rows with unreadable cells, written to a quarantine table for correction."""
    out = quarantine_rows(read_main_log(spark, data_dir))
    return write_and_read(spark, out, new_output_dir(spark, "row_quality_quarantine"))


def late_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose own start time is earlier than a time written above them in the sheet."""
    typed = read_main_log(spark, data_dir).select(
        "source_id", "row_seq", clean("order_id").alias("order_id"),
        parse_time("started_at").alias("started_at")).filter(F.col("started_at").isNotNull())
    prior = running_max_before(typed, "started_at", "prior_max")
    late = prior.filter(F.col("started_at") < F.col("prior_max"))
    # Wall-clock difference of zone-less times: independent of the session time zone.
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("prior_max")) / F.lit(3.6e9)
    return late.select("source_id", "row_seq", "order_id", "started_at", "prior_max",
                       lag_hours.alias("lag_hours"))


def running_max_before(df: DataFrame, value: str, out: str, group=("source_id",),
                       order: str = "row_seq", bucket_rows: int = 1 << 16) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows of the group (bucketed, skew-safe)."""
    group = list(group)
    b = df.withColumn("__b", F.floor(F.col(order) / F.lit(bucket_rows)))
    w_local = Window.partitionBy(*group, "__b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("__local", F.max(value).over(w_local))
    tails = b.groupBy(*group, "__b").agg(F.max(value).alias("__bmax"))
    w_carry = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*group, "__b", F.max("__bmax").over(w_carry).alias("__carry"))
    joined = local.join(carry, group + ["__b"], "left")
    return joined.withColumn(out, F.greatest("__local", "__carry")).drop("__b", "__local", "__carry")


def returning_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reappear in a sheet after other orders (two or more runs)."""
    filled = typed_ops.filled_main_log(read_main_log(spark, data_dir))
    rows = filled.filter(F.col("order_id").isNotNull()).select("source_id", "row_seq", "order_id", "line")
    # A run starts where the previous row holding an order has another order.
    prev = previous_value(rows, "order_id", "__prev")
    starts = prev.withColumn("__start", (F.col("__prev").isNull()
                                         | (F.col("__prev") != F.col("order_id"))).cast("int"))
    agg = starts.groupBy("source_id", "order_id").agg(
        F.sum("__start").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
        F.min("row_seq").alias("first_row_seq"),
        F.max("row_seq").alias("last_row_seq"),
        F.array_sort(F.collect_set("line")).alias("lines"),
    )
    return agg.filter(F.col("runs") >= 2)


def previous_value(df: DataFrame, value: str, out: str, group=("source_id",),
                   order: str = "row_seq", bucket_rows: int = 1 << 16) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the group (bucketed, skew-safe)."""
    group = list(group)
    b = df.withColumn("__b", F.floor(F.col(order) / F.lit(bucket_rows)))
    w = Window.partitionBy(*group, "__b").orderBy(order)
    local = b.withColumn("__local", F.lag(value).over(w))
    tails = b.groupBy(*group, "__b").agg(F.max_by(value, order).alias("__last"))
    w_carry = Window.partitionBy(*group).orderBy("__b")
    carry = tails.select(*group, "__b", F.lag("__last").over(w_carry).alias("__carry"))
    first_in_bucket = F.col(order) == F.min(order).over(Window.partitionBy(*group, "__b"))
    joined = local.withColumn("__first", first_in_bucket).join(carry, group + ["__b"], "left")
    val = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__local"))
    return joined.withColumn(out, val).drop("__b", "__local", "__carry", "__first")
