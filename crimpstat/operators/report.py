"""Production report tables over orders and samples.

All inputs are already restricted to a period. Totals over a handful of lines
or days use a window over the small aggregate, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimpstat.functions.calendar import month_text
from crimpstat.functions.labels import round_half_even
from crimpstat.operators.ranking import competition_rank


def line_summary(orders: DataFrame, with_rank: bool = True) -> DataFrame:
    """Contacts, sets and pieces per line with the line's share of all pieces (1 place)."""
    agg = orders.groupBy("line").agg(
        F.sum("contacts").cast("long").alias("contacts"),
        F.sum("sets").cast("long").alias("sets"),
        F.sum("pieces").cast("long").alias("pieces"),
    )
    total = F.sum("pieces").over(Window.partitionBy())
    out = agg.withColumn("share_pct", round_half_even(F.col("pieces") * 100.0 / total, 1))
    if with_rank:
        out = competition_rank(out, "pieces")
        return out.select("line", "contacts", "sets", "pieces", "share_pct", "rank")
    return out.select("line", "contacts", "sets", "pieces", "share_pct")


def daily_trend(orders: DataFrame) -> DataFrame:
    """Pieces and orders per order day; days without orders are absent."""
    return orders.groupBy("day").agg(
        F.sum("pieces").cast("long").alias("pieces"),
        F.count(F.lit(1)).alias("orders"),
    )


def trend_stats(trend: DataFrame) -> DataFrame:
    """Mean, maximum and minimum daily pieces over days with data, and their number."""
    return trend.agg(
        F.avg("pieces").alias("mean_pieces"),
        F.max("pieces").cast("long").alias("max_pieces"),
        F.min("pieces").cast("long").alias("min_pieces"),
        F.count(F.lit(1)).alias("days"),
    )


def report_kpis(orders: DataFrame) -> DataFrame:
    """Pieces, sets, contacts (a sum of per-order counts), distinct lines and orders."""
    return orders.agg(
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("long").alias("pieces"),
        F.coalesce(F.sum("sets"), F.lit(0)).cast("long").alias("sets"),
        F.coalesce(F.sum("contacts"), F.lit(0)).cast("long").alias("contacts"),
        F.count_distinct("line").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
    )


def period_totals(orders: DataFrame) -> DataFrame:
    """Pieces, sets and contacts summed over orders (0 when there are none)."""
    return orders.agg(
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("long").alias("pieces"),
        F.coalesce(F.sum("sets"), F.lit(0)).cast("long").alias("sets"),
        F.coalesce(F.sum("contacts"), F.lit(0)).cast("long").alias("contacts"),
    )


def report_domains(orders: DataFrame) -> DataFrame:
    """Lines, months (newest first) and first/last day a report user can choose from."""
    return orders.agg(
        F.array_sort(F.collect_set("line")).alias("lines"),
        F.reverse(F.array_sort(F.collect_set(month_text("started_at")))).alias("months"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_detail(orders: DataFrame) -> DataFrame:
    return orders.select("source_id", "order_id", "line", "day", "contacts", "pieces")


def contact_monthly_usage(samples: DataFrame) -> DataFrame:
    """Pieces, samples and distinct lines per contact and month of the sample's own time."""
    return samples.groupBy("contact", month_text("started_at").alias("month")).agg(
        F.sum("pieces").cast("long").alias("pieces"),
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("line").alias("lines"),
    )


def daily_line_pieces(orders: DataFrame) -> DataFrame:
    return orders.groupBy("day", "line").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("contacts").cast("long").alias("contacts"),
        F.sum("pieces").cast("long").alias("pieces"),
    )


# Shift pattern of the plant: (name, start, end); an end not after the start is on the next day.
DEFAULT_SHIFTS = (("morning", "06:00", "14:00"), ("afternoon", "14:00", "22:00"),
                  ("night", "22:00", "06:00"))


def shift_assignments(orders: DataFrame, shifts=DEFAULT_SHIFTS) -> DataFrame:
    """Each order with every (shift_day, shift) whose window holds its time, edges inclusive.

    An order can only fall in a shift starting on its own day or the day before,
    so each order is checked against at most 2 x len(shifts) candidate windows.
    """
    def minutes(text: str) -> int:
        h, m = text.split(":")
        return int(h) * 60 + int(m)

    cands = []
    for name, start, end in shifts:
        lo, hi = minutes(start), minutes(end)
        length = (hi - lo) if hi > lo else hi + 24 * 60 - lo
        for back in (0, 1):
            cands.append(F.struct(F.lit(name).alias("shift"), F.lit(back).alias("back"),
                                  F.lit(lo).alias("lo"), F.lit(length).alias("length")))
    tod = F.hour("started_at") * 60 + F.minute("started_at") + F.second("started_at") / 60.0
    exploded = orders.filter(F.col("started_at").isNotNull()).select(
        "*", F.explode(F.array(*cands)).alias("__c"))
    # Minutes from the candidate shift's start (on the order's day minus `back` days).
    offset = tod + F.col("__c.back") * 24 * 60 - F.col("__c.lo")
    kept = exploded.filter((offset >= 0) & (offset <= F.col("__c.length")))
    return kept.withColumn("shift_day", F.date_sub(F.to_date("started_at"), F.col("__c.back"))) \
        .withColumn("shift", F.col("__c.shift")).drop("__c")


# Shifts that share no instant: eight hours each, the first from 06:00.
FIRST_SHIFT_HOUR, SHIFT_HOURS = 6, 8
SHIFT_LABELS = ("06-14", "14-22", "22-06")


def in_exclusive_shift(orders: DataFrame) -> DataFrame:
    """Each timed order with its one (shift_day, shift), start included and end excluded."""
    since = F.col("started_at") - F.make_dt_interval(hours=F.lit(FIRST_SHIFT_HOUR))
    number = F.floor(F.hour(since) / SHIFT_HOURS).cast("int") + 1
    return orders.filter(F.col("started_at").isNotNull()).withColumns({
        "shift_day": F.to_date(since),
        "shift": F.element_at(F.array(*[F.lit(x) for x in SHIFT_LABELS]), number)})


def shift_key_figures(orders: DataFrame, preassembly_orders: DataFrame) -> DataFrame:
    """Key figures of every shift with an order of either sheet; a sheet without one counts 0."""
    figures = ("pieces", "sets", "contacts")
    key = ("shift_day", "shift")
    main = in_exclusive_shift(orders).select(*key, "line", *figures)
    pre = in_exclusive_shift(preassembly_orders).select(*key, *[F.col(c).alias(f"pre_{c}") for c in figures])
    both = main.unionByName(pre, allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for f in figures for c in (f, f"pre_{f}")}
    return both.groupBy(*key).agg(
        *[total[c] for c in figures], F.count_distinct("line").alias("lines"),
        *[total[f"pre_{c}"] for c in figures])


def daily_shift_pieces(orders: DataFrame, shifts=DEFAULT_SHIFTS) -> DataFrame:
    """Orders, contacts and pieces per (shift_day, shift)."""
    return shift_assignments(orders, shifts).groupBy("shift_day", "shift").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("contacts").cast("long").alias("contacts"),
        F.sum("pieces").cast("long").alias("pieces"),
    )
