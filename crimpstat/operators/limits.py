"""Control limits and process capability per series.

One partial aggregate per series: center = mean X-bar, R-bar = mean R, the
modal subgroup size (smallest on ties) clamped to 2..5 picks the chart
constants, tolerances are the means of the subgroups' non-null values.
Cp and Cpk exist only with both tolerances and a positive sigma estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimpstat.functions.labels import capability_class
from crimpstat.operators.sequence import DEFAULT_CHUNK, lookback
from crimpstat.operators.subgroups import SERIES
from crimpstat.profile import CHART_CONSTANTS, MAX_CHART_N, MIN_CHART_N

#: What limits average over the points.
SUMMED = ("xbar", "r", "lsl", "usl")
LIMIT_COLUMNS = (
    "line", "block", "wire_type", "cross_section", "n_subgroups", "n_used", "center", "rbar",
    "ucl_x", "lcl_x", "ucl_r", "lcl_r", "lsl", "usl", "sigma_hat", "cp", "cpk", "capability",
)


def _constant(n_used: F.Column, position: int) -> F.Column:
    pairs = []
    for n, values in CHART_CONSTANTS.items():
        pairs += [F.lit(n), F.lit(values[position])]
    return F.element_at(F.create_map(*pairs), n_used)


def limits_from_points(points: DataFrame, keys=SERIES) -> DataFrame:
    """Limits of every group of points given by ``keys`` (nulls are values)."""
    agg = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_subgroups"),
        F.mode("n", deterministic=True).alias("n_mode"),
        F.avg("xbar").alias("center"),
        F.avg("r").alias("rbar"),
        F.avg("lsl").alias("lsl"),
        F.avg("usl").alias("usl"),
    )
    return limits_from_means(agg, keys)


def daily_summaries(points: DataFrame, keys=SERIES) -> DataFrame:
    """Totals of the points of each series, day and subgroup size.

    They add up: limits of any range of days follow from them without the
    points, and the summaries of new points can simply be stored beside the old ones.
    """
    return points.groupBy(*keys, F.to_date("started_at").alias("day"), "n").agg(
        F.count(F.lit(1)).alias("points"),
        *[F.sum(c).alias(f"{c}_sum") for c in SUMMED],
        *[F.count(c).alias(f"{c}_points") for c in SUMMED],
    )


def limits_from_summaries(summaries: DataFrame, keys=SERIES) -> DataFrame:
    """The same limits as :func:`limits_from_points` gives for the summarised points."""
    totals = ["points", *[f"{c}_{part}" for c in SUMMED for part in ("sum", "points")]]
    sizes = summaries.groupBy(*keys, "n").agg(*[F.sum(c).alias(c) for c in totals])
    agg = sizes.groupBy(*keys).agg(
        F.sum("points").alias("n_subgroups"),
        F.max_by("n", F.struct("points", -F.col("n"))).alias("n_mode"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_points")).alias(c) for c in SUMMED],
    )
    return limits_from_means(agg.withColumnsRenamed({"xbar": "center", "r": "rbar"}), keys)


def limits_between(summaries: DataFrame, points: DataFrame, since, until, keys=SERIES) -> DataFrame:
    """Limits of the points with ``since <= started_at < until`` (None: open).

    Whole days come from their summaries. Only the points of a day that the
    range cuts through are read.
    """
    day, time = F.col("day"), F.col("started_at")
    whole, cut = F.lit(True), F.lit(False)
    inside = F.lit(True)
    if since is not None:
        first = since.date() + dt.timedelta(days=since.time() > dt.time())
        whole, inside = whole & (day >= F.lit(first)), inside & (time >= F.lit(since).cast("timestamp_ntz"))
        cut = cut | (time < F.lit(first).cast("timestamp_ntz"))
    if until is not None:
        whole, inside = whole & (day < F.lit(until.date())), inside & (time < F.lit(until).cast("timestamp_ntz"))
        cut = cut | (time >= F.lit(until.date()).cast("timestamp_ntz"))
    edges = daily_summaries(points.filter(inside & cut), keys)
    return limits_from_summaries(summaries.filter(whole).unionByName(edges), keys)


def limits_from_means(agg: DataFrame, keys) -> DataFrame:
    """Limits and capability from mean X-bar, R and tolerances and the most frequent subgroup size."""
    n_used = F.least(F.greatest(F.col("n_mode"), F.lit(MIN_CHART_N)), F.lit(MAX_CHART_N)).cast("int")
    a2, d3, d4, d2 = (_constant(F.col("n_used"), i) for i in range(4))
    out = agg.withColumn("n_used", n_used).withColumns({
        "ucl_x": F.col("center") + a2 * F.col("rbar"),
        "lcl_x": F.col("center") - a2 * F.col("rbar"),
        "ucl_r": d4 * F.col("rbar"),
        "lcl_r": d3 * F.col("rbar"),
        "sigma_hat": F.col("rbar") / d2,
    })
    ok = F.col("lsl").isNotNull() & F.col("usl").isNotNull() & (F.col("sigma_hat") > 0)
    out = out.withColumns({
        "cp": F.when(ok, (F.col("usl") - F.col("lsl")) / (F.col("sigma_hat") * 6)),
        "cpk": F.when(ok, F.least(F.col("usl") - F.col("center"), F.col("center") - F.col("lsl"))
                      / (F.col("sigma_hat") * 3)),
    })
    out = out.withColumn("capability", capability_class("cpk"))
    return out.select(*keys, *[c for c in LIMIT_COLUMNS if c not in SERIES])


ROLLING_COLUMNS = (
    "window_points", "roll_center", "roll_rbar", "roll_sigma", "roll_cpk", "roll_capability",
)


def rolling_capability(indexed: DataFrame, window: int, keys=SERIES,
                       chunk: int | None = None) -> DataFrame:
    """Capability of every point over the last ``window`` points of its series.

    ``indexed`` holds points with their 0-based time position ``idx`` and the
    series' chart size ``n_used``. Center, R-bar and tolerances are means over
    the window; Cpk is reported only once the window is full, with both
    tolerances and a positive sigma estimate. The windows run chunked with a
    halo, so a series holding most points is still spread over many tasks.
    """
    if window < 2:
        raise ValueError("a capability window needs at least two points")
    columns = {
        "window_points": lambda fr: F.count(F.lit(1)).over(fr(window)),
        "roll_center": lambda fr: F.avg("xbar").over(fr(window)),
        "roll_rbar": lambda fr: F.avg("r").over(fr(window)),
        "__roll_lsl": lambda fr: F.avg("lsl").over(fr(window)),
        "__roll_usl": lambda fr: F.avg("usl").over(fr(window)),
    }
    rolled = lookback(indexed, keys, "idx", window - 1, columns, chunk or DEFAULT_CHUNK)
    d2 = _constant(F.col("n_used"), 3)
    rolled = rolled.withColumn("roll_sigma", F.col("roll_rbar") / d2)
    ok = ((F.col("window_points") == window) & F.col("__roll_lsl").isNotNull()
          & F.col("__roll_usl").isNotNull() & (F.col("roll_sigma") > 0))
    cpk = F.least(F.col("__roll_usl") - F.col("roll_center"), F.col("roll_center") - F.col("__roll_lsl")) \
        / (F.col("roll_sigma") * 3)
    rolled = rolled.withColumn("roll_cpk", F.when(ok, cpk))
    return rolled.withColumn("roll_capability", capability_class("roll_cpk")) \
        .drop("__roll_lsl", "__roll_usl")
