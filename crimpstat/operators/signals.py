"""Run-rule signals of X-bar chart points (Western Electric rules).

Every point gets its series' limits and its 0-based position ``idx`` in time
order (start time, origin, source, first row: a total order). With
``d = xbar - center`` and ``s3 = ucl_x - center`` (the sigma of subgroup means
times three), all comparisons are strict on values rounded to 9 decimals, so
summation-order noise cannot raise a signal:

* beyond_3sigma: ``|d| > s3``
* two_of_three:  from idx 2, 2 of the last 3 points above ``+2 s1`` or below ``-2 s1``
* four_of_five:  from idx 4, 4 of the last 5 beyond ``s1`` on one side
* run_of_eight:  from idx 7, the last 8 all above or all below the center

The reported signal is the first rule that holds, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimpstat.functions.labels import severity
from crimpstat.operators.keys import join_on
from crimpstat.operators.sequence import DEFAULT_CHUNK, lookback, sequence_positions
from crimpstat.operators.subgroups import SERIES
from crimpstat.profile import COMPARE_DECIMALS

TIME_ORDER = ("started_at", "origin", "source_id", "first_seq")
RULES = ("beyond_3sigma", "two_of_three", "four_of_five", "run_of_eight")


def _r(c: F.Column) -> F.Column:
    return F.round(c, COMPARE_DECIMALS)


def deviation_columns() -> dict:
    """Rounded d, s1, 2 s1, 3 s1 and s3 of a point joined to its limits."""
    half = F.col("ucl_x") - F.col("center")
    s1 = half / 3
    return {
        "__d": _r(F.col("xbar") - F.col("center")),
        "__s1": _r(s1),
        "__s2": _r(s1 * 2),
        "__s3x": _r(s1 * 3),
        "__s3": _r(half),
    }


def indexed_points(points: DataFrame, limits: DataFrame, keys=SERIES,
                   limit_columns=("center", "ucl_x", "lcl_x", "ucl_r"), how: str = "inner") -> DataFrame:
    """Points with their series' limits and 0-based time position ``idx``.

    With ``how="left"``, points of a series without limits are kept with null limits.
    """
    keys = list(keys)
    lim = limits.select(*keys, *limit_columns)
    joined = join_on(points, lim, keys, how, null_safe=keys)
    return sequence_positions(joined, keys, TIME_ORDER, F.to_date("started_at"), "idx",
                              null_safe=keys)


def beyond_3sigma() -> F.Column:
    return F.abs(F.col("__d")) > F.col("__s3")


def range_breach() -> F.Column:
    return _r(F.col("r")) > _r(F.col("ucl_r"))


def rule_flags(indexed: DataFrame, keys=SERIES, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add the four rule flags (independent booleans) and ``range_breach``."""
    keys = list(keys)
    dev = indexed.withColumns(deviation_columns())
    d, s2, s1 = F.col("__d"), F.col("__s2"), F.col("__s1")

    conds = {
        "__up2": d > s2, "__dn2": d < -s2,
        "__up1": d > s1, "__dn1": d < -s1,
        "__pos": d > 0, "__neg": d < 0,
    }
    dev = dev.withColumns({k: v.cast("int") for k, v in conds.items()})
    windows = {
        "__c_up2": lambda fr: F.sum("__up2").over(fr(3)),
        "__c_dn2": lambda fr: F.sum("__dn2").over(fr(3)),
        "__c_up1": lambda fr: F.sum("__up1").over(fr(5)),
        "__c_dn1": lambda fr: F.sum("__dn1").over(fr(5)),
        "__c_pos": lambda fr: F.sum("__pos").over(fr(8)),
        "__c_neg": lambda fr: F.sum("__neg").over(fr(8)),
    }
    win = lookback(dev, keys, "idx", 7, windows, chunk=chunk)
    idx = F.col("idx")
    flags = win.withColumns({
        "beyond_3sigma": beyond_3sigma(),
        "two_of_three": (idx >= 2) & ((F.col("__c_up2") >= 2) | (F.col("__c_dn2") >= 2)),
        "four_of_five": (idx >= 4) & ((F.col("__c_up1") >= 4) | (F.col("__c_dn1") >= 4)),
        "run_of_eight": (idx >= 7) & ((F.col("__c_pos") == 8) | (F.col("__c_neg") == 8)),
        "range_breach": range_breach(),
    })
    return flags


def first_signal() -> F.Column:
    expr = None
    for rule in RULES:
        expr = F.when(F.col(rule), F.lit(rule)) if expr is None else expr.when(F.col(rule), F.lit(rule))
    return expr.otherwise(F.lit("none"))


def signals(points: DataFrame, limits: DataFrame, keys=SERIES,
            chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Points with limits, idx, all rule flags, ``signal``, ``severity`` and ``range_breach``."""
    flagged = rule_flags(indexed_points(points, limits, keys), keys, chunk)
    return flagged.withColumn("signal", first_signal()).withColumn("severity", severity("signal"))


def zones(flagged: DataFrame) -> DataFrame:
    """Sigma zone (C, B, A, beyond) and side of each point; needs the ``__d`` columns."""
    d = F.abs(F.col("__d"))
    zone = (F.when(d <= F.col("__s1"), "C").when(d <= F.col("__s2"), "B")
            .when(d <= F.col("__s3x"), "A").otherwise("beyond"))
    side = F.when(F.col("__d") > 0, "upper").when(F.col("__d") < 0, "lower").otherwise("center")
    return flagged.withColumn("zone", zone).withColumn("side", side)


def drop_work_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])
