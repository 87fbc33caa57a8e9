"""Classification and presentation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimpstat.profile import (
    CAPABILITY_BELOW, CAPABILITY_CLASSES, LINE_DISPLAY_NAMES, OTHER_SIDE_PREFIX, SIDE_NAMES,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capability_class(cpk) -> Column:
    """Capability class of an unrounded Cpk; null stays null."""
    c = _col(cpk)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for bound, name in CAPABILITY_CLASSES:
        expr = expr.when(c >= bound, F.lit(name))
    return expr.otherwise(F.lit(CAPABILITY_BELOW))


def severity(signal) -> Column:
    """in_control for no signal, out_of_control beyond 3 sigma, else warning."""
    s = _col(signal)
    return (F.when(s == "none", "in_control")
            .when(s == "beyond_3sigma", "out_of_control")
            .otherwise("warning"))


def round_half_even(x, places: int) -> Column:
    """Scale by 10^places, round to the nearest integer with ties to even, unscale."""
    scale = float(10 ** places)
    return F.rint(_col(x) * scale) / scale


def line_display_name(line) -> Column:
    c = _col(line)
    mapping = F.create_map(*[F.lit(v) for kv in LINE_DISPLAY_NAMES.items() for v in kv])
    return F.coalesce(F.try_element_at(mapping, c), c)


def side_name(block) -> Column:
    b = _col(block)
    expr = F.when(b.isNull(), F.lit(None).cast("string"))
    for n, name in SIDE_NAMES.items():
        expr = expr.when(b == n, F.lit(name))
    return expr.otherwise(F.concat(F.lit(OTHER_SIDE_PREFIX), b.cast("string")))
