"""Join helpers for keys that may hold nulls (a null key is a value of its own)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner",
            null_safe=()) -> DataFrame:
    """Equi-join on ``keys``; keys listed in ``null_safe`` match null to null.

    Keys are taken from the left side and dropped from the right.
    """
    keys = list(keys)
    null_safe = set(null_safe)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    conds = [
        (F.col(k).eqNullSafe(F.col(f"__r_{k}")) if k in null_safe else F.col(k) == F.col(f"__r_{k}"))
        for k in keys
    ]
    cond = reduce(lambda a, b: a & b, conds)
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])
