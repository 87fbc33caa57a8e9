"""Rankings that avoid a window over every row.

A global ``rank()`` window moves all rows into one task. A competition rank
(1 + number of rows with a strictly larger value) only needs the counts per
distinct value, a far smaller table, which is ranked and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, value: str, out: str = "rank", partition=()) -> DataFrame:
    """Add ``out`` = 1 + number of rows (of the same partition) with a larger ``value``."""
    partition = list(partition)
    counts = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy(*partition).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*partition, value,
                          (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("long").alias(out))
    keys = partition + [value]
    ranks = ranks.withColumnsRenamed({c: f"__k_{c}" for c in keys})
    joined = df.join(ranks, [df[c].eqNullSafe(F.col(f"__k_{c}")) for c in keys], "left")
    return joined.drop(*[f"__k_{c}" for c in keys])
