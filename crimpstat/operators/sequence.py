"""Positions and look-back windows along long ordered series.

A control-chart series can hold a large share of all points, so neither the
point index nor the run-rule windows may sort a whole series in one task.

``sequence_positions`` numbers points 0, 1, ... in a total order. Points are
cut into coarse buckets that are monotone in the order (days of the start
time); bucket sizes are counted with a partial aggregate, prefix-summed on
that small table, and each bucket is then numbered on its own.

``lookback`` evaluates windows of the last ``width + 1`` points. The index
is cut into chunks; the last ``width`` points of each chunk are copied into
the next one as a halo, so every window is complete inside one chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def sequence_positions(df: DataFrame, keys, order_cols, bucket: F.Column,
                       out: str = "idx", null_safe=()) -> DataFrame:
    """Add ``out`` = 0-based position within ``keys`` ordered by ``order_cols``.

    ``bucket`` must be non-decreasing in that order.
    """
    keys = list(keys)
    b = df.withColumn("__seq_bucket", bucket)
    for key in {*keys, "__seq_bucket"} - set(null_safe):
        b = b.filter(F.col(key).isNotNull())
    counts = b.groupBy(*keys, "__seq_bucket").agg(F.count(F.lit(1)).alias("__seq_n"))
    w_prev = (Window.partitionBy(*keys).orderBy("__seq_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, "__seq_bucket",
                            F.coalesce(F.sum("__seq_n").over(w_prev), F.lit(0)).alias("__seq_off"))
    # Each bucket is opened by a row with the number of points before it, which saves a join of all points.
    placed = b.unionByName(offsets, allowMissingColumns=True)
    # The bucket stands first, as it tells most points apart at once when they are sorted.
    w_in = (Window.partitionBy("__seq_bucket", *keys).orderBy(F.col("__seq_off").isNull(), *order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pos = F.sum(F.coalesce("__seq_off", F.lit(1))).over(w_in) - 1
    return (placed.withColumn(out, pos.cast("long")).filter(F.col("__seq_off").isNull())
            .drop("__seq_bucket", "__seq_off"))


def lookback(df: DataFrame, keys, idx: str, width: int, columns: dict,
             chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add window columns over the current and previous ``width`` points.

    ``columns`` maps an output name to a function ``f(frame) -> Column`` where
    ``frame(k)`` is the window of the last ``k`` points (k <= width + 1).
    """
    if width >= chunk:
        raise ValueError("chunk must be larger than the look-back width")
    keys = list(keys)
    c = F.floor(F.col(idx) / F.lit(chunk))
    in_halo = (F.col(idx) % F.lit(chunk)) >= F.lit(chunk - width)
    copies = F.when(in_halo, F.array(c, c + 1)).otherwise(F.array(c))
    spread = df.select("*", F.posexplode(copies).alias("__halo", "__chunk"))

    base = Window.partitionBy(*keys, "__chunk").orderBy(idx)

    def frame(k: int) -> Window:
        return base.rowsBetween(-(k - 1), Window.currentRow)

    out = spread.withColumns({name: f(frame) for name, f in columns.items()})
    return out.filter(F.col("__halo") == 0).drop("__halo", "__chunk")
