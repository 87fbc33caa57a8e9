"""Judge finished control-chart points as they arrive, against fixed limits.

The run rules look back over seven points, so the state of a series is its last
seven points and their positions, however long its history is. A micro-batch
reads only its own points and that state. Both the signals and the state are
written per batch id: a repeated or restarted batch replaces what it wrote.

Points of a series must arrive in time order. One that is not later than the
newest point seen before is reported as ``late``: it is judged on its own
(``beyond_3sigma`` and ``range_breach``), has no position, and changes no other
signal. For logs whose late rows must revise earlier signals, see ``spc_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crimpstat.operators import signals as sig
from crimpstat.operators.keys import join_on
from crimpstat.operators.sequence import DEFAULT_CHUNK, sequence_positions
from crimpstat.operators.subgroups import SERIES

LOOK_BACK = 7
LIMITS = ("center", "ucl_x", "lcl_x", "ucl_r")
FLAGS = ("signal", "severity", "range_breach")


def _in_series(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    return join_on(left, right, list(SERIES), how, null_safe=SERIES)


def _labelled(flagged: DataFrame, signal: F.Column) -> DataFrame:
    """Signal and severity, null for series without limits."""
    known = F.col("center").isNotNull()
    return flagged.withColumn("signal", F.when(known, signal)).withColumn("severity", F.when(known, sig.severity("signal")))


def judge_new_points(new: DataFrame, recent: DataFrame, limits: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Signals of ``new`` points, given the ``recent`` ones of each series with their ``idx``.

    The recent points are returned too, marked by ``carried``, so that the next
    state can be taken from the result. Series without limits have null signals.
    """
    order = F.struct(*sig.TIME_ORDER)
    seen = recent.groupBy(*SERIES).agg(F.max(order).alias("__newest"), F.min("idx").alias("__first"))
    placed = _in_series(new.withColumn("carried", F.lit(False)), seen).withColumn(
        "late", F.coalesce(order <= F.col("__newest"), F.lit(False)))
    carried = _in_series(recent.drop("idx").withColumn("carried", F.lit(True)), seen).withColumn("late", F.lit(False))
    running = sequence_positions(placed.where("not late").unionByName(carried), SERIES, sig.TIME_ORDER,
                                 F.to_date("started_at"), "idx", null_safe=SERIES)
    running = running.withColumn("idx", F.col("idx") + F.coalesce("__first", F.lit(0)))
    lim = limits.select(*SERIES, *LIMITS)
    in_order = _labelled(sig.rule_flags(_in_series(running, lim), chunk=chunk), sig.first_signal())
    alone = (_in_series(placed.where("late"), lim).withColumns(sig.deviation_columns())
             .withColumn("idx", F.lit(None).cast("long")).withColumn("range_breach", sig.range_breach()))
    alone = _labelled(alone, F.when(sig.beyond_3sigma(), "beyond_3sigma").otherwise("none"))
    columns = [*new.columns, "idx", "late", "carried", *LIMITS, *FLAGS]
    return in_order.select(columns).unionByName(alone.select(columns))


def last_points(judged: DataFrame) -> DataFrame:
    """The last points of every series that later run rules can reach back to."""
    newest = judged.groupBy(*SERIES).agg(F.max("idx").alias("__last"))
    return _in_series(judged.where("idx is not null"), newest, "inner").where(F.col("idx") > F.col("__last") - LOOK_BACK)


def start_point_monitor(spark: SparkSession, points_dir: str, schema, limits: DataFrame, state_dir: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Judge the points in new Parquet files of ``points_dir`` and stop at the end of the input.

    Started again with the same ``state_dir``, it goes on where it stopped.
    ``limits`` must be a written table that stays as it is.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state = session.createDataFrame([], batch.schema).withColumn("idx", F.lit(0).cast("long"))
        if batch_id:
            state = session.read.schema(state.schema).parquet(f"{state_dir}/recent/{batch_id - 1}")
        judged = judge_new_points(batch, state, limits)
        path = f"{state_dir}/judged/batch={batch_id}"
        judged.write.mode("overwrite").parquet(path)
        judged = session.read.schema(judged.schema).parquet(path)
        last_points(judged).select(state.columns).write.mode("overwrite").parquet(f"{state_dir}/recent/{batch_id}")

    return (reader.parquet(points_dir).writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())


def read_judged_points(spark: SparkSession, state_dir: str) -> DataFrame:
    """All points judged so far, one row for each that arrived."""
    return spark.read.parquet(f"{state_dir}/judged").where("not carried").drop("carried", "batch")
