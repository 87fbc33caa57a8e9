"""Upload-aware accounting: latest snapshots, per-file upserts and restartable batches.

Workbooks are uploaded repeatedly; a later snapshot of a file repeats the rows
of the earlier one. These jobs keep the accounting free of double counts:

* ``latest_snapshot_sources``: the latest upload of every file name.
* ``latest_snapshot_accounting``: orders of those uploads only.
* ``orders_snapshot_upsert``: one orders table per file, merged upload by
  upload in upload order (later upload wins per key, missing keys stay).
* ``incremental_accounting_restart``: accounting in batches of whole sources
  with a done-manifest per batch, so a stopped run resumes without losing or
  repeating a workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from crimpstat.operators import accounting as acc
from crimpstat.operators.keys import join_on
from crimpstat.plans.accounting import accounting_tables
from crimpstat.session import new_output_dir
from crimpstat.sinks.tables import write_and_read, write_table
from crimpstat.sources.tables import read_main_log, read_workbooks

UPSERT_KEY = ("file_name", "order_id", "line")
UPSERT_COLUMNS = ("file_name", "order_id", "line", "source_id", "started_at", "contacts", "pieces")


def latest_sources(workbooks: DataFrame) -> DataFrame:
    """Per file name: the latest upload (ties: greatest id), its time, upload count, the rest."""
    latest = F.max(F.struct("uploaded_at", "source_id"))
    agg = workbooks.groupBy("file_name").agg(
        latest.alias("__latest"),
        F.count_distinct("source_id").alias("uploads"),
        F.collect_set("source_id").alias("__all"),
    )
    chosen = F.col("__latest.source_id")
    return agg.select(
        "file_name", chosen.alias("source_id"), F.col("__latest.uploaded_at").alias("uploaded_at"),
        "uploads", F.array_sort(F.array_remove(F.col("__all"), chosen)).alias("superseded"))


def latest_snapshot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest upload of each workbook file."""
    return latest_sources(read_workbooks(spark, data_dir))


def latest_snapshot_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the latest snapshot of every file (unlisted sources kept, without a file name)."""
    workbooks = read_workbooks(spark, data_dir)
    files = workbooks.groupBy("source_id").agg(F.min("file_name").alias("file_name"))
    latest = latest_sources(workbooks).select(F.col("source_id").alias("__latest"), "file_name")
    superseded = join_on(files, latest, ["file_name"]).filter(F.col("source_id") != F.col("__latest"))
    current = join_on(read_main_log(spark, data_dir), superseded.select("source_id"), ["source_id"], "left_anti")
    return join_on(accounting_tables(current).orders, files, ["source_id"], "left").select(
        "file_name", *acc.ORDER_COLUMNS)


def in_upload_batches(uploads: DataFrame, batches: int) -> DataFrame:
    """Add ``batch``: consecutive ranges of upload time with about equally many uploads each.

    Uploads of one moment share a batch; those without a time come last, in a batch of their own.
    """
    cuts = uploads.agg(F.percentile_approx(
        "uploaded_at", [k / batches for k in range(1, batches + 1)]).alias("__cuts"))
    before = F.size(F.filter("__cuts", lambda cut: cut < F.col("uploaded_at")))
    return uploads.join(F.broadcast(cuts)).withColumn(
        "batch", F.when(F.col("uploaded_at").isNull(), batches).otherwise(before)).drop("__cuts")


def _batches(df: DataFrame) -> list[int]:
    return sorted(r["batch"] for r in df.select("batch").distinct().collect())


# ---------------------------------------------------------------- upsert per file

def merge_uploads(target: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Merge upload rows into the target: per key the row of the latest upload wins.

    Rows carry ``uploaded_at``. The merge is associative, commutative and
    idempotent, so merging a batch of uploads at once equals applying them one
    by one in upload order, and re-applying an upload changes nothing.
    """
    both = uploads if target is None else target.unionByName(uploads)
    win = both.groupBy(*UPSERT_KEY).agg(
        F.max(F.struct("uploaded_at", "source_id", "started_at", "contacts", "pieces")).alias("w"))
    return win.select(*UPSERT_KEY, F.col("w.uploaded_at").alias("uploaded_at"),
                      F.col("w.source_id").alias("source_id"),
                      F.col("w.started_at").alias("started_at"),
                      F.col("w.contacts").alias("contacts"), F.col("w.pieces").alias("pieces"))


def upload_orders(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Orders of every listed upload that has main-log rows, with its file, time and batch."""
    listing = read_workbooks(spark, data_dir).groupBy("source_id").agg(
        F.min("file_name").alias("file_name"), F.min("uploaded_at").alias("uploaded_at"))
    orders = accounting_tables(read_main_log(spark, data_dir)).orders
    return join_on(orders, in_upload_batches(listing, batches), ["source_id"], "inner").select(
        "file_name", "order_id", "line", "source_id", "started_at", "contacts", "pieces",
        "uploaded_at", "batch")


def orders_snapshot_upsert(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Per-file orders table maintained by merging uploads in upload order, batch by batch.

    Each batch of consecutive uploads is merged into the previous version of the
    target, which is written as a new version; the last version is returned.
    """
    out = new_output_dir(spark, "orders_upsert")
    staged = write_and_read(spark, upload_orders(spark, data_dir, batches), f"{out}/upload_orders")
    target = None
    for batch in _batches(staged):
        merged = merge_uploads(target, staged.filter(F.col("batch") == batch).drop("batch"))
        target = write_and_read(spark, merged, f"{out}/target/v{batch}")
    if target is None:
        target = merge_uploads(None, staged.drop("batch"))
    return target.select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- restartable batches

def _read_done(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The done-manifest table (batch, source_id), or None before the first batch."""
    try:
        return spark.read.parquet(f"{state_dir}/done")
    except AnalysisException:
        return None


def pending_sources(raw_main: DataFrame, workbooks: DataFrame, done: DataFrame | None) -> DataFrame:
    """Sources of the log that no recorded batch holds, with their latest upload time (null if unlisted)."""
    sources = raw_main.select("source_id").distinct()
    if done is not None:
        sources = join_on(sources, done.select("source_id"), ["source_id"], "left_anti")
    latest = workbooks.groupBy("source_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    return join_on(sources, latest, ["source_id"], "left")


def run_incremental_accounting(spark: SparkSession, raw_main: DataFrame, workbooks: DataFrame,
                               state_dir: str, batches: int = 4, max_batches: int | None = None) -> int:
    """Account new sources in a few batches by upload time; returns the number of batches run.

    The new sources are cut into at most ``batches`` batches (one more for
    unlisted ones), however many there are. A batch's orders are written to
    ``orders/batch=<id>`` (overwritten on a retry) and only then are its
    sources recorded in ``done/batch=<id>``; readers use recorded batches only,
    so a stop between the two steps loses nothing and counts nothing twice. A
    rerun with no new sources runs no batch.

    The log is read once a run, however many batches there are: what the
    accounting needs of the new rows is first laid out by batch.
    """
    done = _read_done(spark, state_dir)
    next_id = 0 if done is None else done.agg(F.max("batch")).first()[0] + 1
    pending = write_and_read(spark, in_upload_batches(pending_sources(raw_main, workbooks, done), batches),
                             f"{new_output_dir(spark, 'pending_sources')}/sources")
    todo = _batches(pending)[:max_batches]
    if not todo:
        return 0
    new_rows = join_on(raw_main.select(*acc.LOG_COLUMNS), pending.filter(F.col("batch").isin(todo)).select("source_id", "batch"),
                       ["source_id"])
    laid_out = write_and_read(spark, new_rows, f"{new_output_dir(spark, 'pending_rows')}/rows", ["batch"])
    for batch_id, batch in enumerate(todo, start=next_id):
        rows = laid_out.filter(F.col("batch") == batch).drop("batch")
        write_table(accounting_tables(rows).orders, f"{state_dir}/orders/batch={batch_id}")
        write_table(pending.filter(F.col("batch") == batch).select("source_id"), f"{state_dir}/done/batch={batch_id}")
    return len(todo)


def read_incremental_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Orders of all recorded batches."""
    done = _read_done(spark, state_dir)
    if done is None:
        return spark.createDataFrame([], ORDERS_SCHEMA)
    orders = spark.read.parquet(f"{state_dir}/orders")
    return join_on(orders, done.select("batch").distinct(), ["batch"], "left_semi").select(*acc.ORDER_COLUMNS)


ORDERS_SCHEMA = ("source_id string, order_id string, line string, started_at timestamp_ntz, "
                 "day date, contacts long, sets long, pieces long")


def incremental_accounting_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders built by restartable batches: a run stopped after one batch, resumed, then rerun."""
    state = new_output_dir(spark, "incremental_accounting")
    raw = read_main_log(spark, data_dir)
    workbooks = read_workbooks(spark, data_dir)
    run_incremental_accounting(spark, raw, workbooks, state, max_batches=1)
    run_incremental_accounting(spark, raw, workbooks, state)
    run_incremental_accounting(spark, raw, workbooks, state)
    return read_incremental_orders(spark, state)
