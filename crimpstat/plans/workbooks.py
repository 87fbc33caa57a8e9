"""From workbook files to orders and control charts in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.operators import accounting as acc
from crimpstat.operators.keys import join_on
from crimpstat.operators.limits import LIMIT_COLUMNS
from crimpstat.operators.subgroups import SERIES
from crimpstat.operators.typed import preassembly_rows
from crimpstat.plans.accounting import run_sample_accounting
from crimpstat.plans.ingest import IngestTables, run_sheet_ingest
from crimpstat.plans.spc import SIGNAL_COLUMNS, run_spc
from crimpstat.profile import MAIN_SHEET, PREASSEMBLY_SHEET
from crimpstat.session import new_output_dir
from crimpstat.sinks.tables import write_and_read
from crimpstat.sources.sheets import SHEET_KEY
from crimpstat.sources.tables import main_log_frame, preassembly_log_frame, table_path
from crimpstat.sources.workbook_files import decode_files, whole_files
from crimpstat.sources.workbook_source import scan_folder

ORDER_COLUMNS = ("origin", *acc.ORDER_COLUMNS)
CHART_COLUMNS = ("origin", "source_id", "first_seq", "line", "block", "wire_type", "cross_section", "order_id", "started_at",
                 "idx", "xbar", "r", "center", "ucl_x", "lcl_x", "ucl_r", "signal", "severity", "range_breach", "cpk",
                 "capability")


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "workbook_files")).select("path", "content")


def run_file_ingest(spark: SparkSession, files: DataFrame, out_dir: str) -> IngestTables:
    """Decode workbook files and load their sheets; writes a status per file and per sheet, and the log rows."""
    return _load_sheets(spark, decode_files(files, out_dir, (MAIN_SHEET, PREASSEMBLY_SHEET)), out_dir)


def run_folder_ingest(spark: SparkSession, folder: str, out_dir: str) -> IngestTables:
    """As :func:`run_file_ingest`, but reading the files below ``folder`` where they lie, however large."""
    return _load_sheets(spark, whole_files(scan_folder(spark, folder, (MAIN_SHEET, PREASSEMBLY_SHEET)), out_dir), out_dir)


def _load_sheets(spark: SparkSession, decoded: tuple[DataFrame, DataFrame], out_dir: str) -> IngestTables:
    cells, status = decoded
    return run_sheet_ingest(spark, cells.drop("file_name"), status.select("source_id"), out_dir)


def workbook_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell rows of all sheets of all stored workbook files."""
    return decode_files(read_files(spark, data_dir), new_output_dir(spark, "workbook_decode"))[0]


def workbook_files_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-accounting orders of both sheets of all stored workbook files."""
    out = new_output_dir(spark, "workbook_orders")
    rows = run_file_ingest(spark, read_files(spark, data_dir), out).rows
    main = run_sample_accounting(spark, main_log_frame(rows.filter(F.col("sheet") == MAIN_SHEET)), f"{out}/main").orders
    pre = acc.preassembly_orders(preassembly_rows(preassembly_log_frame(rows.filter(F.col("sheet") == PREASSEMBLY_SHEET))))
    both = main.withColumn("origin", F.lit("main")).select(*ORDER_COLUMNS).unionByName(
        pre.withColumn("origin", F.lit("preassembly")).select(*ORDER_COLUMNS))
    return write_and_read(spark, both, f"{out}/orders")


def workbook_files_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every control-chart point of all stored workbook files with its series' limits, capability and signal."""
    out = new_output_dir(spark, "workbook_signals")
    tables = run_file_ingest(spark, read_files(spark, data_dir), out)
    ready = tables.status.filter("spc_ready").select(*SHEET_KEY)
    rows = join_on(tables.rows, ready, SHEET_KEY, "left_semi")
    spc = run_spc(spark, main_log_frame(rows.filter(F.col("sheet") == MAIN_SHEET)),
                  preassembly_log_frame(rows.filter(F.col("sheet") == PREASSEMBLY_SHEET)), out)
    own = [c for c in CHART_COLUMNS if c in LIMIT_COLUMNS and c not in SIGNAL_COLUMNS]
    limits = spc.limits.select(*[F.col(c).alias(f"__{c}") for c in SERIES], *own)
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in SERIES]
    return spc.signals.join(limits, same, "left").select(*CHART_COLUMNS)
