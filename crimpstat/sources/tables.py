"""Raw tables with their fixed schemas.

Log cells are raw text exactly as typed; only ``source_id`` and ``row_seq``
(the sheet row) are typed. Reading selects the named columns so Parquet prunes
everything else (the free-text ``remarks`` column is never read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN_LOG_COLUMNS = (
    "order_id", "line", "started_at", "wire_type", "contact", "machine", "cross_section",
    "lsl", "usl", "h_pull", "h_micro", "h_visual",
)
PREASSEMBLY_LOG_COLUMNS = (
    "order_id", "started_at", "wire_type", "contact", "cross_section",
    "lsl", "usl", "h_pull", "h_micro", "h_visual",
)
WORKBOOK_COLUMNS = ("source_id", "file_name", "uploaded_at", "sheets", "byte_size", "uploaded_by")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _log(df: DataFrame, columns) -> DataFrame:
    return df.select(
        F.col("source_id").cast("string").alias("source_id"),
        F.col("row_seq").cast("long").alias("row_seq"),
        *[F.col(c).cast("string").alias(c) for c in columns],
    )


def main_log_frame(df: DataFrame) -> DataFrame:
    """Project any frame holding main-log cells onto the main-log schema."""
    return _log(df, MAIN_LOG_COLUMNS)


def preassembly_log_frame(df: DataFrame) -> DataFrame:
    """Project any frame holding pre-assembly cells onto the pre-assembly schema."""
    return _log(df, PREASSEMBLY_LOG_COLUMNS)


def read_main_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_log_frame(spark.read.parquet(table_path(data_dir, "inspection_log")))


def read_preassembly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return preassembly_log_frame(spark.read.parquet(table_path(data_dir, "preassembly_log")))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload listing with repeated identical rows counted once."""
    df = spark.read.parquet(table_path(data_dir, "workbooks"))
    return df.select(
        "source_id", "file_name",
        F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
        "sheets", "byte_size", "uploaded_by",
    ).dropDuplicates()


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "sheet_rows"))
    return df.select("source_id", "sheet", F.col("row_seq").cast("long").alias("row_seq"), "cells")
