"""Job output tables.

Jobs write each output once as Parquet and hand later steps the written table,
which cuts the lineage (a lost executor recomputes from the table, not from
the raw sheets) and lets several outputs share one computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.functions.calendar import month_text


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` and return the written table with the same columns, without looking into its files."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_by_month(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in folders by the month of ``started_at``, so that readers of a period skip all others.

    The returned table has the month as a column. The days of a month spread over several files.
    """
    dated = df.withColumn("month", month_text("started_at"))
    return write_and_read(spark, dated.repartition("month", F.to_date("started_at")), path, ["month"])
