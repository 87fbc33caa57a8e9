"""Tables that become visible together.

A report has many tables. They are written into a folder of their own, which no
reader looks into until one last row in the manifest names it. A job that stops
half-way leaves the version before it in place; a rerun publishes a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.sinks.tables import write_and_read

MANIFEST = "version string, published_at timestamp, tables array<string>"


class Publication:
    """``with Publication(spark, folder) as report: report.write("orders", orders)``"""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.version = spark, folder.rstrip("/"), uuid.uuid4().hex
        self.tables: list[str] = []

    def __enter__(self) -> Publication:
        return self

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this version and return it as written."""
        self.tables.append(name)
        return write_and_read(self.spark, df, f"{self.folder}/{self.version}/{name}")

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            # One row is one file, which appears as a whole.
            self.spark.range(1, numPartitions=1).select(
                F.lit(self.version).alias("version"), F.current_timestamp().alias("published_at"),
                F.array(*[F.lit(t) for t in self.tables]).alias("tables"),
            ).write.mode("append").parquet(f"{self.folder}/manifest")


def published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables of the latest complete version below ``folder``."""
    folder = folder.rstrip("/")
    latest = (spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
              .orderBy(F.desc("published_at"), F.desc("version")).first())
    return {t: spark.read.parquet(f"{folder}/{latest['version']}/{t}") for t in latest["tables"]}
