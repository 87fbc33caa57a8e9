"""Reading tables, written intermediate tables, and splits shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.session import new_output_dir
from crimpstat.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


#: Lets Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and return the written table.

    Later steps then read the same rows even if an executor is lost, and the
    work before this point runs once however many steps follow. Nothing needs
    the shuffle files of the write any more, so they don't stay on disk.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


#: Rows up to which a lookup table is sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def lookup(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if a count shows that it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Names a row by its id and text, as ids alone may be null or repeat."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def without(docs: DataFrame, rejected: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in the only column of ``rejected``."""
    keys = saved(rejected.toDF("_rejected").distinct(), "rejected")
    return docs.join(lookup(keys), row_key(doc_id, text) == F.col("_rejected"), "left_anti")


def held_out(doc_id: Column, parts: int) -> Column:
    """True for the documents a model must not learn from: crc32 of the id, remainder 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))


def bounded_sample(df: DataFrame, keys: str | list[str], limit: int, by: str | None = None) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``keys``, the same on every run.

    With ``by``, each of its values gets an equal part of the limit, so that
    rare ones are not lost. Where rows must be left out, rows with equal keys
    count once, as a frequent key would otherwise exceed the limit.
    """
    keys = [keys] if isinstance(keys, str) else keys
    sizes = df.groupBy(*[by] if by else []).agg(F.count("*").alias("_rows")).where("_rows > 0")
    sizes = saved(sizes.toDF(*["_by"] * bool(by), "_rows"), "group-sizes")
    total, groups = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.count("*")).first()
    if total <= limit:
        return df
    draw = F.pmod(F.xxhash64(*keys), F.lit(1 << 53)) / float(1 << 53)
    rated = df.join(lookup(sizes), F.col(by).eqNullSafe(F.col("_by"))) if by else df.withColumn("_rows", F.lit(total))
    return (rated.where(draw < limit / groups / F.col("_rows")).withColumn("_key", F.xxhash64(*keys))
            .dropDuplicates(["_key"]).select(df.columns))
