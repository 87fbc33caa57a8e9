"""Lists of what to follow up on the shop floor, from the latest upload of every workbook file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.functions.text import READING_COLUMNS
from crimpstat.operators import accounting as acc
from crimpstat.operators.typed import filled_main_log, typed_preassembly_log
from crimpstat.plans.upload_booking import without_superseded
from crimpstat.profile import PREASSEMBLY_LINE
from crimpstat.sources.tables import read_main_log, read_preassembly_log, read_workbooks


def out_of_tolerance(rows: DataFrame) -> DataFrame:
    """One row per reading below ``lsl`` or above ``usl``; a reading on a limit conforms, a null limit is not tested."""
    readings = rows.select("*", F.explode(F.array(*[
        F.struct(F.lit(c).alias("reading"), F.col(c).alias("value")) for c in READING_COLUMNS])).alias("r"))
    deviation = F.greatest(F.col("lsl") - F.col("r.value"), F.col("r.value") - F.col("usl"))
    return readings.withColumn("deviation", deviation).filter(
        (F.col("r.value") < F.col("lsl")) | (F.col("r.value") > F.col("usl"))).select(
        "source_id", "row_seq", "r.reading", "order_id", "line", "started_at", "wire_type", "contact", "machine",
        "r.value", "lsl", "usl", "deviation")


def nonconforming_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crimp height outside its tolerance, on all lines and both sheets."""
    workbooks = read_workbooks(spark, data_dir)
    main = filled_main_log(without_superseded(read_main_log(spark, data_dir), workbooks))
    pre = typed_preassembly_log(without_superseded(read_preassembly_log(spark, data_dir), workbooks))
    pre = pre.withColumns({"line": F.lit(PREASSEMBLY_LINE), "machine": F.lit(PREASSEMBLY_LINE)})
    columns = ["origin", *out_of_tolerance(main).columns]
    return out_of_tolerance(main).withColumn("origin", F.lit("main")).select(*columns).unionByName(
        out_of_tolerance(pre).withColumn("origin", F.lit("preassembly")).select(*columns))


def missed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts entered for an order but never measured in it."""
    current = without_superseded(read_main_log(spark, data_dir), read_workbooks(spark, data_dir))
    return acc.unmeasured_contacts(acc.accounting_rows(current))
