"""The ERP booking CSV.

One file: UTF-8 with a byte-order mark, ``;`` separated, header
``PN;Sztuki;Linie``, rows by pieces descending, an empty field for a missing
contact, quotes only around fields holding ``;``, a quote or a line break
(quotes inside are doubled), no index column.

The booking list has one row per part number, so it is bounded by the part
catalogue, not by the log; a single output task is its natural shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.profile import BOOKING_CSV_HEADER

BOM = "﻿"


def write_booking_csv(booking: DataFrame, path: str, header=BOOKING_CSV_HEADER) -> str:
    """Write ``contact, pieces, lines`` as the booking CSV folder holding one part file."""
    names = [BOM + header[0], *header[1:]]
    ordered = booking.select(
        F.col("contact").alias(names[0]),
        F.col("pieces").alias(names[1]),
        F.col("lines").alias(names[2]),
    ).repartition(1).sortWithinPartitions(F.col(names[1]).desc())
    (ordered.write.mode("overwrite")
     .option("sep", ";").option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("emptyValue", "").option("quoteAll", False)
     .csv(path))
    return path


def read_booking_csv(spark: SparkSession, path: str, header=BOOKING_CSV_HEADER) -> DataFrame:
    """Read a booking CSV back as ``contact, pieces, lines``."""
    df = (spark.read.option("sep", ";").option("header", True).option("encoding", "UTF-8")
          .option("quote", '"').option("escape", '"').option("multiLine", True).csv(path))
    first = df.columns[0]
    return df.select(
        F.col(f"`{first}`").alias("contact"),
        F.col(header[1]).cast("long").alias("pieces"),
        F.col(header[2]).alias("lines"),
    )
