"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimpstat.llm.common import saved


def connected(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (u, v); root is the least node it is connected to.

    Repeats two steps until no edge changes: link a node's larger neighbours,
    then its smaller ones, to the least of them. Each step is a minimum per
    node joined back, so a node with very many neighbours needs no list of them.
    """
    edges = saved(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return edges.groupBy("u").agg(F.min("v").alias("root")).select(F.col("u").alias("node"), "root").unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
