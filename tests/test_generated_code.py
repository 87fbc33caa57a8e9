"""The code Spark generates for the rows of a log must stay small enough for the JVM to compile."""

from __future__ import annotations

import re

from crimpstat.plans.spc import main_points
from crimpstat.sources.tables import read_main_log

#: The JVM only interprets methods of more bytes than this, which is many times slower.
LARGEST_COMPILED_METHOD = 8000


def test_chart_points_run_as_compiled_code(spark, small_dir, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        main_points(read_main_log(spark, small_dir)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LARGEST_COMPILED_METHOD
