"""Cell typing and line names on hand-built cells, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from crimpstat.functions.labels import capability_class
from crimpstat.functions.lines import REPORT, SPC, with_canonical_line
from crimpstat.functions.text import clean, num, parse_time
from crimpstat.operators.subgroups import main_subgroups


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def lines(spark, values, variant):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["line"] for r in with_canonical_line(df, "v", "line", variant).orderBy("i").collect()]


def test_clean(spark):
    cells = ["  K1 ", "\tK2\xa0", "", "nan", "None", "nan.0", "NaN", None, "a b"]
    assert one_col(spark, cells, clean) == ["K1", "K2", None, None, None, None, "NaN", None, "a b"]


def test_num(spark):
    cells = ["1.25", "1e3", "0", " 1490e-3 ", "-.5", "1,25", "x", "1d", "NaN", "inf", "1.50.2", None, ""]
    assert one_col(spark, cells, num) == [1.25, 1000.0, 0.0, 1.49, -0.5, None, None, None, None,
                                          None, None, None, None]


def test_parse_time(spark):
    cells = ["2026-03-01 10:00:00", "2026-03-01 10:00", "2026-03-01T10:00:00", "2026-03-01",
             "01.03.2026 10:00", "2026-02-30 10:00:00", "2026-03-01 25:00:00", "2026", "46083", None]
    got = one_col(spark, cells, parse_time)
    ten = dt.datetime(2026, 3, 1, 10, 0)
    assert got == [ten, ten, ten, dt.datetime(2026, 3, 1), None, None, None, None, None, None]


def test_line_aliases_spc(spark):
    cells = ["nacs-dc", "nac", "Uni_Inlet", "ccs/d", "HPC 365 uncooled", "hpc2", "preassy gen2",
             "preassy gen.3", "HPC 2.1", "preassy gen3", "1.0", "-", "gmc121", "NaN", " 2", None]
    got = lines(spark, cells, SPC)
    assert got == ["NACS DC", "NACS", "INLET", "CCS D", "HPC UNCOOLED", "HPC 2.0", "PREASSY GEN 2",
                   "PREASSY GEN 3", "HPC 1.0", "PREASSY GEN3", "1 0", None, "GM C121", "NAN", "2",
                   None]


def test_line_aliases_report(spark):
    cells = ["Nacs_dc", "gmc121", "GM-C121", "NaN", "NONE", "`", "1.0"]
    got = lines(spark, cells, REPORT)
    assert got == ["NACS DC", "GMC121", "GM C121", None, None, "`", "1 0"]


def test_capability_class(spark):
    df = spark.createDataFrame([(1.67,), (1.33,), (1.0,), (0.999,), (-0.2,), (None,)], "c double")
    got = [r[0] for r in df.select(capability_class("c")).collect()]
    assert got == ["excellent", "capable", "marginal", "incapable", "incapable", None]


def test_cells_are_read_alike_with_and_without_white_space(spark):
    texts = ["1.5", "-2e3", "2026-03-01 10:00", "nan", "None", "x", "1,5", "µm", "9µ", ""]
    cells = [(pad + t + end, t) for t in texts for pad in ("", " ", " ") for end in ("", "\n", " ")]
    df = spark.createDataFrame(cells, "cell string, bare string")
    for read in (clean, num, parse_time):
        assert df.filter(~read("cell").eqNullSafe(read("bare"))).count() == 0
    got = {r.bare: (r.c, r.n) for r in df.select("bare", clean("cell").alias("c"), num("cell").alias("n")).collect()}
    assert got["-2e3"] == ("-2e3", -2000.0) and got["nan"] == (None, None) and got["1,5"] == ("1,5", None)


def test_points_are_added_up_without_sorting_the_rows(spark):
    rows = spark.range(9).selectExpr(
        "'a' AS source_id", "id AS row_seq", "string(id % 3) AS order_id", "'1' AS line", "1 AS block", "'PP' AS wire_type",
        "'M01' AS machine", "'6' AS cross_section", "timestamp_ntz'2026-03-01' AS started_at",
        *[f"double(id) AS {c}" for c in ("lsl", "usl", "h_pull", "h_micro", "h_visual")], "3 AS n_readings")
    plan = main_subgroups(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
