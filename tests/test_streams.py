"""Late rows and restarts of the streams. The log rows and points are made up for the test."""

import datetime
import random

import pytest
from crimpstat.plans.spc import judge_against
from crimpstat.streaming.point_monitor import read_judged_points, start_point_monitor

TIME = "2026-03-02 10:00:00"


def row(source, seq, order=None, line=None, time=None, wire="PP", contact="K1", readings=("1.5", "1.6", "1.4")):
    return (source, seq, order, line, time, wire, contact, "M01", "0.5", None, None, *readings)


ARRIVALS = [
    [row("00017", 3), row("00017", 1, "100", "1", TIME, "CP", "S1"), row("b", 1, "200", "1", TIME, "CP", "S1"), row("b", 3)],
    [row("b", 2, None, "2", None)],        # moves the row below to another line
    [row("00017", 2, None, "`", None)],    # a line that is not counted takes the order's other row
    [row("00017", 0, "100", "`", None), row("c", 1, "300", "1", TIME, "CP", "S2")],
]


def rows_of(df):
    return sorted(map(str, df.collect()))


POINTS = ("origin string, source_id string, first_seq long, line string, block int, wire_type string, "
          "cross_section string, started_at timestamp_ntz, xbar double, r double")


def point(series, i, xbar, r=0.1):
    start = datetime.datetime(2026, 3, 1) + datetime.timedelta(hours=i // 3)
    return ("main", "a", i, "1", 1, series, None, start, xbar, r)


def test_arriving_points_are_judged_from_the_last_seven(spark, tmp_path):
    draw = random.Random(3)
    limits = spark.createDataFrame([("1", 1, w, None, 1.0, 1.3, 0.7, 0.2) for w in ("PP", "PE")],
                                   "line string, block int, wire_type string, cross_section string, "
                                   "center double, ucl_x double, lcl_x double, ucl_r double")
    # A run on one side of the center spans the arrivals.
    height = lambda i: 1.05 if 14 <= i < 30 else 1 + draw.choice([-0.15, 0.05, 0.12, 0.25, 0.31])
    rows = [point(w, i, height(i), draw.choice([0.1, 0.3]))
            for w in ("PP", "PE", "no limits") for i in range(60)]
    folder, state = str(tmp_path / "points"), str(tmp_path / "state")
    # PE has no points in the second arrival; its state must outlast it.
    arrivals = [[r for r in rows if r[2] < 20], [r for r in rows if 20 <= r[2] < 23 and r[5] != "PE"],
                [r for r in rows if r[2] >= 23 or r[2] >= 20 and r[5] == "PE"]]
    for arrival in arrivals:
        spark.createDataFrame(arrival, POINTS).write.mode("append").parquet(folder)
        start_point_monitor(spark, folder, POINTS, limits, state).awaitTermination()
    got = read_judged_points(spark, state)
    want = judge_against(spark.createDataFrame(rows, POINTS), limits, "2026-03-01 00:00:00")
    columns = ["wire_type", "first_seq", "idx", "center", "signal", "severity", "range_breach"]
    assert rows_of(got.select(columns)) == rows_of(want.select(columns))
    assert {r[0] for r in got.select("signal").distinct().collect()} >= {None, "none", "two_of_three", "run_of_eight"}

    late, last = point("PP", 5, 1.5), point("PP", 60, 1.0)
    spark.createDataFrame([late, last], POINTS).write.mode("append").parquet(folder)
    start_point_monitor(spark, folder, POINTS, limits, state).awaitTermination()
    got = read_judged_points(spark, state)
    assert [(r["first_seq"], r["idx"], r["signal"]) for r in got.where("late").collect()] == [(5, None, "beyond_3sigma")]
    want = judge_against(spark.createDataFrame([*rows, last], POINTS), limits, "2026-03-01 00:00:00")
    assert rows_of(got.where("not late").select(columns)) == rows_of(want.select(columns))
