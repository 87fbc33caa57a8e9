"""Bucketed fill, positions and look-back windows equal their plain single-pass versions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from crimpstat.operators.blocks import with_blocks
from crimpstat.operators.fill import by_sheet_bucket, forward_fill, nearest_above
from crimpstat.operators.sequence import lookback, sequence_positions
from crimpstat.operators.signals import indexed_points
from crimpstat.plans.logs import previous_value, running_max_before


def random_sheet(seed, sources=3, rows=60):
    rnd = random.Random(seed)
    out = []
    for s in range(sources):
        seq = 0
        for _ in range(rnd.randint(0, rows)):
            seq += rnd.randint(1, 4)   # gaps where blank rows were
            a = rnd.choice([None, None, None, f"o{rnd.randint(0, 5)}"])
            b = rnd.choice([None, None, rnd.randint(0, 9)])
            out.append((f"s{s}", seq, a, b))
    return out


def naive_fill(rows):
    last = {}
    out = {}
    for src, seq, a, b in sorted(rows, key=lambda r: (r[0], r[1])):
        la, lb = last.get(src, (None, None))
        la = a if a is not None else la
        lb = b if b is not None else lb
        last[src] = (la, lb)
        out[(src, seq)] = (la, lb)
    return out


def test_forward_fill_matches_naive(spark):
    for seed in range(4):
        rows = random_sheet(seed)
        df = spark.createDataFrame(rows, "source_id string, row_seq long, a string, b int")
        for bucket in (1, 3, 7, 1000):
            got = {(r.source_id, r.row_seq): (r.a, r.b)
                   for r in forward_fill(df, ["a", "b"], bucket_rows=bucket).collect()}
            assert got == naive_fill(rows), (seed, bucket)
            dealt = forward_fill(by_sheet_bucket(df, bucket_rows=bucket), ["a", "b"], unshuffled=df, bucket_rows=bucket)
            assert {(r.source_id, r.row_seq): (r.a, r.b) for r in dealt.collect()} == naive_fill(rows)


def test_nearest_above_matches_naive(spark):
    for seed in range(3):
        rows = random_sheet(seed)
        # States stand on rows of the sheet, between them and above a sheet's first row; values may be null.
        states = [(src, seq + random.Random(seq).choice([0, 0, -1]), a, b) for src, seq, a, b in rows[::5]]
        states = list({s[:2]: s for s in states}.values())
        want = {}
        for src, seq, *_ in rows:
            above = [s for s in states if s[0] == src and s[1] <= seq]
            want[src, seq] = max(above, key=lambda s: s[1])[2:] if above else (None, None)
        df = spark.createDataFrame(rows, "source_id string, row_seq long, a string, b int").withColumn("c", F.col("b"))
        table = spark.createDataFrame(states, "source_id string, row_seq long, a string, b int")
        for bucket in (1, 7, 1000):
            found = nearest_above(df, table, ["a", "b"], bucket_rows=bucket).collect()
            assert len(found) == len(rows)
            assert {(r.source_id, r.row_seq): (r.a, r.b) for r in found} == want, (seed, bucket)


def test_running_max_and_previous(spark):
    rows = random_sheet(11)
    df = spark.createDataFrame(rows, "source_id string, row_seq long, a string, b int")
    w = Window.partitionBy("source_id").orderBy("row_seq")
    want_max = {(r.source_id, r.row_seq): r.m for r in df.select(
        "source_id", "row_seq",
        F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m")).collect()}
    want_prev = {(r.source_id, r.row_seq): r.p for r in df.select(
        "source_id", "row_seq", F.lag("a").over(w).alias("p")).collect()}
    for bucket in (1, 4, 1000):
        got_max = {(r.source_id, r.row_seq): r.m
                   for r in running_max_before(df, "b", "m", bucket_rows=bucket).collect()}
        got_prev = {(r.source_id, r.row_seq): r.p
                    for r in previous_value(df, "a", "p", bucket_rows=bucket).collect()}
        assert got_max == want_max
        assert got_prev == want_prev


def test_positions_and_lookback(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), rnd.randint(0, 40), i, rnd.choice([0, 1]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, tie int, flag int")
    w = Window.partitionBy("k").orderBy("t", "tie")
    want = {r.tie: (r.idx, r.c3, r.c8) for r in df.select(
        "tie", (F.row_number().over(w) - 1).alias("idx"),
        F.sum("flag").over(w.rowsBetween(-2, 0)).alias("c3"),
        F.sum("flag").over(w.rowsBetween(-7, 0)).alias("c8")).collect()}
    for bucket_div in (1, 5, 100):
        pos = sequence_positions(df, ["k"], ["t", "tie"], F.floor(F.col("t") / bucket_div),
                                 null_safe=["k"])
        for chunk in (8, 13, 1 << 16):
            got_df = lookback(pos, ["k"], "idx", 7, {
                "c3": lambda fr: F.sum("flag").over(fr(3)),
                "c8": lambda fr: F.sum("flag").over(fr(8))}, chunk=chunk)
            got = {r.tie: (r.idx, r.c3, r.c8) for r in got_df.collect()}
            assert got == want, (bucket_div, chunk)


def naive_rolling_cpk(rows, window, d2):
    """Plain per-series loop: Cpk over the last ``window`` points of each point."""
    by_series = {}
    for r in rows:
        by_series.setdefault(r[:4], []).append(r)
    out = {}
    for key, pts in by_series.items():
        pts.sort(key=lambda r: r[4])
        for i, p in enumerate(pts):
            win = pts[max(0, i - window + 1):i + 1]
            center = sum(q[5] for q in win) / len(win)
            rbar = sum(q[6] for q in win) / len(win)
            lsls = [q[7] for q in win if q[7] is not None]
            usls = [q[8] for q in win if q[8] is not None]
            sigma = rbar / d2[p[9]]
            cpk = None
            if len(win) == window and lsls and usls and sigma > 0:
                lsl, usl = sum(lsls) / len(lsls), sum(usls) / len(usls)
                cpk = min(usl - center, center - lsl) / (3 * sigma)
            out[key + (p[4],)] = (len(win), cpk)
    return out


def test_rolling_capability_matches_naive(spark):
    from crimpstat.operators.limits import rolling_capability
    from crimpstat.profile import CHART_CONSTANTS

    rnd = random.Random(7)
    rows = []
    # Series keys include nulls, which are values of their own.
    for key in [("1", 1, "PP", "6"), ("1", None, "PE", None), (None, 2, None, "0.5")]:
        n_used = rnd.choice([2, 3, 5])
        for i in range(rnd.randint(3, 40)):
            r = rnd.choice([0.0, 0.01, 0.02, 0.05])
            lsl = rnd.choice([None, 1.40, 1.45])
            usl = rnd.choice([None, 1.60, 1.65])
            rows.append((*key, i, round(rnd.uniform(1.45, 1.6), 3), r, lsl, usl, n_used))
    schema = ("line string, block int, wire_type string, cross_section string, idx long, "
              "xbar double, r double, lsl double, usl double, n_used int")
    df = spark.createDataFrame(rows, schema)
    d2 = {n: v[3] for n, v in CHART_CONSTANTS.items()}
    want = naive_rolling_cpk(rows, 5, d2)
    for chunk in (6, 8, 1 << 16):
        got = {(r.line, r.block, r.wire_type, r.cross_section, r.idx): (r.window_points, r.roll_cpk)
               for r in rolling_capability(df, 5, chunk=chunk).collect()}
        assert set(got) == set(want)
        for k, (n, cpk) in want.items():
            assert got[k][0] == n
            assert (cpk is None and got[k][1] is None) or abs(got[k][1] - cpk) < 1e-9


def test_sides_keep_their_number_also_without_a_contact(spark):
    rows = [(1, "DC", "K0"), (2, "CP", "K9"), (3, "CP", None), (4, "DC", "K0"), (5, "CP", "K1"), (6, "CP", None), (7, "CP", "K9")]
    headers = spark.createDataFrame([("s", seq, "o", "1", kind, contact) for seq, kind, contact in rows],
                                    "source_id string, row_seq long, order_id string, line string, wire_type string, contact string")
    found = {r.row_seq: r.block for r in with_blocks(headers, bucket_rows=3).collect()}
    assert found == {1: None, 2: 1, 3: 2, 4: 2, 5: 3, 6: 2, 7: 1}


def test_points_are_counted_by_day(spark, capsys):
    """Opening rows by the hour were nearly a third as many as the points themselves."""
    points = spark.createDataFrame(
        [("1", 1, "PE", "6", dt.datetime(2026, 3, 2, hour), "main", "s", hour, 1.0, 0.1) for hour in (9, 7, 8)],
        "line string, block int, wire_type string, cross_section string, started_at timestamp_ntz, origin string, "
        "source_id string, first_seq long, xbar double, r double")
    limits = spark.createDataFrame([("1", 1, "PE", "6", 1.0, 1.1, 0.9, 0.3)],
                                   "line string, block int, wire_type string, cross_section string, center double, "
                                   "ucl_x double, lcl_x double, ucl_r double")
    indexed = indexed_points(points, limits)
    assert {r.first_seq: r.idx for r in indexed.collect()} == {7: 0, 8: 1, 9: 2}
    capsys.readouterr()
    indexed.explain("simple")
    assert "hour(" not in capsys.readouterr().out
