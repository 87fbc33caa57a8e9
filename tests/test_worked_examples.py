"""Small hand-made logs with worked-out results: accounting, sides, subgroups, limits, rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crimpstat.operators import accounting as acc
from crimpstat.operators import signals as sig
from crimpstat.operators.limits import daily_summaries, limits_between, limits_from_points
from crimpstat.operators.typed import blocked_main_log, preassembly_rows
from crimpstat.plans import spc
from crimpstat.plans.spc import main_points, preassembly_points_of
from crimpstat.sources.tables import main_log_frame, preassembly_log_frame

MAIN_COLUMNS = ("row_seq order_id line started_at wire_type contact machine cross_section "
                "lsl usl h_pull h_micro h_visual").split()
# Made-up main-log rows: sparse headers, a returning order, a junk line, a missing time.
MAIN_ROWS = [
    (1, "A100", "1", "2026-03-02 06:00:00", "PE", "K0", "M1", "6", "3.0", "3.2", "3.10", None, None),
    (2, None, None, None, "CP", "K1", "M1", "0.5", "1.4", "1.6", "1.50", "1.52", "1.48"),
    (3, None, None, None, "L1", "K2", "M1", "6", "3.0", "3.2", "3.10", "3.12", "3.14"),
    (4, None, None, None, "CP", "K3", "M1", "0.5", "1.4", "1.6", None, None, None),
    (5, None, None, None, "L1", "K2", "M1", "6", None, None, "3.05", "3.07", "x"),
    (6, "A100", "1", "2026-03-03 14:00:00", "CP", "K1", "M1", "0.5", "1.3", "1.7", "1.51", "1.49", "1.56"),
    (7, "B200", "hpc-uncooled", "2026-03-03 14:00:00", "DC", "K2", "M2", "50", "8.0", "8.4", "8.2", "8.3", "8.1"),
    (8, "C300", "`", "2026-03-04 08:00:00", "DC", "K9", "M2", "50", None, None, "8.0", None, None),
    (9, "D400", "2", None, "DC", "K4", "M2", "50", None, None, "8.0", None, None),
    (10, "E500", "Nacs_dc", "2026-03-04 22:30:00", "DC", "K4", "M2", "50", None, None, "8.1", None, None),
]


@pytest.fixture()
def main_raw(spark):
    rows = [("wb", *r) for r in MAIN_ROWS]
    schema = "source_id string, row_seq long, " + ", ".join(f"{c} string" for c in MAIN_COLUMNS[1:])
    return main_log_frame(spark.createDataFrame(rows, schema))


def test_accounting(main_raw):
    samples = acc.unique_samples(acc.accounting_rows(main_raw))
    assert sorted(r.row_seq for r in samples.collect()) == [1, 2, 3, 7, 9, 10]
    orders = {r.order_id: (r.line, r.contacts, r.pieces, r.started_at)
              for r in acc.order_rollup(samples).collect()}
    assert orders == {
        "A100": ("1", 3, 9, dt.datetime(2026, 3, 2, 6)),
        "B200": ("HPC UNCOOLED", 1, 3, dt.datetime(2026, 3, 3, 14)),
        "D400": ("2", 1, 3, dt.datetime(2026, 3, 3, 14)),
        "E500": ("NACS DC", 1, 3, dt.datetime(2026, 3, 4, 22, 30)),
    }
    booking = {r.contact: (r.pieces, r.lines, r["rank"]) for r in acc.booking_list(samples).collect()}
    assert booking == {"K2": (6, "1, HPC UNCOOLED", 1), "K4": (6, "2, NACS DC", 1),
                       "K0": (3, "1", 3), "K1": (3, "1", 3)}


def test_blocks_and_subgroups(main_raw):
    blocks = {r.row_seq: r.block for r in blocked_main_log(main_raw).collect()}
    assert blocks == {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 1, 7: 1, 9: 1}
    pts = {(r.order_id, r.block, r.wire_type): r for r in main_points(main_raw).collect()}
    assert set(pts) == {("A100", 1, "CP"), ("A100", 1, "L1"), ("A100", 2, "L1"), ("B200", 1, "DC"),
                        ("D400", 1, "DC")}
    cp = pts[("A100", 1, "CP")]
    assert (cp.n, cp.first_seq, cp.lsl, cp.usl) == (6, 2, 1.4, 1.6)
    assert cp.xbar == pytest.approx(1.51) and cp.r == pytest.approx(0.08)
    l1b2 = pts[("A100", 2, "L1")]
    assert (l1b2.n, l1b2.lsl, l1b2.usl) == (2, None, None) and l1b2.xbar == pytest.approx(3.06)
    d400 = pts[("D400", 1, "DC")]
    assert (d400.n, d400.r, d400.started_at) == (1, 0.0, dt.datetime(2026, 3, 4, 8))
    assert {r.iso_week for r in pts.values()} == {10}


def test_preassembly(spark):
    # Made-up pre-assembly rows: one above the first order, blank contact and type.
    rows = [
        ("wb", 1, None, None, "MOLEX", "K1", "0.5", "1.0", "1.2", "1.10", "1.11", "1.12"),
        ("wb", 2, "G1", "2026-03-02 07:00:00", "MOLEX", "K1", "0.5", "1.0", "1.2", "1.10", "1.12", "1.14"),
        ("wb", 3, None, None, "MOLEX", "K1", "0.5", None, None, None, None, "1.13"),
        ("wb", 4, "G2", "2026-04-01 07:00:00", None, None, "6", None, None, "3.0", "3.1", "3.2"),
        ("wb", 5, None, None, "DC", "K2", "50", None, None, "8.0", "8.1", None),
        ("wb", 6, None, None, "DC", "K2", "50", None, None, None, None, None),
    ]
    schema = ("source_id string, row_seq long, order_id string, started_at string, wire_type string, "
              "contact string, cross_section string, lsl string, usl string, h_pull string, "
              "h_micro string, h_visual string")
    raw = preassembly_log_frame(spark.createDataFrame(rows, schema))
    typed = preassembly_rows(raw)
    orders = {r.order_id: r.pieces for r in acc.preassembly_orders(typed).collect()}
    assert orders == {"G1": 4, "G2": 5}
    booking = {(r.contact, r.wire_type): r.pieces for r in acc.preassembly_booking(typed).collect()}
    assert booking == {("K1", "MOLEX"): 7, ("BRAK_PN", None): 3, ("K2", "DC"): 2}
    pts = {r.first_seq: r for r in preassembly_points_of(raw).collect()}
    assert set(pts) == {2, 4}
    assert pts[2].xbar == pytest.approx(1.12) and pts[2].r == pytest.approx(0.04)
    assert pts[4].wire_type == "BRAK" and pts[4].iso_week == 14


def points_frame(spark, xbars, rs=None, ns=None, lsl=9.0, usl=10.8):
    rs = rs or [0.0] * len(xbars)
    ns = ns or [3] * len(xbars)
    rows = [("main", "wb", i, "1", 1, "CP", "0.5", dt.datetime(2026, 3, 2) + dt.timedelta(hours=i),
             n, x, r, lsl, usl) for i, (x, r, n) in enumerate(zip(xbars, rs, ns))]
    return spark.createDataFrame(rows, "origin string, source_id string, first_seq long, line string, "
                                       "block int, wire_type string, cross_section string, "
                                       "started_at timestamp_ntz, n long, xbar double, r double, "
                                       "lsl double, usl double")


def test_limits_example(spark):
    pts = points_frame(spark, [10.0, 10.2, 9.8, 10.0], [0.2, 0.4, 0.2, 0.4])
    lim = limits_from_points(pts).first()
    assert lim.center == pytest.approx(10.0) and lim.rbar == pytest.approx(0.3)
    assert lim.ucl_x == pytest.approx(10.3069) and lim.lcl_x == pytest.approx(9.6931)
    assert lim.ucl_r == pytest.approx(0.7722) and lim.lcl_r == 0
    assert lim.cp == pytest.approx(1.693, abs=1e-3) and lim.cpk == pytest.approx(1.504889, abs=1e-6)
    assert lim.capability == "capable"


@pytest.mark.parametrize("sizes,used", [((3, 3, 6, 6), 3), ((1, 1, 3), 2), ((6, 6, 3), 5),
                                        ((6, 7, 8, 3, 3), 3)])
def test_modal_size(spark, sizes, used):
    pts = points_frame(spark, [1.0] * len(sizes), ns=list(sizes))
    assert limits_from_points(pts).first().n_used == used


def test_no_capability_without_sigma(spark):
    lim = limits_from_points(points_frame(spark, [1.0, 1.0, 1.0])).first()
    assert lim.cp is None and lim.cpk is None and lim.capability is None


RULE_CASES = [
    ([0, 3, 3.1], {2: "beyond_3sigma"}),
    ([2.5, 2.5, 0], {2: "two_of_three"}),
    ([2.5, -2.5, 0], {}),
    ([2, 2, 2], {}),
    ([-4, -4, 0], {0: "beyond_3sigma", 1: "beyond_3sigma", 2: "two_of_three"}),
    ([1.5, 1.5, 1.5, 1.5, -0.5], {4: "four_of_five"}),
    ([1] * 9, {7: "run_of_eight", 8: "run_of_eight"}),
    ([1, 1, 1, 1, 0, 1, 1, 1, 1], {}),
]


@pytest.mark.parametrize("xbars,expected", RULE_CASES)
def test_run_rules(spark, xbars, expected):
    pts = points_frame(spark, [float(x) for x in xbars])
    limits = spark.createDataFrame([("1", 1, "CP", "0.5", 0.0, 3.0, -3.0, 1.0)],
                                   "line string, block int, wire_type string, cross_section string, "
                                   "center double, ucl_x double, lcl_x double, ucl_r double")
    for chunk in (8, 9, 1 << 16):
        got = {r.idx: r.signal for r in sig.signals(pts, limits, chunk=chunk).collect()}
        want = {i: expected.get(i, "none") for i in range(len(xbars))}
        assert got == want, chunk


def test_limits_from_summaries(spark, main_raw):
    """Summaries of any range of days give the limits that its points give."""
    draw = random.Random(2)
    moment = dt.datetime(2026, 3, 1)
    rows = [(draw.choice(["1", None]), draw.choice([1, 2]), "PP", None, moment + dt.timedelta(hours=draw.randint(0, 200)),
             draw.choice([1, 3, 3, 7]), draw.uniform(1, 2), draw.choice([0.0, 0.1]), draw.choice([None, 1.0]), None) for _ in range(300)]
    pts = spark.createDataFrame(rows, "line string, block int, wire_type string, cross_section string, started_at timestamp_ntz, "
                                      "n long, xbar double, r double, lsl double, usl double")
    summaries = daily_summaries(pts)
    for since, until in ((None, None), (moment + dt.timedelta(hours=30), None), (None, moment + dt.timedelta(days=3)),
                         (moment + dt.timedelta(hours=5), moment + dt.timedelta(hours=20)),
                         (moment + dt.timedelta(days=1), moment + dt.timedelta(hours=101))):
        kept = pts.filter(F.lit(since is None) | (F.col("started_at") >= F.lit(since).cast("timestamp_ntz"))) \
                  .filter(F.lit(until is None) | (F.col("started_at") < F.lit(until).cast("timestamp_ntz")))
        plain = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)
        assert plain(limits_between(summaries, pts, since, until)) == plain(limits_from_points(kept))


def test_series_status(spark):
    signals = [(0, "none", False), (1, "run_of_eight", True), (2, "none", False), (3, "beyond_3sigma", False), (4, "two_of_three", True)]
    at = lambda i: dt.datetime(2026, 3, 1 + i)
    rows = [("1", 1, None, "6", i, s, b, at(i), float(i)) for i, s, b in signals] + [("2", 1, None, "6", 0, "none", False, at(0), 5.0)]
    table = spark.createDataFrame(rows, "line string, block int, wire_type string, cross_section string, idx long, signal string, "
                                        "range_breach boolean, started_at timestamp_ntz, xbar double")
    limits = table.select("line", "block", "wire_type", "cross_section").distinct().selectExpr(
        "*", "5L n_subgroups", "1.0D center", "1.0D cpk", "'x' capability")
    got = {r["line"]: tuple(r)[8:] for r in spc.series_status(table, limits).collect()}
    assert got == {"1": (3, 2, at(4), 4.0, "two_of_three", at(3)), "2": (0, 0, at(0), 5.0, "none", None)}


def test_very_large_readings_are_averaged(spark):
    rows = [("wb", i, "A" if i == 0 else None, "1", "2026-03-02" if i == 0 else None, "PP", "K", "M", "6", None, None, "9e13", "9e13", "9e13")
            for i in range(40)]
    schema = "source_id string, row_seq long, " + ", ".join(f"{c} string" for c in MAIN_COLUMNS[1:])
    point, = main_points(main_log_frame(spark.createDataFrame(rows, schema))).collect()
    assert (point["n"], point["xbar"], point["r"]) == (120, 9e13, 0.0)
