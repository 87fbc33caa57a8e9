"""Shift figures, upload bookings and frozen limits on small tables with worked-out results."""

import datetime as dt

import pytest

from crimpstat.operators import periods, report
from crimpstat.plans import reports, spc, upload_booking
from crimpstat.plans.accounting import accounting_tables
from crimpstat.sources.tables import main_log_frame, read_main_log, read_preassembly_log, read_workbooks

ORDERS = "line string, started_at timestamp_ntz, pieces long, sets long, contacts long"


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_every_order_has_one_shift(spark):
    # Made-up orders on and around the shift edges.
    main = [("1", at(2, 6), 3, 1, 1), ("2", at(2, 13, 59), 6, 1, 2), ("2", at(2, 14), 9, 1, 3),
            ("1", at(2, 22), 3, 1, 1), ("1", at(3, 0), 3, 1, 1), ("1", at(3, 5, 59), 3, 1, 1)]
    pre = [("P", at(3, 3), 5, 1, 5), ("P", at(4, 6), 2, 1, 2), ("P", None, 7, 1, 7)]
    got = {(r.shift_day.day, r.shift): tuple(r)[2:] for r in report.shift_key_figures(
        spark.createDataFrame(main, ORDERS), spark.createDataFrame(pre, ORDERS)).collect()}
    assert got == {(2, "06-14"): (9, 2, 3, 2, 0, 0, 0), (2, "14-22"): (9, 1, 3, 1, 0, 0, 0),
                   (2, "22-06"): (9, 3, 3, 1, 5, 1, 5), (4, "06-14"): (0, 0, 0, 0, 2, 1, 2)}


def test_upload_changes(spark):
    # Made-up uploads: b follows a, c has lost all samples, u is in no listing.
    booked = [("a", "K1", 6), ("a", None, 3), ("b", "K1", 9), ("b", "k1", 3), ("b", None, 3),
              ("c", None, 0), ("u", "K1", 3), ("u", None, 0)]
    listing = [("a", "f.xlsx", at(1, 1)), ("b", "f.xlsx", at(2, 1)), ("b", "f.xlsx", at(2, 1)), ("c", "f.xlsx", at(3, 1))]
    got = upload_booking.booking_changes(
        spark.createDataFrame(booked, "source_id string, contact string, pieces long"),
        spark.createDataFrame(listing, "source_id string, file_name string, uploaded_at timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", "K1", "f.xlsx", 0, 6, 6), ("a", None, "f.xlsx", 0, 3, 3), ("b", "K1", "f.xlsx", 6, 9, 3),
        ("b", "k1", "f.xlsx", 0, 3, 3), ("c", "K1", "f.xlsx", 9, 0, -9), ("c", "k1", "f.xlsx", 3, 0, -3),
        ("c", None, "f.xlsx", 3, 0, -3), ("u", "K1", None, 0, 3, 3)}


def test_changes_add_up_to_the_latest_upload(spark, small_dir):
    changes = upload_booking.upload_booking_changes(spark, small_dir).collect()
    files = {r.source_id: (r.uploaded_at, r.file_name) for r in read_workbooks(spark, small_dir).collect()}
    samples = accounting_tables(read_main_log(spark, small_dir)).samples.collect()
    sources = {r.source_id for r in read_main_log(spark, small_dir).select("source_id").distinct().collect()}
    file_of = {s: files[s][1] if s in files else (s,) for s in sources}
    latest = {}
    for s in sorted(sources, key=lambda s: (files.get(s, (dt.datetime.min,))[0], s)):
        latest[file_of[s]] = s
    want, got = {}, {}
    for r in samples:
        if latest[file_of[r.source_id]] == r.source_id:
            key = (file_of[r.source_id], r.contact)
            want[key] = want.get(key, 0) + r.pieces
    for r in changes:
        key = (file_of[r.source_id], r.contact)
        got[key] = got.get(key, 0) + r.change
    assert {k: v for k, v in got.items() if v} == want


def test_month_end_counts_a_file_once(spark, small_dir, tmp_path):
    main, pre = read_main_log(spark, small_dir), read_preassembly_log(spark, small_dir)
    books = read_workbooks(spark, small_dir)
    once = upload_booking.book_month(main, pre, books, "2026-03", str(tmp_path / "a"))
    twice = upload_booking.book_month(main, pre, books.unionByName(books), "2026-03", str(tmp_path / "b"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    chosen = {r.source_id for r in upload_booking.without_superseded(main, books).select("source_id").distinct().collect()}
    samples = [r for r in accounting_tables(main).samples.collect()
               if r.source_id in chosen and r.started_at and (r.started_at.year, r.started_at.month) == (2026, 3)]
    assert sum(r.pieces for r in once.filter("origin = 'main'").collect()) == sum(r.pieces for r in samples)


@pytest.mark.parametrize("trend", [True, False])
def test_report_tables(spark, tmp_path, small_dir, trend):
    # Made-up log: one order inside the range, one on the day after it.
    names = "order_id line started_at wire_type contact machine cross_section lsl usl h_pull h_micro h_visual".split()
    rows = [("wb", 1, "A1", "1", "2026-03-03 23:59:00", "CP", "K1", "M", "1", None, None, "1.0", None, None),
            ("wb", 2, "B1", "2", "2026-03-04 00:00:00", "CP", "K2", "M", "1", None, None, "1.0", None, None)]
    raw = main_log_frame(spark.createDataFrame(
        rows, "source_id string, row_seq long, " + ", ".join(f"{c} string" for c in names)))
    sources = reports.account_for_reports(raw, read_preassembly_log(spark, small_dir), str(tmp_path / "accounting"))
    tables = reports.write_report(sources, periods.date_range("2026-03-01", "2026-03-03"), str(tmp_path / "report"), with_trend=trend)
    assert [tuple(r) for r in tables["line_summary"].collect()] == [("1", 1, 1, 3, 100.0, 1)]
    figures = {"orders", "line_summary", "key_figures", "booking_list", "booking_totals", "preassembly_figures",
               "preassembly_booking_list"}
    assert set(tables) == figures | ({"daily_trend", "trend_statistics"} if trend else set())


def test_frozen_limits(spark, tmp_path):
    # Made-up points: a reference at 10 with ranges of 0.3, then a jump; the second series is new.
    rows = [("1", i, 10.0, 0.3, at(1, i)) for i in range(4)] + [("1", 4, 12.0, 0.3, at(2, 0)), ("1", 5, 10.0, 0.9, at(2, 1)),
                                                               ("2", 6, 5.0, 0.1, at(2, 2))]
    pts = spark.createDataFrame(
        [("main", "wb", i, line, 1, "CP", None, t, 3, x, r, None, None) for line, i, x, r, t in rows],
        "origin string, source_id string, first_seq long, line string, block int, wire_type string, cross_section string, "
        "started_at timestamp_ntz, n long, xbar double, r double, lsl double, usl double")
    got = {r.first_seq: (r.idx, r.center, r.signal, r.severity, r.range_breach)
           for r in spc.judge_later_points(pts, "2026-03-02 00:00:00", str(tmp_path)).collect()}
    assert got == {4: (0, 10.0, "beyond_3sigma", "out_of_control", False), 5: (1, 10.0, "none", "in_control", True),
                   6: (0, None, None, None, None)}


def test_week_charts_of_all_series_agree_with_one(spark, small_dir):
    every = spc.week_range_charts(spark, small_dir)
    one = spc.selected_series_chart(spark, small_dir)
    same = every.filter("line = '1' AND block = 1 AND wire_type = 'PP' AND cross_section = '0.5'").select(*one.columns)
    assert same.exceptAll(one).count() == 0 and one.exceptAll(same).count() == 0
