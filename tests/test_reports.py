"""Published reports, tables stored by month, and follow-up lists on small made-up logs."""

import datetime as dt

import pytest

from crimpstat.operators import accounting as acc
from crimpstat.operators import periods
from crimpstat.plans import follow_up, reports
from crimpstat.sinks.publication import Publication, published
from crimpstat.sinks.tables import write_by_month
from crimpstat.sources.tables import main_log_frame, preassembly_log_frame

MAIN = "source_id row_seq order_id line started_at wire_type contact machine cross_section lsl usl h_pull h_micro h_visual".split()
PRE = [c for c in MAIN if c not in ("line", "machine")]


def log(spark, columns, rows):
    schema = ", ".join(f"{c} {'long' if c == 'row_seq' else 'string'}" for c in columns)
    return spark.createDataFrame([[r.get(c) for c in columns] for r in rows], schema)


def main_log(spark, *rows):
    return main_log_frame(log(spark, MAIN, [{"source_id": "wb", "row_seq": i, **r} for i, r in enumerate(rows)]))


def order(order_id, line, started_at, **more):
    return {"order_id": order_id, "line": line, "started_at": started_at, **more}


ROWS = (
    order("A", "1", "2026-06-10 07:00", contact="K1", wire_type="PP", h_pull="1.5", lsl="1.4", usl="1.5"),
    {"contact": "K2", "wire_type": "PP", "h_micro": "x"},
    {"contact": "K2", "wire_type": "PE"},
    {"wire_type": "PE"},
    order("B", "2", "2026-06-11 14:00", contact="K1", wire_type="PP", h_pull="1.6", h_visual="1.3", lsl="1.4", usl="1.5"),
    order("C", "2", "2026-05-31 23:59", contact="K3", wire_type="PP", h_pull="1.6", usl="1.5"),
    order("D", "`", "2026-06-12 10:00", contact="K4", wire_type="PP", h_pull="1.6"),
    order("E", "3", None, contact="K5", wire_type="PP"),
)


def test_all_tables_of_a_report_appear_together(spark, tmp_path):
    folder = str(tmp_path / "report")
    with Publication(spark, folder) as out:
        out.write("a", spark.range(3))
        out.write("b", spark.range(1))
    with pytest.raises(ZeroDivisionError), Publication(spark, folder) as out:
        out.write("a", spark.range(7))
        1 / 0
    assert {name: t.count() for name, t in published(spark, folder).items()} == {"a": 3, "b": 1}
    with Publication(spark, folder) as out:
        out.write("a", spark.range(5))
    assert {name: t.count() for name, t in published(spark, folder).items()} == {"a": 5}


def test_a_month_is_read_from_its_own_files(spark, tmp_path):
    rows = [(i, dt.datetime(2026, m, 3, i)) for m in (1, 2, 3) for i in range(4)] + [(9, None)]
    stored = write_by_month(spark, spark.createDataFrame(rows, "id long, started_at timestamp_ntz"), str(tmp_path / "t"))
    assert stored.count() == 13
    february = periods.in_period(stored, periods.month("2026-02"))
    assert february.count() == 4
    plan = february._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2026-02" in plan.split("PartitionFilters")[1].split("]")[0]


def test_reports_are_complete(spark, tmp_path):
    pre = preassembly_log_frame(log(spark, PRE, [
        {"source_id": "wb", "row_seq": 1, "order_id": "P", "started_at": "2026-06-11 08:00", "wire_type": "DC", "contact": "K9",
         "h_pull": "1", "h_micro": "1"},
        {"source_id": "wb", "row_seq": 2, "wire_type": "DC", "contact": " ", "h_pull": "1"}]))
    sources = reports.account_for_reports(main_log(spark, *ROWS), pre, str(tmp_path / "accounting"))
    june = reports.write_report(sources, periods.month("2026-06"), str(tmp_path / "june"))
    rows = lambda name: [tuple(r) for r in june[name].collect()]
    assert sorted(rows("orders")) == [("wb", "A", "1", dt.date(2026, 6, 10), 1, 3), ("wb", "B", "2", dt.date(2026, 6, 11), 1, 3)]
    assert rows("booking_list") == [("K1", 6, "1, 2", 1)] and rows("booking_totals") == [(1, 1, 6)]
    assert sorted(rows("daily_trend")) == [(dt.date(2026, 6, 10), 3, 1, "10.06"), (dt.date(2026, 6, 11), 3, 1, "11.06")]
    assert rows("trend_statistics") == [(3.0, 3, 3, 2)]
    assert rows("preassembly_figures") == [(3, 1, 3, 3)]
    assert sorted(rows("preassembly_booking_list")) == [("BRAK_PN", "DC", 1, 2), ("K9", "DC", 2, 1)]
    shift = reports.write_report(sources, periods.shift("2026-06-11"), str(tmp_path / "shift"), with_trend=False)
    assert [r["order_id"] for r in shift["orders"].collect()] == ["B"] and "daily_trend" not in shift


def test_rows_of_active_days_and_missed_contacts(spark):
    rows = acc.accounting_rows(main_log(spark, *ROWS))
    assert sorted(r["row_seq"] for r in acc.active_day_rows(rows).collect()) == [0, 1, 2, 3, 4, 5]
    missed = acc.unmeasured_contacts(rows).collect()
    assert sorted((r["order_id"], r["contact"], r["wire_type"], r["rows"], r["first_row_seq"], r["order_samples"]) for r in missed) == [
        ("A", "K2", "PE", 1, 2, 1), ("A", "K2", "PP", 1, 1, 1), ("E", "K5", "PP", 1, 7, 0)]


def test_readings_out_of_tolerance(spark):
    from crimpstat.operators.typed import filled_main_log

    found = follow_up.out_of_tolerance(filled_main_log(main_log(spark, *ROWS))).collect()
    assert sorted((r["row_seq"], r["reading"], round(r["deviation"], 6)) for r in found) == [
        (4, "h_pull", 0.1), (4, "h_visual", 0.1), (5, "h_pull", 0.1)]
