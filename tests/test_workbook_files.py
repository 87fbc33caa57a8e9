"""Workbook files built for the test: odd cells, damaged files, and the way to orders."""

import re
import tracemalloc
import zipfile
from io import BytesIO

from crimpstat.plans.workbooks import workbook_file_decode, workbook_files_to_orders, workbook_files_to_signals
from crimpstat.sources.workbook_files import decode_files, decode_workbook, whole_files
from crimpstat.sources.workbook_source import scan_folder
from tests.workbook_builder import build_workbook


def changed(content, name, change):
    """The workbook with one of its parts rewritten."""
    out = BytesIO()
    with zipfile.ZipFile(BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for part in old.namelist():
            data = old.read(part).decode()
            new.writestr(part, change(data) if part == name else data)
    return out.getvalue()


SHEET = {"S": [(0, ["a", None, "1.5", "7"]), (1, [None, "<&>\"", "NA"]), (2, ["x"])]}
CELLS = [("S", 0, ["a", None, "1.5", "7"]), ("S", 1, [None, "<&>\""]), ("S", 2, ["x"])]


def test_odd_cells():
    book = build_workbook(SHEET)
    assert list(decode_workbook(book)) == CELLS
    unnumbered = changed(book, "xl/worksheets/sheet1.xml", lambda x: re.sub(r'<row r="[0-9]+"', "<row", x))
    assert list(decode_workbook(unnumbered)) == CELLS


def test_large_whole_numbers_have_no_fraction():
    book = build_workbook({"S": [(0, ["1", "2", "3", "4"])]})
    texts = ["1234567890123450", "1e+22", "-0", "0.000001"]
    numbers = iter(texts)
    book = changed(book, "xl/worksheets/sheet1.xml", lambda x: re.sub("<v>[0-9]</v>", lambda _: f"<v>{next(numbers)}</v>", x))
    assert list(decode_workbook(book)) == [("S", 0, ["1234567890123450", "1" + "0" * 22, "0", "0.000001"])]


def test_a_long_sheet_is_never_held_whole():
    def peak(rows):
        book = build_workbook({"S": [(i, ["a", str(i), "1.5"] * 3) for i in range(rows)]})
        tracemalloc.start()
        assert sum(1 for _ in decode_workbook(book)) == rows
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size - len(book)
    assert peak(20_000) < 1.5 * peak(1_000) + 100_000


def test_folder_source(spark, tmp_path):
    book = build_workbook({"S": SHEET["S"], "other sheet": [(0, ["x"])]})
    (tmp_path / "in" / "x").mkdir(parents=True)
    for name, content in (("x/a.xlsx", book), ("b.XLSM", book), ("c.xls", book), ("cut.xlsx", book[:-200])):
        (tmp_path / "in" / name).write_bytes(content)
    cells, status = whole_files(scan_folder(spark, str(tmp_path / "in"), ["S"]), str(tmp_path / "out"))
    assert {r["source_id"]: r["status"] for r in status.collect()} == {"x/a.xlsx": "read", "b.XLSM": "read", "cut.xlsx": "unreadable"}
    got = sorted((r["source_id"], r["sheet"], r["row_seq"], r["cells"]) for r in cells.collect())
    assert got == sorted((p, *c) for p in ("x/a.xlsx", "b.XLSM") for c in CELLS)


def test_a_file_counts_as_a_whole(spark, tmp_path):
    book = build_workbook(SHEET)
    cut = changed(book, "xl/worksheets/sheet1.xml", lambda x: x[:-40])
    files = [("x/a.xlsx", book), ("y/a.xlsx", book), ("cut.xlsx", cut), ("half.xlsx", book[:len(book) // 2]), ("none.xlsx", b"")]
    cells, status = decode_files(spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary"),
                                 str(tmp_path))
    assert {r["source_id"]: r["status"] for r in status.collect()} == {
        "x/a.xlsx": "read", "y/a.xlsx": "read", "cut.xlsx": "unreadable", "half.xlsx": "unreadable", "none.xlsx": "unreadable"}
    assert sorted((r["source_id"], r["row_seq"]) for r in cells.collect()) == [(p, i) for p in ("x/a.xlsx", "y/a.xlsx") for i in range(3)]


def test_files_give_orders_and_signals(spark, small_dir):
    assert workbook_file_decode(spark, small_dir).count() > 0
    orders = workbook_files_to_orders(spark, small_dir)
    assert {r["origin"] for r in orders.select("origin").distinct().collect()} == {"main", "preassembly"}
    keys = ["origin", "source_id", "order_id", "line"]
    assert orders.count() == orders.dropDuplicates(keys).count() > 0
    points = workbook_files_to_signals(spark, small_dir)
    assert points.count() == points.dropDuplicates(["origin", "source_id", "first_seq"]).count() > 0
