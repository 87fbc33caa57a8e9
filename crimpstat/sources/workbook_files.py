"""Decode .xlsx / .xlsm workbook files into sheet cell rows, in parallel across files.

Spark has no Excel source, so each task opens its workbooks with ``zipfile``
and ``xml.etree`` (a workbook is a zip of XML parts). The result has one row
per non-empty sheet row with ``row_seq`` the 0-based sheet row and ``cells``
the cell texts left to right, as in ``sheet_rows``, and one status row per
file. A file counts only as a whole: if any part of it cannot be read, it has
a status with the error and no cells.

Sheets are parsed as a stream and rows leave in batches, so a worker holds a
file's distinct texts but never a whole sheet. A file that turns out to be
damaged has then given rows already; they are dropped once its status is known.

Cell text: strings as stored; booleans as ``TRUE``/``FALSE``; numbers in their
shortest decimal form, whole numbers without ``.0``; numbers in a date format
as ``yyyy-MM-dd HH:mm:ss`` (1900 or 1904 date system); stored results of
formulas. Error cells, empty texts and the usual spellings of a missing value
are null.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import struct
import zipfile
import zlib
import xml.etree.ElementTree as ET
from decimal import Decimal
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.operators.keys import join_on
from crimpstat.sinks.tables import write_and_read

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
OUTPUT_SCHEMA = ("source_id string, file_name string, error string, sheet string, row_seq long, "
                 "cells array<string>")
# Texts that stand for a missing value.
MISSING_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
BATCH_ROWS = 20_000
# Built-in number formats that show dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(value: str) -> str:
    return format(Decimal(repr(float(value) + 0.0)), "f").removesuffix(".0")


def _date_text(value: str, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    days = float(value)
    if not date1904 and days < 60:
        days += 1  # the 1900 system counts a 29 February 1900
    moment = base + dt.timedelta(days=days)
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _text(node) -> str:
    """Plain or rich text without its phonetic reading."""
    return "".join(t.text or "" for t in [*node.iterfind("m:t", NS), *node.iterfind("m:r/m:t", NS)])


def _stream(part, name: str):
    """The elements ``name`` of an XML part one by one; each is freed before the next is read."""
    tag, above = f"{{{NS['m']}}}{name}", []
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == tag:
            yield node
            above[-1].clear()


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format is a date or time."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = set()
    for fmt in root.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        if any(ch in code for ch in "dyhs") or "m" in code and ("d" in code or "y" in code):
            custom.add(int(fmt.get("numFmtId")))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or fid in custom:
            styles.add(i)
    return styles


def decode_workbook(content, sheets=None, missing=MISSING_TEXTS):
    """Yield ``(sheet, row_seq, cells)`` for every non-empty row of the wanted sheets.

    ``content`` is a file's bytes or an open file. Damage may show only after rows were given.
    """
    zf = zipfile.ZipFile(io.BytesIO(content) if isinstance(content, bytes) else content)
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("pr:Relationship", NS)}
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as part:
            shared = [_text(si) for si in _stream(part, "si")]
    date_styles = _date_styles(zf)
    for sheet in book.iterfind("m:sheets/m:sheet", NS):
        name = sheet.get("name")
        if sheets is not None and name not in sheets:
            continue
        target = targets[sheet.get(f"{{{NS['r']}}}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
        with zf.open(part) as sheet_part:
            for row_seq, cells in _sheet_cells(sheet_part, shared, date_styles, date1904, missing):
                yield name, row_seq, cells


def _sheet_cells(part, shared: list[str], date_styles: set[int], date1904: bool, missing):
    """Row number and cell texts of every non-empty row of a sheet."""
    number = 0
    for row in _stream(part, "row"):
        number = int(row.get("r", number + 1))
        cells: dict[int, str] = {}
        col = -1
        for c in row.iterfind("m:c", NS):
            ref = _CELL_REF.match(c.get("r", ""))
            col = _col_index(ref.group(1)) if ref else col + 1
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                node = c.find("m:is", NS)
                text = _text(node) if node is not None else None
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text == "1" else "FALSE"
            elif kind == "e":
                text = None
            elif kind in ("str", "d"):
                text = v.text
            elif int(c.get("s", "0")) in date_styles:
                text = _date_text(v.text, date1904)
            else:
                text = _number_text(v.text)
            if text is not None and text not in missing:
                cells[col] = text
        if cells:
            yield number - 1, [cells.get(i) for i in range(max(cells) + 1)]


#: What damaged, encrypted and foreign files raise while they are read.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, ValueError, LookupError, TypeError,
              OverflowError, ArithmeticError, RuntimeError, NotImplementedError, EOFError, AttributeError, OSError)


def file_rows(path: str, content, sheets, missing):
    """Rows of one file in OUTPUT_SCHEMA; the last one has no sheet but the file's error, if any."""
    name, error = posixpath.basename(path), None
    try:
        for row in decode_workbook(content, sheets, missing):
            yield path, name, None, *row
    except UNREADABLE as problem:
        error = type(problem).__name__
    yield path, name, error, None, None, None


def _decode_partition(sheets, missing):
    columns = ["source_id", "file_name", "error", "sheet", "row_seq", "cells"]

    def run(batches):
        rows = (row for pdf in batches for path, content in zip(pdf["path"], pdf["content"])
                for row in file_rows(path, bytes(content), sheets, missing))
        while batch := list(islice(rows, BATCH_ROWS)):
            yield pd.DataFrame(batch, columns=columns).astype({"row_seq": "Int64"})
    return run


def whole_files(decoded: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write decoded rows; return the cell rows of whole files and one status row per file."""
    spark = decoded.sparkSession
    decoded = write_and_read(spark, decoded, f"{out_dir}/decoded")
    status = write_and_read(spark, decoded.filter(F.col("sheet").isNull()).select(
        "source_id", "file_name", F.when(F.col("error").isNull(), "read").otherwise("unreadable").alias("status"), "error"),
        f"{out_dir}/file_status")
    cells = decoded.filter(F.col("sheet").isNotNull()).select("source_id", "file_name", "sheet", "row_seq", "cells")
    return join_on(cells, status.filter(F.col("status") != "read").select("source_id"), ["source_id"], "left_anti"), status


def decode_files(files: DataFrame, out_dir: str, sheets=None, missing=MISSING_TEXTS) -> tuple[DataFrame, DataFrame]:
    """Decode a table (path, content) of workbook files; return cell rows and one status row per file.

    ``source_id`` is the whole path, since equal file names occur in several folders.
    """
    wanted = None if sheets is None else list(sheets)
    return whole_files(files.select("path", "content").mapInPandas(
        _decode_partition(wanted, tuple(missing)), OUTPUT_SCHEMA), out_dir)


def folder_files(spark: SparkSession, folder: str, pattern: str = "*.xls[xm]") -> DataFrame:
    """The workbook files below a folder, as the table that :func:`decode_files` takes."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
