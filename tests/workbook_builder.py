"""Builds small .xlsx files from cell texts, for tests of the workbook decoder."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
{sheets}
<Override PartName="/xl/sharedStrings.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>
</Types>"""
ROOT_RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""
M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def _is_plain_number(text: str) -> bool:
    try:
        x = float(text)
    except ValueError:
        return False
    if x != x or x in (float("inf"), float("-inf")):
        return False
    as_text = str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)
    return as_text == text


def build_workbook(sheets: dict) -> bytes:
    """sheets: name -> list of (row_seq, cells). Numbers that round-trip are stored as numbers."""
    shared: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for rows in sheets.values():
        out = [f'<worksheet xmlns="{M}"><sheetData>']
        for row_seq, cells in sorted(rows, key=lambda r: r[0]):
            out.append(f'<row r="{row_seq + 1}">')
            for ci, text in enumerate(cells):
                if text is None:
                    continue
                ref = f"{_col_letters(ci)}{row_seq + 1}"
                if _is_plain_number(text):
                    out.append(f'<c r="{ref}"><v>{text}</v></c>')
                else:
                    if text not in index:
                        index[text] = len(shared)
                        shared.append(text)
                    out.append(f'<c r="{ref}" t="s"><v>{index[text]}</v></c>')
            out.append("</row>")
        out.append("</sheetData></worksheet>")
        sheet_xml.append("".join(out))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        names = list(sheets)
        zf.writestr("[Content_Types].xml", CONTENT_TYPES.format(sheets="\n".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(len(names)))))
        zf.writestr("_rels/.rels", ROOT_RELS)
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets>' + "".join(
            f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, n in enumerate(names)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i + 1}" Type="{R}/worksheet" '
                              f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(names)))
                    + f'<Relationship Id="rId{len(names) + 1}" Type="{R}/sharedStrings" '
                    'Target="sharedStrings.xml"/></Relationships>')
        for i, xml in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{M}">' + "".join(
            f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared) + "</sst>")
    return buf.getvalue()
