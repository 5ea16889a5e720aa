"""A minimal .xlsx writer for building test workbooks (inline strings, numbers)."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def _letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(header, rows) -> bytes:
    out = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>',
           '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, values in enumerate([header, *rows], start=1):
        cells = "".join(_cell(f"{_letters(i)}{r}", v) for i, v in enumerate(values))
        out.append(f'<row r="{r}">{cells}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out).encode("utf-8")


def write_workbook(path: str, sheets: list[tuple[str, list[str], list]]) -> None:
    """A minimal .xlsx file with the given sheets (inline strings, numbers)."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    ns = "http://schemas.openxmlformats.org"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("[Content_Types].xml",
                   f'<?xml version="1.0" encoding="UTF-8"?><Types xmlns="{ns}/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" '
                   'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   f"{overrides}</Types>")
        z.writestr("_rels/.rels",
                   f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{ns}/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{ns}/officeDocument/2006/relationships/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        sheet_refs = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                             for i, (n, _, _) in enumerate(sheets, start=1))
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{ns}/spreadsheetml/2006/main" '
                   f'xmlns:r="{ns}/officeDocument/2006/relationships"><sheets>{sheet_refs}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{ns}/officeDocument/2006/relationships/worksheet" '
                       f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{ns}/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, (_, header, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(header, rows))


def write_styled_dates_workbook(path: str, header: list[str], rows: list[list]) -> None:
    """A one-sheet workbook whose numeric cells in column B carry a date style.

    Values in ``rows`` that are floats in column B are written as serial dates.
    """
    ns = "http://schemas.openxmlformats.org"
    body = []
    for r, values in enumerate([header, *rows], start=1):
        cells = []
        for i, v in enumerate(values):
            ref = f"{_letters(i)}{r}"
            if isinstance(v, float) and i == 1:
                cells.append(f'<c r="{ref}" s="1"><v>{v!r}</v></c>')
            else:
                cells.append(_cell(ref, v))
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{ns}/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    styles = (f'<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="{ns}/spreadsheetml/2006/main">'
              '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    write_workbook(path, [("dados", [], [])])
    with zipfile.ZipFile(path, "a") as z:
        z.writestr("xl/styles.xml", styles)
    # Replace the sheet written above with the styled one.
    tmp = path + ".tmp"
    with zipfile.ZipFile(path) as src, zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as dst:
        for item in src.infolist():
            data = sheet.encode("utf-8") if item.filename == "xl/worksheets/sheet1.xml" else src.read(item.filename)
            dst.writestr(item, data)
    os.replace(tmp, path)


def write_shared_strings_workbook(path: str, rows: list[list]) -> None:
    """A one-sheet workbook whose text cells use the shared-strings table, with
    explicit cell references so ``None`` cells are left out (sparse rows).
    The first string is stored as two rich-text runs."""
    ns = "http://schemas.openxmlformats.org"
    strings: list[str] = []
    body = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(values):
            ref = f"{_letters(i)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if v not in strings:
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            else:
                cells.append(_cell(ref, v))
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sis = []
    for j, s in enumerate(strings):
        if j == 0 and len(s) > 1:
            sis.append(f'<si><r><t xml:space="preserve">{escape(s[:1])}</t></r>'
                       f'<r><t xml:space="preserve">{escape(s[1:])}</t></r></si>')
        else:
            sis.append(f'<si><t xml:space="preserve">{escape(s)}</t></si>')
    shared = (f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{ns}/spreadsheetml/2006/main" '
              f'count="{len(strings)}" uniqueCount="{len(strings)}">{"".join(sis)}</sst>')
    sheet = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{ns}/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    write_workbook(path, [("dados", [], [])])
    tmp = path + ".tmp"
    with zipfile.ZipFile(path) as src, zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as dst:
        for item in src.infolist():
            data = sheet.encode("utf-8") if item.filename == "xl/worksheets/sheet1.xml" else src.read(item.filename)
            dst.writestr(item, data)
        dst.writestr("xl/sharedStrings.xml", shared)
    os.replace(tmp, path)
