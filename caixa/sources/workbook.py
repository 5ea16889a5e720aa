"""Reading the first sheet of Office Open XML workbooks (``.xlsx``) on Spark.

Spark has no workbook source, so workbooks are loaded with the
``binaryFile`` source and decoded inside the tasks by ``mapInArrow``: one
task per workbook, streaming the sheet XML and emitting Arrow batches of
text cells.  Row 1 is the header.  Shared strings, inline strings, booleans,
sparse cells and date cells are handled; dates become ISO text (``yyyy-MM-dd``
or ``yyyy-MM-dd HH:mm:ss``) so the usual parsers apply.  A file that cannot be decoded yields no rows and is reported
by :func:`workbook_status`.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
#: Day 0 of serial dates, by whether the workbook counts from 1904.
_EPOCHS = {False: _dt.datetime(1899, 12, 30), True: _dt.datetime(1904, 1, 1)}
_BATCH_ROWS = 4096


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise KeyError(rid)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(z.open("xl/sharedStrings.xml")):
        if el.tag == f"{_NS}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_NS}t")))
            el.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.iter(f"{_NS}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", ""))
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code, re.I))
    xfs = st.find(f"{_NS}cellXfs")
    dates = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{_NS}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                dates.add(i)
    return dates


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _counts_from_1904(z: zipfile.ZipFile) -> bool:
    settings = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_NS}workbookPr")
    return settings is not None and settings.get("date1904") in ("1", "true")


def _date_text(ts: _dt.datetime, day_first: bool) -> str:
    if day_first:
        return f"{ts.day:02}/{ts.month:02}/{ts.year:04}"
    return ts.date().isoformat() if ts.time() == _dt.time() else ts.isoformat(" ")


def _serial_to_text(v: str, day_first: bool = False, from_1904: bool = False) -> str:
    """A serial date, exact to the millisecond; a number beyond the calendar stays a number."""
    days = float(v)
    if 1 <= days < 60 and not from_1904:
        days += 1  # serial 60 is a 29 February 1900 that never was
    try:
        return _date_text(_EPOCHS[from_1904] + _dt.timedelta(milliseconds=round(days * 86_400_000)), day_first)
    except OverflowError:
        return _number_text(v)


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    return str(int(f)) if f.is_integer() and abs(f) < 2 ** 63 else v


def iter_sheet_rows(data: bytes, day_first: tuple[str, ...] = ()):
    """Yield each row of the first sheet as a list of text cells (None = blank).

    Date cells become ISO text, or ``dd/MM/yyyy`` in columns headed by a name in ``day_first``.
    """
    day_first_at = None
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        dates, from_1904 = _date_styles(z), _counts_from_1904(z)
        for _, row in ET.iterparse(z.open(_first_sheet_path(z))):
            if row.tag != f"{_NS}row":
                continue
            cells: dict[int, str | None] = {}
            pos = -1
            for c in row.findall(f"{_NS}c"):
                ref = c.get("r")
                pos = _col_index(ref) if ref else pos + 1
                t = c.get("t", "n")
                v = c.find(f"{_NS}v")
                if t == "inlineStr":
                    val = "".join(x.text or "" for x in c.iter(f"{_NS}t"))
                elif v is None or v.text is None:
                    val = None
                elif t == "s":
                    val = strings[int(v.text)]
                elif t == "b":
                    val = "TRUE" if v.text == "1" else "FALSE"
                elif t in ("str", "e"):
                    val = v.text
                elif t == "d":
                    val = _date_text(_dt.datetime.fromisoformat(v.text).replace(tzinfo=None), pos in (day_first_at or ()))
                elif int(c.get("s", "0")) in dates:
                    val = _serial_to_text(v.text, pos in (day_first_at or ()), from_1904)
                else:
                    val = _number_text(v.text)
                cells[pos] = val
            if day_first_at is None:
                day_first_at = {i for i, name in cells.items() if name in day_first}
            yield [cells.get(i) for i in range(max(cells) + 1)] if cells else []
            row.clear()


#: What a damaged workbook raises, be it on opening or part way.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, IndexError, ET.ParseError, ValueError, AttributeError)


def _decoder(columns: list[str], day_first: tuple[str, ...], required: tuple[str, ...]):
    names = ["_arquivo", *columns]

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    rows = iter_sheet_rows(content, day_first)
                    header = next(rows, [])
                    where = {h: i for i, h in enumerate(header) if h is not None}
                    if lacking := [c for c in required if c not in where]:
                        raise ValueError(f"no column {', '.join(lacking)}")
                    buf: list[list] = []
                    for r in rows:
                        if not any(v is not None for v in r):
                            continue
                        buf.append([path] + [r[where[c]] if c in where and where[c] < len(r) else None for c in columns])
                        if len(buf) >= _BATCH_ROWS:
                            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.string()) for x in zip(*buf)], names)
                            buf = []
                    if buf:
                        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.string()) for x in zip(*buf)], names)
                except DAMAGED as e:
                    raise ValueError(f"{path} can't be read: {e}") from e
    return decode


def _header_decoder(batches):
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                rows = iter_sheet_rows(content)
                header = next(rows, [])
                for _ in rows:
                    pass
                ok = True
            except DAMAGED:
                header, ok = [], False
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([ok]), pa.array([[h for h in header if h is not None]])],
                ["path", "ok", "header"])


def workbook_status(spark: SparkSession, path: str) -> DataFrame:
    """Per workbook file: whether all of its first sheet decodes, and its header row."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(
        _header_decoder, "path string, ok boolean, header array<string>")


def read_workbooks(spark: SparkSession, path: str, columns: list[str] | None = None,
                   day_first: tuple[str, ...] = (), required: tuple[str, ...] = ()) -> DataFrame:
    """The first sheet of every workbook at ``path`` as text columns.

    ``columns`` selects and orders columns by header name, whatever their order
    in each workbook; a column that a workbook lacks is null there.  When omitted,
    the header of the first decodable workbook is used (one small job).  Date cells
    of the columns ``day_first`` become ``dd/MM/yyyy``, others ISO text.  A
    damaged workbook, or one without a ``required`` column, fails the read.
    """
    if columns is None:
        heads = workbook_status(spark, path).where("ok").orderBy("path").limit(1).collect()
        if not heads:
            raise ValueError(f"no readable workbook at {path}")
        columns = list(heads[0]["header"])
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["_arquivo", *columns]])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_decoder(columns, day_first, required), schema).drop("_arquivo")

