"""Spreadsheet workbook uploads decoded into standard invoice lines.

Spark has no Office Open XML source, so each upload's bytes are decoded on
the executors (zipfile + ElementTree) inside ``mapInPandas``, and uploads are
spread over tasks by a hash of their id. The decoder emits one ``file`` record
per upload (readability, sheet and row counts, missing required columns) and
one ``line`` record per data row of an accepted upload. Typing of dates and
quantities happens afterwards in Spark expressions.

Sheets are parsed as streams, twice: the first pass checks the whole file, so
that a damaged one gives no lines at all, and the second emits its lines in
batches. A task holds the file, its shared strings and one batch.

Cells: shared, inline and formula strings are text; numbers are numeric
cells; an absent cell is null. In a text column a whole number is written
without decimals (1000123.0 becomes "1000123"). Dates given as day serials
are written as "YYYY-MM-DD HH:MM:SS" text before parsing.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.sources.sheets import normalise_header

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

NUMBER_COLUMNS = {"Quantity", "UnitPrice"}
LINES_PER_BATCH = 10_000
LAST_ROW = 2 ** 31 - 1
TASKS_PER_CORE = 4  # files differ in size, so several small shares even out the tasks

DECODED = schemas.struct(
    "upload_id bigint, file_name string, record string, readable boolean, n_sheets int, "
    "n_rows bigint, missing_columns array<string>, accepted boolean, reason string, "
    "sheet_name string, row_number int, InvoiceNo string, StockCode string, "
    "Description string, Quantity double, InvoiceDate string, UnitPrice double, "
    "CustomerID string, Country string"
)

_CELL_REF = re.compile(r"([A-Z]+)(\d*)")
_EPOCH = dt.datetime(1899, 12, 30)


class UnreadableWorkbook(Exception):
    pass


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as "B7"."""
    letters = _CELL_REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem) -> str:
    """Text of a string item: its own and its runs' text, without phonetic guides."""
    parts = elem.findall(_q("t")) + elem.findall(f"{_q('r')}/{_q('t')}")
    return "".join(t.text or "" for t in parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.iter(_q("si"))]


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = {}
    try:
        rel_root = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rel_root.iter(f"{{{PKG_REL_NS}}}Relationship"):
            target = rel.get("Target", "")
            target = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            rels[rel.get("Id")] = target
    except KeyError:
        pass
    out = []
    for i, sheet in enumerate(wb.iter(_q("sheet"))):
        rid = sheet.get(f"{{{REL_NS}}}id")
        out.append((sheet.get("name") or f"Sheet{i + 1}",
                    rels.get(rid, f"xl/worksheets/sheet{i + 1}.xml")))
    return out


def _cell_value(cell, shared: list[str]):
    """A cell's value: str for text, float for numbers, None when empty."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        is_elem = cell.find(_q("is"))
        return _text_of(is_elem) if is_elem is not None else None
    v = cell.find(_q("v"))
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    try:
        return float(v.text)
    except ValueError:
        return v.text


def _row_elements(sheet: IO[bytes]) -> Iterator[ET.Element]:
    """The sheet's row elements, each freed once the next is asked for."""
    parents = []
    for event, elem in ET.iterparse(sheet, ("start", "end")):
        if event == "start":
            parents.append(elem)
            continue
        parents.pop()
        if elem.tag == _q("row"):
            yield elem
            parents[-1].clear()


def read_sheet_rows(sheet: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict]]:
    """(row number, {column index: value}) of every row with at least one cell, even if all are empty."""
    next_row = 1
    for row in _row_elements(sheet):
        number = int(row.get("r")) if row.get("r") else next_row
        if number > LAST_ROW:
            raise ValueError(f"row {number}")
        next_row = number + 1
        values = {}
        next_col = 0
        cells = row.findall(_q("c"))
        for cell in cells:
            ref = cell.get("r")
            col = column_index(ref) if ref else next_col
            next_col = col + 1
            value = _cell_value(cell, shared)
            if value is not None:
                values[col] = value
        if cells:
            yield number, values


def _header(head: dict) -> dict[str, int]:
    """Column index per standard name; the first of equal names counts."""
    columns: dict[str, int] = {}
    for col in sorted(head):
        columns.setdefault(normalise_header(_as_text(head[col])), col)
    return columns


@dataclass(frozen=True)
class Sheet:
    name: str
    part: str
    columns: dict[str, int]
    n_rows: int


class Workbook:
    """A checked workbook whose rows are read on demand.

    Raises UnreadableWorkbook for empty or invalid content, wherever the damage is.
    """

    def __init__(self, content: bytes):
        if not content:
            raise UnreadableWorkbook("empty")
        try:
            self._zip = zipfile.ZipFile(io.BytesIO(content))
            self._shared = _shared_strings(self._zip)
            self.sheets = [self._checked(name, part) for name, part in _sheet_parts(self._zip)]
        except (zipfile.BadZipFile, zlib.error, LookupError, ET.ParseError, ValueError, EOFError, OSError,
                RuntimeError) as exc:  # RuntimeError: encrypted, or a compression method unknown here
            raise UnreadableWorkbook(f"unreadable: {type(exc).__name__}") from exc

    def _rows(self, part: str) -> Iterator[tuple[int, dict]]:
        with self._zip.open(part) as sheet:
            yield from read_sheet_rows(sheet, self._shared)

    def _checked(self, name: str, part: str) -> Sheet:
        rows = self._rows(part)
        _, head = next(rows, (0, {}))
        return Sheet(name, part, _header(head), sum(1 for _ in rows))

    def body(self, sheet: Sheet) -> Iterator[tuple[int, dict]]:
        """The sheet's rows below its header."""
        return islice(self._rows(sheet.part), 1, None)


def _as_text(value) -> str:
    """Text of a cell; a whole number prints without decimals."""
    if isinstance(value, float):
        if math.isfinite(value) and value == int(value):
            return str(int(value))
        return repr(value)
    return str(value)


def _as_number(value):
    if value is None:
        return None
    if isinstance(value, float):
        return value
    try:
        return float(value.strip())
    except ValueError:
        return None


def _as_date_text(value):
    """Invoice time as text; a numeric day serial becomes "YYYY-MM-DD HH:MM:SS"."""
    if isinstance(value, float):
        if not math.isfinite(value):
            return None
        try:
            stamp = _EPOCH + dt.timedelta(days=value, microseconds=500_000)
        except OverflowError:  # no such day; the text is reported as an unreadable date
            return repr(value)
        stamp = stamp.replace(microsecond=0)
        return stamp.strftime("%Y-%m-%d %H:%M:%S")
    return value


def _typed(column: str, value):
    if value is None:
        return None
    if column == "InvoiceDate":
        return _as_date_text(value)
    if column in NUMBER_COLUMNS:
        number = _as_number(value)
        if column == "Quantity" and number is not None and not math.isfinite(number):
            return None
        return number
    return _as_text(value)


def _line_records(workbook: Workbook, upload: dict) -> Iterator[dict]:
    for sheet in workbook.sheets:
        for number, values in workbook.body(sheet):
            typed = {c: _typed(c, values.get(sheet.columns.get(c))) for c in schemas.REQUIRED_COLUMNS}
            yield {**upload, "record": "line", "sheet_name": sheet.name, "row_number": number, **typed}


def decode_upload(upload_id: int, file_name: str, content: bytes | None) -> tuple[dict, Iterator[dict]]:
    """The file record and the line records (as dicts) of one upload."""
    upload = {"upload_id": upload_id, "file_name": file_name}
    file_rec = {**upload, "record": "file", "readable": False, "n_sheets": 0, "n_rows": 0,
                "missing_columns": [], "accepted": False, "reason": None}
    try:
        workbook = Workbook(content or b"")
    except UnreadableWorkbook as exc:
        return {**file_rec, "reason": str(exc)}, iter(())
    found = set().union(*(sheet.columns for sheet in workbook.sheets))
    missing = [c for c in schemas.REQUIRED_COLUMNS if c not in found]
    file_rec.update(readable=True, n_sheets=len(workbook.sheets), missing_columns=missing,
                    n_rows=sum(sheet.n_rows for sheet in workbook.sheets), accepted=not missing,
                    reason="missing_columns" if missing else None)
    return file_rec, iter(()) if missing else _line_records(workbook, upload)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in DECODED.fields]
    for pdf in batches:
        for upload_id, file_name, content in zip(pdf["upload_id"], pdf["file_name"],
                                                 pdf["content"]):
            file_rec, lines = decode_upload(int(upload_id), file_name,
                                            bytes(content) if content is not None else None)
            records = chain([file_rec], lines)
            while batch := list(islice(records, LINES_PER_BATCH)):
                yield pd.DataFrame([{**dict.fromkeys(columns), **rec} for rec in batch],
                                   columns=columns, dtype=object)


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Decoded records of every upload (file and line records, see module doc)."""
    # A stated number of partitions is kept; otherwise these few small rows would be merged into one task.
    n_tasks = TASKS_PER_CORE * uploads.sparkSession.sparkContext.defaultParallelism
    spread = uploads.select("upload_id", "file_name", "content").repartition(n_tasks, "upload_id")
    return spread.mapInPandas(_decode_batches, DECODED)


def validation_report(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("record") == "file").select(
        "upload_id", "file_name", "readable", "n_sheets", "n_rows", "missing_columns",
        "accepted")


def quarantine_records(decoded: DataFrame) -> DataFrame:
    """Rejected uploads with the reason, and accepted ones with values that their column can't hold.

    Such lines are kept with a null in that place; the reason counts them.
    """
    rejected = decoded.filter((F.col("record") == "file") & ~F.col("accepted")).select(
        "upload_id", "file_name", "reason", "missing_columns")

    def unread(column: str, type_name: str) -> F.Column:
        return F.count_if(F.col(column).isNotNull() & F.col(column).try_cast(type_name).isNull())

    counted = decoded.filter(F.col("record") == "line").groupBy("upload_id", "file_name").agg(
        unread("InvoiceDate", "timestamp_ntz").alias("dates"), unread("Quantity", "bigint").alias("quantities"))
    partly = counted.selectExpr("upload_id", "file_name", "stack(2, 'unreadable dates: ', dates, "
                                "'quantities too large: ', quantities) as (what, n)").filter("n > 0")
    return rejected.unionByName(partly.select(
        "upload_id", "file_name", F.concat("what", F.col("n").cast("string")).alias("reason"),
        F.array().cast("array<string>").alias("missing_columns")))


def decoded_lines(decoded: DataFrame) -> DataFrame:
    """Line records typed to the standard line columns, keyed by upload, sheet and row."""
    lines = decoded.filter(F.col("record") == "line")
    return lines.select(
        "upload_id", "sheet_name", "row_number", "InvoiceNo", "StockCode", "Description",
        F.col("Quantity").try_cast("bigint").alias("Quantity"),
        F.col("InvoiceDate").try_cast("timestamp_ntz").alias("InvoiceDate"),
        "UnitPrice", "CustomerID", "Country")


def lines_for_preparation(workbook_lines: DataFrame) -> DataFrame:
    """Workbook lines in the standard nine-column line schema (LoadedAt null)."""
    return workbook_lines.select(
        *[F.col(c) for c in schemas.REQUIRED_COLUMNS],
        F.lit(None).cast("timestamp_ntz").alias("LoadedAt"))
