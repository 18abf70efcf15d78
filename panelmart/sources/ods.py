"""Decoding OpenDocument spreadsheets (.ods) into sheet cells.

This module is the per-file helper that executors run: it reads one workbook's
``content.xml`` as a stream and yields the non-empty cells of its first sheet.
Rows and columns marked as repeated are expanded when they hold values; empty
runs only advance the position, so the huge trailing empty run an office suite
writes at the end of a sheet costs nothing.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from dataclasses import dataclass
from datetime import date
from xml.etree.ElementTree import ParseError, iterparse

_TABLE_NS = "urn:oasis:names:tc:opendocument:xmlns:table:1.0"
_OFFICE_NS = "urn:oasis:names:tc:opendocument:xmlns:office:1.0"
_TEXT_NS = "urn:oasis:names:tc:opendocument:xmlns:text:1.0"

_TABLE = f"{{{_TABLE_NS}}}table"
_ROW = f"{{{_TABLE_NS}}}table-row"
_CELL = f"{{{_TABLE_NS}}}table-cell"
_COVERED = f"{{{_TABLE_NS}}}covered-table-cell"
_ROWS_REPEATED = f"{{{_TABLE_NS}}}number-rows-repeated"
_COLS_REPEATED = f"{{{_TABLE_NS}}}number-columns-repeated"
_VALUE_TYPE = f"{{{_OFFICE_NS}}}value-type"
_VALUE = f"{{{_OFFICE_NS}}}value"
_DATE_VALUE = f"{{{_OFFICE_NS}}}date-value"
_ANNOTATION = f"{{{_OFFICE_NS}}}annotation"
_P = f"{{{_TEXT_NS}}}p"
_SPACE = f"{{{_TEXT_NS}}}s"
_SPACE_COUNT = f"{{{_TEXT_NS}}}c"
_TAB = f"{{{_TEXT_NS}}}tab"
_LINE_BREAK = f"{{{_TEXT_NS}}}line-break"

NUMERIC_KINDS = ("float", "percentage", "currency")


class WorkbookError(ValueError):
    """A workbook that cannot be decoded."""


@dataclass(frozen=True)
class Cell:
    row_idx: int
    col_idx: int
    kind: str
    text: str | None
    number: float | None
    date_value: date | None


def _inline_text(elem) -> str:
    """Text of a paragraph: ``text:s`` as spaces, tabs, breaks; annotations skipped."""
    parts: list[str] = []

    def walk(e) -> None:
        if e.tag == _ANNOTATION:
            return
        if e.tag == _SPACE:
            parts.append(" " * int(e.get(_SPACE_COUNT, "1")))
        elif e.tag == _TAB:
            parts.append("\t")
        elif e.tag == _LINE_BREAK:
            parts.append("\n")
        elif e.text:
            parts.append(e.text)
        for child in e:
            walk(child)
            if child.tail:
                parts.append(child.tail)

    walk(elem)
    return "".join(parts)


def _cell_text(cell) -> str:
    return "\n".join(_inline_text(p) for p in cell if p.tag == _P)


def _parse_date(text: str | None) -> date | None:
    """The day of an ISO date or time; null if it is missing or unreadable."""
    try:
        return date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def _read_cell(cell) -> tuple[str, str | None, float | None, date | None] | None:
    """(kind, text, number, date) of a cell with a value type, else None."""
    if cell.tag == _COVERED:
        return None
    kind = cell.get(_VALUE_TYPE)
    if not kind:
        return None
    text = _cell_text(cell) if kind == "string" else None
    number = None
    if kind in NUMERIC_KINDS:
        raw = cell.get(_VALUE)
        number = float(raw) if raw is not None else None
    day = _parse_date(cell.get(_DATE_VALUE)) if kind == "date" else None
    if kind != "string" and kind not in NUMERIC_KINDS and kind != "date":
        text = _cell_text(cell)
    return kind, text, number, day


def iter_sheet_cells(content: bytes):
    """Yield ``Cell`` for every cell with a value type in the first sheet, however often it is repeated.

    Raises ``WorkbookError`` when the bytes are no readable workbook, also if
    the damage lies behind the first sheet.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        stream = archive.open("content.xml")
    except (zipfile.BadZipFile, KeyError, OSError, EOFError) as exc:
        raise WorkbookError(f"{type(exc).__name__}: {exc}") from exc

    depth = 0
    in_first = False
    seen_table = False
    row_idx = 0
    try:
        for event, elem in iterparse(stream, events=("start", "end")):
            tag = elem.tag
            if tag == _TABLE:
                if event == "start":
                    depth += 1
                    if not seen_table and depth == 1:
                        in_first, seen_table = True, True
                else:
                    depth -= 1
                    in_first = in_first and depth > 0
                continue
            if event != "end" or tag != _ROW:
                continue
            if not in_first:  # later sheets are only read to see that the file is whole
                elem.clear()
                continue
            repeat = int(elem.get(_ROWS_REPEATED, "1"))
            values: list[tuple[range, tuple]] = []
            col = 0
            for cell in elem:
                if cell.tag not in (_CELL, _COVERED):
                    continue
                span = int(cell.get(_COLS_REPEATED, "1"))
                read = _read_cell(cell)
                if read is not None:
                    values.append((range(col, col + span), read))
                col += span
            if values:
                for r in range(row_idx, row_idx + repeat):
                    for columns, read in values:
                        for c in columns:
                            yield Cell(r, c, *read)
            row_idx += repeat
            elem.clear()
    except (ParseError, zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError) as exc:
        raise WorkbookError(f"{type(exc).__name__}: {exc}") from exc
    finally:
        stream.close()
    if not seen_table:
        raise WorkbookError("no sheet found in workbook")


def decode_sheet(content: bytes | None, header_row: int = 8) -> tuple[list[tuple], dict[int, tuple]]:
    """Cells below ``header_row`` and the header labels of the first sheet.

    Returns (rows, header) where rows are (row_idx, col_idx, kind, text, number,
    date_value) and header maps col_idx to (kind, text, date_value).
    Raises ``WorkbookError`` for an undecodable workbook.
    """
    rows: list[tuple] = []
    header: dict[int, tuple] = {}
    for chunk, head in iter_decoded_chunks(content, header_row, chunk_rows=None):
        rows.extend(chunk)
        header = head
    return rows, header


def iter_decoded_chunks(content: bytes | None, header_row: int = 8, chunk_rows: int | None = 100_000):
    """Yield (rows, header) chunks of the first sheet, never a partial file.

    A workbook whose cells fit in ``chunk_rows`` is decoded once and yielded
    whole. A larger one is first read through to the end without keeping its
    cells, so that a corrupt tail raises ``WorkbookError`` before anything is
    yielded, and then decoded again in chunks of ``chunk_rows`` cells: memory
    stays bounded by the chunk, not by the workbook.
    """
    if not content:
        raise WorkbookError("empty file")
    header: dict[int, tuple] = {}
    rows: list[tuple] = []
    cells = iter_sheet_cells(content)
    for cell in cells:
        if cell.row_idx == header_row:
            header[cell.col_idx] = (cell.kind, cell.text, cell.date_value)
        elif cell.row_idx > header_row:
            rows.append((cell.row_idx, cell.col_idx, cell.kind, cell.text, cell.number, cell.date_value))
            if chunk_rows is not None and len(rows) > chunk_rows:
                break
    else:
        yield rows, header
        return
    for _ in cells:  # validate the rest before emitting anything
        pass
    rows = []
    for cell in iter_sheet_cells(content):
        if cell.row_idx > header_row:
            rows.append((cell.row_idx, cell.col_idx, cell.kind, cell.text, cell.number, cell.date_value))
            if len(rows) >= chunk_rows:
                yield rows, header
                rows = []
    if rows:
        yield rows, header


def header_label(entry: tuple | None) -> tuple[str | None, date | None]:
    """(label_text, label_date) of a header cell."""
    if entry is None:
        return None, None
    kind, text, day = entry
    if kind == "date":
        return None, day
    return text, None
