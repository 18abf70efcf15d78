"""A small OpenDocument spreadsheet writer for building test workbooks."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = (
    'xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
    'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
    'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"'
)


def cell_xml(cell) -> str:
    """None: empty; str: text; int/float: float; ('pct', x); ('date', 'YYYY-MM-DD'); ('raw', xml)."""
    if cell is None:
        return "<table:table-cell/>"
    if isinstance(cell, tuple):
        kind, v = cell
        if kind == "pct":
            return (f'<table:table-cell office:value-type="percentage" office:value="{v}">'
                    f"<text:p>{v * 100}%</text:p></table:table-cell>")
        if kind == "date":
            return (f'<table:table-cell office:value-type="date" office:date-value="{v}">'
                    f"<text:p>{v}</text:p></table:table-cell>")
        if kind == "raw":
            return v
        raise ValueError(kind)
    if isinstance(cell, (int, float)):
        return (f'<table:table-cell office:value-type="float" office:value="{cell}">'
                f"<text:p>{cell}</text:p></table:table-cell>")
    return f'<table:table-cell office:value-type="string"><text:p>{escape(cell)}</text:p></table:table-cell>'


def row_xml(row, repeat: int = 1) -> str:
    attr = f' table:number-rows-repeated="{repeat}"' if repeat > 1 else ""
    return f"<table:table-row{attr}>{''.join(cell_xml(c) for c in row)}</table:table-row>"


def workbook(sheets: list[list], trailing_empty_rows: int = 1_048_000) -> bytes:
    """Zip bytes of a workbook. Each sheet is a list of rows; a row is a list of
    cells, or ('repeat', n, row) for a repeated row. The first sheet ends with a
    huge repeated empty run, as office suites write."""
    tables = []
    for i, rows in enumerate(sheets):
        body = []
        for row in rows:
            if isinstance(row, tuple) and row[0] == "repeat":
                body.append(row_xml(row[2], row[1]))
            else:
                body.append(row_xml(row))
        if i == 0 and trailing_empty_rows:
            body.append(
                f'<table:table-row table:number-rows-repeated="{trailing_empty_rows}">'
                '<table:table-cell table:number-columns-repeated="1024"/></table:table-row>'
            )
        tables.append(f'<table:table table:name="Sheet{i + 1}">{"".join(body)}</table:table>')
    content = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<office:document-content {NS} office:version="1.2"><office:body><office:spreadsheet>'
        f'{"".join(tables)}</office:spreadsheet></office:body></office:document-content>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("mimetype", "application/vnd.oasis.opendocument.spreadsheet")
        z.writestr("content.xml", content)
    return buf.getvalue()


def preamble() -> list[list]:
    """Eight rows above the header: a title, a blank run and a source note."""
    return [["Relatório mensal"], ("repeat", 6, [None]), ["Fonte: dados de teste"]]
