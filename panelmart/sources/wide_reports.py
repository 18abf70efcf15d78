"""Wide CSV reports, each with month columns of its own, read into one cell table.

Spark's CSV reader needs one set of columns for each read, so many reports with
differing columns would mean a job and a plan branch for each. Here one pass
turns the filled fields of all reports into the rows that the spreadsheet scan
gives, and every operator over sheet cells applies. Empty columns and lines
leave no trace.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.sources.workbooks import CELL_SCHEMA


def _fields(content: bytes | None, delimiter: str) -> Iterator[tuple[int, int, str | None, str]]:
    """Line, column, header and text of each filled field; an unquoted empty field isn't filled."""
    text = io.StringIO((content or b"").decode("utf-8-sig"), newline="")
    lines = csv.reader(text, delimiter=delimiter, quoting=csv.QUOTE_NOTNULL, strict=True)
    header = next(lines, None)
    if header is None:
        raise ValueError("empty file")
    for number, line in enumerate(lines, start=1):
        if len(line) > len(header):
            raise ValueError(f"line {number} has more fields than the header")
        for column, field in enumerate(line):
            if field is not None:
                yield number, column, header[column], field


def read_wide_reports(files: DataFrame, delimiter: str = ",", chunk_rows: int = 100_000) -> DataFrame:
    """The sheet-cell table of wide reports: ``files`` has source_file and content, CSV text in UTF-8.

    The first line names the columns; names may repeat or be missing. Every
    filled field below becomes a text cell. ``row_idx`` counts the lines. A
    report that can't be read becomes a single row with its error, and the
    others still load. A quoted empty text is filled.
    """
    columns = CELL_SCHEMA.fieldNames()

    def rows(found: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(found, columns=["source_file", "row_idx", "col_idx", "label_text", "text", "error"])
        kind = frame["error"].isna().map({True: "string", False: None})
        frame = frame.assign(kind=kind, label_date=None, number=None, date_value=None)
        return frame.astype({"row_idx": "Int32", "col_idx": "Int32"})[columns]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            for name, content in zip(batch["source_file"], batch["content"]):
                try:  # nothing is passed on from a report that breaks off
                    fields = _fields(content, delimiter)
                    first = list(islice(fields, chunk_rows))
                    longer = sum(1 for _ in fields) > 0
                except (ValueError, csv.Error) as exc:
                    found.append((name, None, None, None, None, str(exc) or type(exc).__name__))
                    continue
                for line, column, label, text in _fields(content, delimiter) if longer else first:
                    found.append((name, line, column, label, text, None))
                    if len(found) >= chunk_rows:
                        yield rows(found)
                        found = []
        if found:
            yield rows(found)

    return files.select("source_file", F.col("content").cast("binary").alias("content")).mapInPandas(read, CELL_SCHEMA)
