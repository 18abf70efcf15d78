"""The workbook scan: landed .ods files to the sheet-cell table.

Landed files arrive as a binary listing (path, modification_time, length,
content), as ``spark.read.format("binaryFile")`` produces. Decoding runs on
the executors with ``mapInPandas``, one file at a time and where the listing is
read, without moving file contents. A listing kept as a table of few splits
should go through ``spread_files`` first. A file that
fails to decode becomes a single row carrying its error, and the other files
still load.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions.text import last_path_segment
from panelmart.sources.ods import header_label, iter_decoded_chunks

CELL_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("label_text", T.StringType()),
    T.StructField("label_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("date_value", T.DateType()),
    T.StructField("error", T.StringType()),
]
CELL_SCHEMA = T.StructType(CELL_FIELDS)
_CELL_COLUMNS = [f.name for f in CELL_FIELDS]


def list_landed(spark: SparkSession, folder: str, pattern: str = "*.ods") -> DataFrame:
    """Binary listing of a landing folder: path, modification_time, length, content."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return listing.withColumnRenamed("modificationTime", "modification_time")


def is_workbook(path: str) -> Column:
    """Whether a path's file name ends in '.ods' and starts with neither '_' nor '.'."""
    name = last_path_segment(path)
    return name.endswith(".ods") & ~name.startswith("_") & ~name.startswith(".")


def select_workbooks(files: DataFrame) -> DataFrame:
    """The files that are workbooks by name, with ``source_file``, the name."""
    return files.withColumn("source_file", last_path_segment("path")).where(is_workbook("path"))


def spread_files(files: DataFrame) -> DataFrame:
    """Deal the files of a listing to all tasks by path; their contents go through a shuffle."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def decode_files(
    batches: Iterator[pd.DataFrame],
    header_row: int,
    passthrough: Sequence[str] = (),
    include_header: bool = False,
    chunk_rows: int = 100_000,
) -> Iterator[pd.DataFrame]:
    """Decode each file of each input batch; yield output frames of bounded size."""
    columns = [*_CELL_COLUMNS, *passthrough]
    for batch in batches:
        out: list[tuple] = []
        for record in batch.itertuples(index=False):
            source_file, content = record.source_file, record.content
            extra = tuple(getattr(record, c) for c in passthrough)
            try:
                first = True
                for rows, header in iter_decoded_chunks(content, header_row, chunk_rows):
                    labels = {c: header_label(h) for c, h in header.items()}
                    if include_header and first:
                        for c, (kind, text, day) in header.items():
                            lt, ld = labels[c]
                            out.append((source_file, header_row, c, lt, ld, kind, text, None, day, None) + extra)
                    first = False
                    for row_idx, col_idx, kind, text, number, day in rows:
                        lt, ld = labels.get(col_idx, (None, None))
                        out.append((source_file, row_idx, col_idx, lt, ld, kind, text, number, day, None) + extra)
                    if len(out) >= chunk_rows:
                        yield pd.DataFrame.from_records(out, columns=columns)
                        out = []
            except Exception as exc:  # any undecodable file becomes one error row
                message = str(exc) or type(exc).__name__
                out.append((source_file, None, None, None, None, None, None, None, None, message) + extra)
        if out:
            yield pd.DataFrame.from_records(out, columns=columns)


def decode_workbooks(
    files: DataFrame,
    header_row: int = 8,
    passthrough: tuple[str, ...] = (),
    include_header: bool = False,
) -> DataFrame:
    """Decode selected workbooks into the sheet-cell table.

    ``files`` needs ``source_file`` and ``content`` (see ``select_workbooks``).
    Columns named in ``passthrough`` (such as path and modification_time) are
    carried to every output row. With ``include_header`` the header cells are
    emitted too, at ``row_idx == header_row``.
    """
    extra_fields = [files.schema[c] for c in passthrough]
    schema = T.StructType(CELL_FIELDS + [T.StructField(f.name, f.dataType) for f in extra_fields])
    inputs = files.select("source_file", "content", *passthrough)
    cols = list(passthrough)
    return inputs.mapInPandas(
        lambda it: decode_files(it, header_row, cols, include_header), schema
    )


def read_workbooks(files: DataFrame, header_row: int = 8) -> DataFrame:
    """The sheet-cell table of every selected workbook in a binary listing."""
    return decode_workbooks(select_workbooks(files), header_row).select(*_CELL_COLUMNS)


def read_reports(spark: SparkSession, folder: str, header_row: int = 8) -> DataFrame:
    """Sheet cells of every workbook in a landing folder (not recursive).

    Spark's file listing skips names starting with '_' or '.' and empty
    files; the listing is split across tasks where it is read, so file
    contents are decoded in place.
    """
    return read_workbooks(list_landed(spark, folder), header_row)


def workbook_rejects(files: DataFrame, header_row: int = 8) -> DataFrame:
    """Selected workbooks that cannot be decoded: source_file, length, error."""
    selected = select_workbooks(files)
    decoded = decode_workbooks(selected, header_row, passthrough=("path", "length"))
    return decoded.where(F.col("error").isNotNull()).select("source_file", "length", "error")
