"""``spark.read.format("ods")``: a folder of spreadsheets as a table of their cells.

``register(spark)`` makes the format known to a session. Each workbook is one
partition, read where its task runs, so contents never pass through a table of
files first. Folders are opened with pyarrow, which knows local and mounted
paths and the usual object stores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmart.sources.workbooks import CELL_SCHEMA, decode_files


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it. ``file:/x`` is a local path."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Workbook(InputPartition):
    """One file of the folder."""

    path: str


class OdsReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options.get("path", "")
        self.header_row = int(options.get("headerRow", 8))

    def partitions(self) -> list[Workbook]:
        """The workbooks right in the folder, or the one that the path names."""
        system, path = _open(self.folder)
        info = system.get_file_info(path)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.folder)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(path))
        names = sorted(f.path for f in found if f.is_file and f.base_name.endswith(".ods"))
        return [Workbook(p) for p in names if p.rpartition("/")[2][0] not in "_."]

    def read(self, partition: Workbook) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.folder)
        with system.open_input_stream(partition.path) as stream:
            file = pd.DataFrame({"source_file": [partition.path.rpartition("/")[2]], "content": [stream.read()]})
        schema = to_arrow_schema(CELL_SCHEMA)
        for cells in decode_files(iter([file]), self.header_row):
            yield pa.RecordBatch.from_pandas(cells, schema=schema, preserve_index=False)


class OdsDataSource(DataSource):
    """Cells below the header of each workbook's first sheet. Option ``headerRow`` counts from 0; default 8.

    A file that can't be decoded gives one row with its error.
    """

    @classmethod
    def name(cls) -> str:
        return "ods"

    def schema(self) -> StructType:
        return CELL_SCHEMA

    def reader(self, schema: StructType) -> OdsReader:
        return OdsReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``ods`` known to ``spark``."""
    spark.dataSource.register(OdsDataSource)
