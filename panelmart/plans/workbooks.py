"""Jobs over landed workbook files (workbook_files, a binary file listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.constants import METRIC_HEADER, TARGET_METRIC
from panelmart.functions import month_of_label, strip_unicode
from panelmart.operators import cells as cell_ops
from panelmart.session import cut_lineage
from panelmart.sources import workbooks
from panelmart.sources.tables import read_table

GRAIN = ("month", "service", "group_name")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files; their table has few splits, so they are dealt to all tasks."""
    return workbooks.spread_files(read_table(spark, folder, "workbook_files"))


def read_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every selected landed workbook into sheet cells."""
    return workbooks.read_workbooks(_files(spark, folder))


def workbook_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Selected workbooks that cannot be decoded."""
    return workbooks.workbook_rejects(_files(spark, folder))


def duplicate_workbooks(files: DataFrame) -> DataFrame:
    """Paths whose content bytes equal another path's: path, copy_group, copies.

    Files are grouped by a 256-bit content digest, computed once where the file
    is read, and by length, which a collision would also have to match.
    """
    keyed = cut_lineage(
        files.select("path", F.sha2(F.col("content"), 256).alias("digest"), F.length("content").alias("n"))
    )
    groups = keyed.groupBy("digest", "n").agg(
        F.min("path").alias("copy_group"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, ["digest", "n"]).select("path", "copy_group", "copies")


def duplicate_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with byte-identical content."""
    return duplicate_workbooks(read_table(spark, folder, "workbook_files"))


def workbook_cells(files: DataFrame, header_row: int = 8, include_header: bool = False) -> DataFrame:
    """Decoded cells of selected files with their path and modification time."""
    return workbooks.decode_workbooks(
        workbooks.select_workbooks(files),
        header_row,
        passthrough=("path", "modification_time"),
        include_header=include_header,
    )


def workbook_measurements(
    files: DataFrame, target: str = TARGET_METRIC, header_row: int = 8
) -> DataFrame:
    """One measurement per grain from landed workbooks, the newest file winning.

    A grain found in several files keeps the value from the latest
    modification_time, then the greatest path, then the greatest row_idx.
    The decoded cells are written once, since both the header lookup and the
    measurements read them.
    """
    cells = cut_lineage(workbook_cells(files, header_row))
    measured = cell_ops.target_cells(cells, target, file_key="path").where(F.col("reason").isNull())
    winner = F.max(F.struct("modification_time", "path", "row_idx", "value", "source_file"))
    return (
        measured.groupBy(*GRAIN)
        .agg(winner.alias("w"))
        .select(*GRAIN, F.col("w.value").alias("value"), F.col("w.source_file").alias("source_file"))
    )


def workbook_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Target measurements straight from landed workbooks."""
    return workbook_measurements(_files(spark, folder))


def workbook_inventory(
    files: DataFrame,
    target: str = TARGET_METRIC,
    header_row: int = 8,
    metric_header: str = METRIC_HEADER,
) -> DataFrame:
    """Per landed path: selected, decodable, data rows, target rows, month columns.

    Decoded cells are reduced to one row per sheet row first (is it a data
    row, does it hold the target metric, how many month headers), then
    summed per path: two grouped aggregations, no distinct counts.
    """
    decoded = workbook_cells(files, header_row, include_header=True)
    is_header = F.col("row_idx") == header_row
    is_month_header = is_header & ((F.col("kind") == "date") | month_of_label(F.col("text")).isNotNull())
    is_target_cell = (
        ~is_header & (F.col("label_text") == metric_header) & (strip_unicode("text") == F.lit(target))
    )
    per_row = decoded.groupBy("path", "row_idx").agg(
        F.max(F.col("error").isNotNull()).alias("failed"),
        F.count_if(is_month_header).alias("month_headers"),
        F.max(F.coalesce(is_target_cell, F.lit(False))).alias("target"),
    )
    is_data = F.col("row_idx").isNotNull() & (F.col("row_idx") != header_row)
    stats = per_row.groupBy("path").agg(
        F.max("failed").alias("failed"),
        F.count_if(is_data).alias("data_rows"),
        F.count_if(is_data & F.col("target")).alias("target_rows"),
        F.sum("month_headers").alias("month_columns"),
    )
    name = workbooks.select_workbooks(files).select("path", F.lit(True).alias("selected"))
    listing = files.select("path").join(name, "path", "left").join(stats, "path", "left")
    decodable = F.when(F.col("selected"), ~F.coalesce(F.col("failed"), F.lit(False)))
    return listing.select(
        "path",
        F.coalesce(F.col("selected"), F.lit(False)).alias("selected"),
        decodable.alias("decodable"),
        *[
            F.when(decodable, F.coalesce(F.col(c), F.lit(0)).cast("bigint")).alias(c)
            for c in ("data_rows", "target_rows", "month_columns")
        ],
    )


def workbook_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the landing folder."""
    return workbook_inventory(_files(spark, folder))




# Expected-result SQL (DuckDB) of the file-listing jobs, over the input tables registered as views.

DUPLICATE_WORKBOOKS_SQL = """
SELECT path, min(path) OVER (PARTITION BY content) AS copy_group, count(*) OVER (PARTITION BY content) AS copies
FROM workbook_files QUALIFY count(*) OVER (PARTITION BY content) >= 2
"""
