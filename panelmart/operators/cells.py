"""Decoded sheet cells to the long form, measurements and rejects.

The spreadsheet scan yields one row per non-empty cell below the header, with
its column's header attached (``label_text`` or ``label_date``). A sheet row
is (source_file, row_idx); its group and metric are the cells under the group
and metric headers. Those two attributes are spread to the row's other cells
with a window partitioned by sheet row: one shuffle, no join, and a sheet row
has only as many cells as the sheet has columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.constants import GROUP_HEADER, METRIC_HEADER, TARGET_METRIC
from panelmart.functions import (
    leading_letters,
    normalize_month_label,
    parse_number,
    strip_unicode,
)
from panelmart.functions.labels import with_label_months
from panelmart.session import cut_lineage

SHEET_ROW = ("source_file", "row_idx")
CELL_KEY = ("source_file", "row_idx", "col_idx")


def cell_value(kind: Column, text: Column, number: Column) -> Column:
    """The number a cell holds: numeric cells as stored, text cells parsed, else null."""
    return (
        F.when(kind.isin("float", "percentage", "currency"), number)
        .when(kind == "string", parse_number(text))
    )


def with_row_attributes(
    cells: DataFrame,
    group_header: str = GROUP_HEADER,
    metric_header: str = METRIC_HEADER,
    file_key: str = "source_file",
) -> DataFrame:
    """Decoded cells (error rows dropped) with their row's group and trimmed metric.

    Adds ``group_name`` (as written), ``metric``, ``is_id_cell`` (the group or
    metric cell itself) and ``service`` (leading letters of the file name).
    ``file_key`` names the column identifying a file
    (the full path when names may repeat across folders).
    """
    row = Window.partitionBy(file_key, "row_idx")
    label = F.col("label_text")
    return (
        cells.where(F.col("error").isNull())
        .withColumn(
            "group_name", F.max(F.when(label == group_header, F.col("text"))).over(row)
        )
        .withColumn(
            "metric",
            F.max(F.when(label == metric_header, strip_unicode("text"))).over(row),
        )
        .withColumn("is_id_cell", F.coalesce(label.isin(group_header, metric_header), F.lit(False)))
        .withColumn("service", leading_letters("source_file"))
    )


def cells_to_long(cells: DataFrame, **headers: str) -> DataFrame:
    """Every data cell with file, service, group, metric and normalised header label."""
    rows = with_row_attributes(cells, **headers)
    label = (
        F.when(F.col("label_text").isNotNull(), normalize_month_label("label_text"))
        .otherwise(F.date_format("label_date", "yyyy-MM"))
    )
    return rows.where(~F.col("is_id_cell")).select(
        *CELL_KEY, "service", "group_name", "metric", label.alias("label"), "kind", "text", "number"
    )


def metric_measurements(cells: DataFrame, **headers: str) -> DataFrame:
    """Monthly measurements of every metric: source_file, metric, month, service, group_name, value.

    Cells need a group, a metric, a month for a header and a number; repeated rows all stay.
    """
    dated = with_label_months(cells.where(F.col("error").isNull()), "label_text", "_text_month")
    month = F.coalesce(F.trunc("label_date", "month"), F.col("_text_month"))
    value = cell_value(F.col("kind"), F.col("text"), F.col("number"))
    rows = with_row_attributes(dated, **headers).where(~F.col("is_id_cell"))
    found = rows.select("source_file", "metric", month.alias("month"), "service", "group_name", value.alias("value"))
    return found.dropna(subset=["metric", "month", "group_name", "value"])


def target_cells(cells: DataFrame, target: str = TARGET_METRIC, **headers: str) -> DataFrame:
    """Data cells of sheet rows holding ``target`` and a group, with ``reason``.

    Adds ``month`` and ``value`` too. ``reason`` is null for a cell that yields a
    measurement, else 'not_a_month' or 'bad_value'.
    """
    dated = with_label_months(cells.where(F.col("error").isNull()), "label_text", "_text_month")
    rows = (
        with_row_attributes(dated, **headers)
        .withColumn("month", F.coalesce(F.trunc("label_date", "month"), F.col("_text_month")))
        .withColumn("value", cell_value(F.col("kind"), F.col("text"), F.col("number")))
        .drop("_text_month")
    )
    reason = F.when(F.col("month").isNull(), F.lit("not_a_month")).when(
        F.col("value").isNull(), F.lit("bad_value")
    )
    return rows.where(
        (F.col("metric") == F.lit(target)) & F.col("group_name").isNotNull() & ~F.col("is_id_cell")
    ).withColumn("reason", reason)


def unit_errors(cells: DataFrame, target: str = TARGET_METRIC, factor: float = 100.0, **headers: str) -> DataFrame:
    """Measurements stored in another unit than the rest of their series, such as fractions among percentages.

    A value fits its series (service, group_name) if it lies between half and
    twice the median. One that doesn't, but would if multiplied or divided by
    ``factor``, is returned with its cell and ``corrected``, the number that fits.
    The exact median keeps a series' distinct values with their counts, not its rows.
    """
    series = ("service", "group_name")
    found = target_cells(cells, target, **headers).where(F.col("reason").isNull())
    found = found.select(*CELL_KEY, "month", *series, "value")
    medians = found.groupBy(*series).agg(F.median("value").alias("median")).where(F.col("median") > 0)

    def fits(number: Column) -> Column:
        return number.between(F.col("median") / 2, F.col("median") * 2)

    value = F.col("value")
    corrected = F.when(fits(value * factor), value * factor).when(fits(value / factor), value / factor)
    rows = found.join(medians, list(series)).where(~fits(value)).withColumn("corrected", corrected)
    return rows.where(F.col("corrected").isNotNull()).select(*CELL_KEY, "month", *series, "value", "median", "corrected")


class BadLabelError(ValueError):
    """Filled columns whose header is not a month."""


def cells_to_measurements(
    cells: DataFrame,
    target: str = TARGET_METRIC,
    on_bad_label: str = "reject",
    **headers: str,
) -> DataFrame:
    """One measurement per month cell of a target row: month, service, group_name, value.

    Cells under a header that is no month go to ``cell_rejects``. With
    ``on_bad_label='raise'`` the bad columns are checked first, over every
    metric's rows. If there are any, all are written to a table and
    ``BadLabelError`` names it, before anything is computed.
    """
    if on_bad_label == "raise":
        bad = cut_lineage(bad_labels(cells, **{k: v for k, v in headers.items() if k != "file_key"}))
        if n := bad.count():
            one, table = bad.first(), bad.inputFiles()[0].rpartition("/")[0]
            example = f"{one['source_file']} column {one['col_idx']} {one['label_text']!r}"
            raise BadLabelError(f"{n} columns without a month header, such as {example}; all listed in {table}")
    return (
        target_cells(cells, target, **headers)
        .where(F.col("reason").isNull())
        .select("month", "service", "group_name", "value")
    )


def cell_rejects(cells: DataFrame, target: str = TARGET_METRIC, **headers: str) -> DataFrame:
    """Cells of target rows that give no measurement, with the reason."""
    return (
        target_cells(cells, target, **headers)
        .where(F.col("reason").isNotNull())
        .select(*CELL_KEY, "reason")
    )


def bad_labels(
    cells: DataFrame,
    group_header: str = GROUP_HEADER,
    metric_header: str = METRIC_HEADER,
) -> DataFrame:
    """Filled columns whose header is neither an identifier nor a month.

    Each cell is tested against its own header (headers are looked up once
    per distinct spelling); the failing cells are counted per column.
    """
    label = F.col("label_text")
    candidates = (
        cells.where(F.col("error").isNull())
        .where(~F.coalesce(label.isin(group_header, metric_header), F.lit(False)))
        .where(F.col("label_date").isNull())
    )
    return (
        with_label_months(candidates, "label_text", "_month")
        .where(F.col("_month").isNull())
        .groupBy("source_file", "col_idx")
        .agg(F.max("label_text").alias("label_text"), F.count(F.lit(1)).alias("n_cells"))
    )


def sheet_quality_report(cells: DataFrame, target: str = TARGET_METRIC, **headers: str) -> DataFrame:
    """Per file: failed decode, sheet rows, target rows, rows without group, outputs, rejects.

    Two grouped aggregations and no window: cells are first reduced to one
    row per sheet row (its group, metric, and counts of cells that do or do
    not yield a value), pre-aggregated on the map side, and those are summed
    per file. Error rows fold into the same pass.
    """
    group_header = headers.get("group_header", GROUP_HEADER)
    metric_header = headers.get("metric_header", METRIC_HEADER)
    label = F.col("label_text")
    valid = F.col("error").isNull()
    is_id = F.coalesce(label.isin(group_header, metric_header), F.lit(False))
    month = F.coalesce(F.trunc("label_date", "month"), F.col("_text_month"))
    good = month.isNotNull() & cell_value(F.col("kind"), F.col("text"), F.col("number")).isNotNull()
    per_row = (
        with_label_months(cells, "label_text", "_text_month")
        .groupBy("source_file", "row_idx")
        .agg(
            F.max(~valid).alias("has_error"),
            F.max(F.when(valid & (label == group_header), F.col("text"))).alias("group_name"),
            F.max(F.when(valid & (label == metric_header), strip_unicode("text"))).alias("metric"),
            F.count_if(valid & ~is_id & good).alias("n_good"),
            F.count_if(valid & ~is_id & ~good).alias("n_bad"),
        )
    )
    is_sheet_row = F.col("row_idx").isNotNull()
    is_target = is_sheet_row & (F.col("metric") == F.lit(target))
    has_group = F.col("group_name").isNotNull()
    counts = per_row.groupBy("source_file").agg(
        F.max("has_error").alias("failed"),
        F.count_if(is_sheet_row).alias("sheet_rows"),
        F.count_if(is_target).alias("target_rows"),
        F.count_if(is_target & ~has_group).alias("no_group"),
        F.sum(F.when(is_target & has_group, F.col("n_good")).otherwise(0)).alias("measurements"),
        F.sum(F.when(is_target & has_group, F.col("n_bad")).otherwise(0)).alias("rejected_cells"),
    )
    zero = F.lit(0).cast("bigint")
    return counts.select(
        "source_file",
        "failed",
        *[
            F.when(F.col("failed"), zero).otherwise(F.col(c).cast("bigint")).alias(c)
            for c in ("sheet_rows", "target_rows", "no_group", "measurements", "rejected_cells")
        ],
    )
