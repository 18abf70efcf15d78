"""Jobs over decoded sheet cells (sheet_cells)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.constants import GROUP_HEADER, METRIC_HEADER, TARGET_METRIC
from panelmart.operators import cells
from panelmart.plans.sql_fragments import label_month_sql, normalized_label_sql, number_sql, strip_sql
from panelmart.sources.tables import read_table


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def cells_to_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every data cell in long form with its row's group, metric and header label."""
    return cells.cells_to_long(_cells(spark, folder))


def cells_to_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Target-metric measurements from decoded cells, repeated rows kept."""
    return cells.cells_to_measurements(_cells(spark, folder))


def cell_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of target rows that give no measurement, with the reason."""
    return cells.cell_rejects(_cells(spark, folder))


def bad_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filled columns whose header is not a month."""
    return cells.bad_labels(_cells(spark, folder))


def sheet_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per decoded file: failure, rows, target rows, rows without group, outputs and rejects."""
    return cells.sheet_quality_report(_cells(spark, folder))


def unit_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Target measurements stored as fractions among percentages, or the reverse."""
    return cells.unit_errors(_cells(spark, folder))


# Expected-result SQL (DuckDB) of the sheet jobs, over the input tables registered as views.

_ROW_ATTRIBUTES_SQL = f"""
SELECT c.*, r.group_name, r.metric,
       coalesce(c.label_text IN ('{GROUP_HEADER}', '{METRIC_HEADER}'), false) AS is_id_cell,
       regexp_extract(c.source_file, '^(\\pL+)', 1) AS service,
       coalesce(CAST(date_trunc('month', c.label_date) AS DATE), {label_month_sql('c.label_text')}) AS month,
       CASE WHEN c.kind IN ('float', 'percentage', 'currency') THEN c.number
            WHEN c.kind = 'string' THEN {number_sql('c.text')} END AS value
FROM sheet_cells c
JOIN (
  SELECT source_file, row_idx,
         max(CASE WHEN label_text = '{GROUP_HEADER}' THEN text END) AS group_name,
         max(CASE WHEN label_text = '{METRIC_HEADER}' THEN {strip_sql('text')} END) AS metric
  FROM sheet_cells WHERE error IS NULL GROUP BY source_file, row_idx
) r ON c.source_file = r.source_file AND c.row_idx = r.row_idx
WHERE c.error IS NULL
"""

_TARGET_CELLS_SQL = f"""
SELECT *, CASE WHEN month IS NULL THEN 'not_a_month' WHEN value IS NULL THEN 'bad_value' END AS reason
FROM ({_ROW_ATTRIBUTES_SQL}) a
WHERE metric = '{TARGET_METRIC}' AND group_name IS NOT NULL AND NOT is_id_cell
"""

CELLS_TO_MEASUREMENTS_SQL = f"""
SELECT month, service, group_name, value FROM ({_TARGET_CELLS_SQL}) t WHERE reason IS NULL
"""

CELL_REJECTS_SQL = f"""
SELECT source_file, row_idx, col_idx, reason FROM ({_TARGET_CELLS_SQL}) t WHERE reason IS NOT NULL
"""

CELLS_TO_LONG_SQL = f"""
SELECT source_file, row_idx, col_idx, service, group_name, metric,
       CASE WHEN label_text IS NOT NULL THEN {normalized_label_sql('label_text')}
            ELSE strftime(label_date, '%Y-%m') END AS label,
       kind, text, number
FROM ({_ROW_ATTRIBUTES_SQL}) a WHERE NOT is_id_cell
"""

BAD_LABELS_SQL = f"""
SELECT source_file, col_idx, max(label_text) AS label_text, count(*) AS n_cells
FROM sheet_cells
WHERE error IS NULL AND NOT coalesce(label_text IN ('{GROUP_HEADER}', '{METRIC_HEADER}'), false)
  AND label_date IS NULL AND {label_month_sql('label_text')} IS NULL
GROUP BY source_file, col_idx
"""

SHEET_QUALITY_REPORT_SQL = f"""
SELECT f.source_file, f.failed,
       CASE WHEN f.failed THEN 0 ELSE coalesce(sheet_rows, 0) END AS sheet_rows,
       CASE WHEN f.failed THEN 0 ELSE coalesce(target_rows, 0) END AS target_rows,
       CASE WHEN f.failed THEN 0 ELSE coalesce(no_group, 0) END AS no_group,
       CASE WHEN f.failed THEN 0 ELSE coalesce(measurements, 0) END AS measurements,
       CASE WHEN f.failed THEN 0 ELSE coalesce(rejected_cells, 0) END AS rejected_cells
FROM (SELECT source_file, bool_or(error IS NOT NULL) AS failed FROM sheet_cells GROUP BY 1) f
LEFT JOIN (
  SELECT source_file, count(DISTINCT row_idx) AS sheet_rows,
         count(DISTINCT CASE WHEN metric = '{TARGET_METRIC}' THEN row_idx END) AS target_rows,
         count(DISTINCT CASE WHEN metric = '{TARGET_METRIC}' AND group_name IS NULL THEN row_idx END) AS no_group
  FROM ({_ROW_ATTRIBUTES_SQL}) a GROUP BY 1
) s ON f.source_file = s.source_file
LEFT JOIN (
  SELECT source_file, count(*) FILTER (WHERE reason IS NULL) AS measurements,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_cells
  FROM ({_TARGET_CELLS_SQL}) t GROUP BY 1
) m ON f.source_file = m.source_file
"""

UNIT_ERRORS_SQL = f"""
SELECT source_file, row_idx, col_idx, month, service, group_name, value, median,
       CASE WHEN value * 100 BETWEEN median / 2 AND median * 2 THEN value * 100 ELSE value / 100 END AS corrected
FROM (
  SELECT *, median(value) OVER (PARTITION BY service, group_name) AS median
  FROM ({_TARGET_CELLS_SQL}) t WHERE reason IS NULL
) m WHERE median > 0 AND NOT value BETWEEN median / 2 AND median * 2
  AND (value * 100 BETWEEN median / 2 AND median * 2 OR value / 100 BETWEEN median / 2 AND median * 2)
"""

METRIC_MEASUREMENTS_SQL = f"""
SELECT source_file, metric, month, service, group_name, value FROM ({_ROW_ATTRIBUTES_SQL}) a
WHERE NOT is_id_cell AND group_name IS NOT NULL AND metric IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL
"""
