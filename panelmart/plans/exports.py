"""Jobs over the landed long-form export rows (indicator_rows)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.constants import SUCCESSOR_METRIC, TARGET_METRIC
from panelmart.functions import month_of_label, normalize_month_label, parse_number, stored_value
from panelmart.operators import analytics, exports, history, landings, names, ranking, restatements, series, trends
from panelmart.plans.sql_fragments import label_month_sql, normalized_label_sql, number_sql, stored_sql, strip_sql
from panelmart.session import durable_dir
from panelmart.sources.tables import read_table
from panelmart.plans.reports import _listed as _listed_sql


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_rows")


def exports_to_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current target measurements, the latest valid landing winning."""
    return exports.exports_to_measurements(_rows(spark, folder))


def export_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows that cannot become measurements, with the first reason."""
    return exports.export_rejects(_rows(spark, folder))


def all_metric_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current measurements of every metric."""
    return exports.all_metric_measurements(_rows(spark, folder))


def metric_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics after trimming, with rows, spellings and groups."""
    return exports.metric_catalog(_rows(spark, folder))


def metric_compatibility_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each other metric overlaps and agrees with the target, before their histories are joined."""
    return trends.metric_compatibility(exports.all_metric_measurements(_rows(spark, folder)))


def unified_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The target's history joined with its successor's, without a step where the metric changes."""
    return series.unified_history(exports.all_metric_measurements(_rows(spark, folder)), SUCCESSOR_METRIC)


def level_shifts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which each group's indicator moved to another lasting level."""
    return series.level_shifts(exports.exports_to_measurements(_rows(spark, folder)))


def market_change_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's monthly change, split by whether groups moved or only other groups reported."""
    return series.market_change_breakdown(exports.exports_to_measurements(_rows(spark, folder)))


def new_group_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Known groups whose names are so close to a new one that it may be a typing error."""
    return names.new_name_suggestions(_rows(spark, folder), read_table(spark, folder, "mart_groups"))


def _history(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Every landing so far, and the folder that keeps what belongs to this source.

    Landings are appended to a table under the checkpoint folder, so earlier
    ones stay when the source is cleaned up.
    """
    kept = f"{durable_dir(spark)}/panelmart_history/parts-{hashlib.sha1(folder.encode()).hexdigest()[:12]}"
    return history.append_landings(_rows(spark, folder), f"{kept}/landings"), kept


def measurement_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every value the indicator has had, with the period in which it was current."""
    return history.value_versions(_history(spark, folder)[0])


def report_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that a month's published market figures have had, kept in a stored table."""
    landed, kept = _history(spark, folder)
    return restatements.keep_states(landed, f"{kept}/market_states")


def relanded_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export files landed more than once."""
    return landings.relanded_files(_rows(spark, folder))


def revision_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a published target value across landings."""
    return landings.revision_audit(_rows(spark, folder))


def landing_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: rows, target rows, rejects by reason, valid rows, months."""
    return landings.landing_quality_report(_rows(spark, folder))


def late_landings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: months covered, lag in days and superseded rows."""
    return landings.late_landings(_rows(spark, folder))


def current_measurement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current measurements with their stored four-decimal value."""
    return exports.with_stored_value(exports.exports_to_measurements(_rows(spark, folder)))


def current_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ranking per service on the current export measurements."""
    rows = current_measurement_rows(spark, folder)
    return ranking.ranking(rows, nulls_first=False).orderBy(*ranking.REPORT_ORDER)


def current_relative_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relative performance of the listed groups on the current export measurements.

    A measurement is unique per (month, service, group), so ordering a
    group's rows by month then service is total.
    """
    rows = current_measurement_rows(spark, folder).withColumn("fact_id", F.lit(0))
    return analytics.relative_performance(rows).orderBy("month")


def approx_distinct_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct groups per month and service.

    Every grain with a valid target row yields exactly one measurement, so
    the sketch runs over the valid rows directly and skips the latest-landing
    shuffle that exact measurements need.
    """
    valid = exports.target_rows(_rows(spark, folder)).where(F.col("reason").isNull())
    return analytics.approx_distinct_groups(valid)


def month_label_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct header label with its normalised text and month."""
    labels = (
        _rows(spark, folder).select(F.col("month_label").alias("label"))
        .unionByName(read_table(spark, folder, "sheet_cells").select(F.col("label_text").alias("label")))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    normalized = normalize_month_label("label")
    return labels.select("label", normalized.alias("normalized"), month_of_label("label").alias("month"))


def value_parse_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw value text with its number and stored form."""
    cells = read_table(spark, folder, "sheet_cells").where(F.col("kind") == "string")
    raws = (
        _rows(spark, folder).select(F.col("raw_value").alias("raw"))
        .unionByName(cells.select(F.col("text").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    value = parse_number("raw")
    return raws.select("raw", value.alias("value"), stored_value(value).alias("stored"))


# Expected-result SQL (DuckDB) of the export jobs, over the input tables registered as views.

_CLASSIFIED_SQL = f"""
SELECT row_id, source_file, loaded_at, service, group_name, metric AS raw_metric,
       {strip_sql('metric')} AS metric, {label_month_sql('month_label')} AS month,
       {number_sql('raw_value')} AS value
FROM indicator_rows
"""

_REASONED_SQL = f"""
SELECT *, CASE WHEN group_name IS NULL THEN 'null_group' WHEN month IS NULL THEN 'not_a_month'
               WHEN value IS NULL THEN 'bad_value' END AS reason
FROM ({_CLASSIFIED_SQL}) c
"""

_TARGET_SQL = f"SELECT * FROM ({_REASONED_SQL}) r WHERE metric = '{TARGET_METRIC}'"

EXPORTS_TO_MEASUREMENTS_SQL = f"""
SELECT month, service, group_name, value, source_file, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY month, service, group_name ORDER BY loaded_at DESC, row_id DESC) AS rn
  FROM ({_TARGET_SQL}) t WHERE reason IS NULL
) w WHERE rn = 1
"""

EXPORT_REJECTS_SQL = f"SELECT row_id, source_file, reason FROM ({_TARGET_SQL}) t WHERE reason IS NOT NULL"

ALL_METRIC_MEASUREMENTS_SQL = f"""
SELECT metric, month, service, group_name, value, source_file, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY metric, month, service, group_name ORDER BY loaded_at DESC, row_id DESC) AS rn
  FROM ({_REASONED_SQL}) t WHERE reason IS NULL
) w WHERE rn = 1
"""

METRIC_COMPATIBILITY_SQL = f"""
WITH m AS ({ALL_METRIC_MEASUREMENTS_SQL}),
t AS (SELECT month, service, group_name, value AS wanted FROM m WHERE metric = '{TARGET_METRIC}'),
p AS (SELECT m.metric, m.value, t.wanted FROM m LEFT JOIN t USING (month, service, group_name)
      WHERE m.metric <> '{TARGET_METRIC}')
SELECT metric, count(wanted) AS shared, (SELECT count(*) FROM t) - count(wanted) AS target_only,
       count(*) - count(wanted) AS metric_only, avg(wanted) AS target_mean,
       avg(value) FILTER (WHERE wanted IS NOT NULL) AS metric_mean,
       CASE WHEN count(DISTINCT wanted) > 1 AND count(DISTINCT value) FILTER (WHERE wanted IS NOT NULL) > 1
            THEN corr(value, wanted) END AS correlation
FROM p GROUP BY metric
"""

MEASUREMENT_HISTORY_SQL = f"""
WITH c AS (
  SELECT month, service, group_name, loaded_at, arg_max(value, row_id) AS value,
         arg_max(source_file, row_id) AS source_file
  FROM ({_TARGET_SQL}) t WHERE reason IS NULL GROUP BY month, service, group_name, loaded_at),
v AS (
  SELECT * FROM c QUALIFY
    lag(value) OVER (PARTITION BY month, service, group_name ORDER BY loaded_at) IS DISTINCT FROM value)
SELECT month, service, group_name, value, source_file, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY month, service, group_name ORDER BY loaded_at) AS valid_to
FROM v
"""

METRIC_CATALOG_SQL = f"""
SELECT {strip_sql('metric')} AS metric, count(*) AS n_rows, count(DISTINCT metric) AS spellings,
       count(DISTINCT group_name) AS groups
FROM indicator_rows GROUP BY 1
"""

MONTH_LABEL_MAP_SQL = f"""
SELECT label, {normalized_label_sql('label')} AS normalized, {label_month_sql('label')} AS month
FROM (SELECT month_label AS label FROM indicator_rows UNION SELECT label_text FROM sheet_cells) l
WHERE label IS NOT NULL
"""

VALUE_PARSE_MAP_SQL = f"""
SELECT raw, {number_sql('raw')} AS value, {stored_sql(number_sql('raw'))} AS stored
FROM (SELECT raw_value AS raw FROM indicator_rows UNION SELECT text FROM sheet_cells WHERE kind = 'string') v
WHERE raw IS NOT NULL
"""

RELANDED_FILES_SQL = """
SELECT source_file, count(*) AS landings, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min(n, loaded_at) AS rows_first, arg_max(n, loaded_at) AS rows_last
FROM (SELECT source_file, loaded_at, count(*) AS n FROM indicator_rows GROUP BY 1, 2) l
GROUP BY source_file HAVING count(*) >= 2
"""

REVISION_AUDIT_SQL = f"""
SELECT row_id AS new_row_id, month, service, group_name, old_value, value AS new_value,
       old_source_file, source_file AS new_source_file, loaded_at AS new_loaded_at
FROM (
  SELECT *, lag(value) OVER w AS old_value, lag(source_file) OVER w AS old_source_file
  FROM ({_TARGET_SQL}) t WHERE reason IS NULL
  WINDOW w AS (PARTITION BY month, service, group_name ORDER BY loaded_at, row_id)
) x WHERE old_value IS NOT NULL AND old_value <> value
"""

LANDING_QUALITY_REPORT_SQL = f"""
SELECT source_file, loaded_at, count(*) AS n_rows,
       count(*) FILTER (WHERE metric = '{TARGET_METRIC}') AS target_rows,
       count(*) FILTER (WHERE metric = '{TARGET_METRIC}' AND reason = 'null_group') AS null_group,
       count(*) FILTER (WHERE metric = '{TARGET_METRIC}' AND reason = 'not_a_month') AS not_a_month,
       count(*) FILTER (WHERE metric = '{TARGET_METRIC}' AND reason = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE metric = '{TARGET_METRIC}' AND reason IS NULL) AS valid_rows,
       count(DISTINCT CASE WHEN metric = '{TARGET_METRIC}' AND reason IS NULL THEN month END) AS months
FROM ({_REASONED_SQL}) r GROUP BY source_file, loaded_at
"""

LATE_LANDINGS_SQL = f"""
SELECT v.source_file, v.loaded_at, first_month, last_month, valid_rows,
       CAST(date_diff('day', CAST(last_month + INTERVAL 1 MONTH AS DATE), CAST(v.loaded_at AS DATE)) AS INTEGER) AS lag_days,
       valid_rows - coalesce(wins, 0) AS superseded
FROM (
  SELECT source_file, loaded_at, min(month) AS first_month, max(month) AS last_month, count(*) AS valid_rows
  FROM ({_TARGET_SQL}) t WHERE reason IS NULL GROUP BY 1, 2
) v LEFT JOIN (
  SELECT source_file, loaded_at, count(*) AS wins FROM ({EXPORTS_TO_MEASUREMENTS_SQL}) m GROUP BY 1, 2
) w ON v.source_file = w.source_file AND v.loaded_at = w.loaded_at
"""

_STORED_MEASUREMENTS_SQL = f"""
SELECT month, service, group_name, {stored_sql('value')} AS value FROM ({EXPORTS_TO_MEASUREMENTS_SQL}) m
"""

CURRENT_RANKING_SQL = f"""
SELECT strftime(a.month, '%Y-%m') AS month, a.service, a.group_name, a.value,
       1 + (SELECT count(*) FROM ({_STORED_MEASUREMENTS_SQL}) b
            WHERE b.month = a.month AND b.service = a.service AND b.value > a.value) AS rank
FROM ({_STORED_MEASUREMENTS_SQL}) a
"""

DIM_SERVICE_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY service COLLATE "binary") AS service_id, service
FROM (SELECT DISTINCT service FROM ({EXPORTS_TO_MEASUREMENTS_SQL}) m) s
"""

DIM_GROUP_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY group_name COLLATE "binary") AS group_id, group_name
FROM (SELECT DISTINCT group_name FROM ({EXPORTS_TO_MEASUREMENTS_SQL}) m) g
"""

DIM_MONTH_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY month) AS month_id, month,
       CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num
FROM (SELECT DISTINCT month FROM ({EXPORTS_TO_MEASUREMENTS_SQL}) m) d
"""

FACT_KEYS_SQL = f"""
SELECT row_number() OVER (ORDER BY m.month, m.service COLLATE "binary", m.group_name COLLATE "binary") AS fact_id,
       d.month_id, s.service_id, g.group_id, {stored_sql('m.value')} AS value
FROM ({EXPORTS_TO_MEASUREMENTS_SQL}) m
JOIN ({DIM_MONTH_BUILD_SQL}) d ON m.month = d.month
JOIN ({DIM_SERVICE_BUILD_SQL}) s ON m.service = s.service
JOIN ({DIM_GROUP_BUILD_SQL}) g ON m.group_name = g.group_name
"""

CURRENT_RELATIVE_PERFORMANCE_SQL = f"""
WITH m AS ({_STORED_MEASUREMENTS_SQL}),
c AS (
  SELECT month, group_name, CAST(value AS DOUBLE) AS value,
         lag(CAST(value AS DOUBLE)) OVER (PARTITION BY group_name ORDER BY month, service COLLATE "binary") AS prev
  FROM m
),
mk AS (
  SELECT month, mean, lag(mean) OVER (ORDER BY month) AS prev_mean FROM (
    SELECT month, CAST(sum(value) AS DOUBLE) / count(value) AS mean FROM m GROUP BY month) a
),
k AS (
  SELECT c.month, c.group_name, (c.value - c.prev) / c.prev AS own,
         (mk.mean - mk.prev_mean) / mk.prev_mean AS market
  FROM c JOIN mk ON c.month = mk.month
  WHERE c.prev <> 0 AND mk.prev_mean <> 0 AND c.value IS NOT NULL AND mk.mean IS NOT NULL
)
SELECT strftime(month, '%Y-%m') AS month, max(100 * market) AS market_change_pct,
       {_listed_sql('100 * (own - market)')}
FROM k GROUP BY month
"""

UNIFIED_HISTORY_SQL = f"""
SELECT month, service, group_name, CASE WHEN t IS NULL THEN 'successor' ELSE 'target' END AS origin,
       coalesce(t, round(s + gap, 9)) AS value, round(gap, 9) AS level_gap, shared
FROM (
  SELECT *, avg(t - s) OVER w AS gap, count(t - s) OVER w AS shared FROM (
    SELECT month, service, group_name, max(CASE WHEN metric = '{TARGET_METRIC}' THEN value END) AS t,
           max(CASE WHEN metric = '{SUCCESSOR_METRIC}' THEN value END) AS s
    FROM ({ALL_METRIC_MEASUREMENTS_SQL}) a WHERE metric IN ('{TARGET_METRIC}', '{SUCCESSOR_METRIC}') GROUP BY ALL
  ) m WINDOW w AS (PARTITION BY service, group_name)
) g
"""

LEVEL_SHIFTS_SQL = f"""
SELECT service, group_name, month AS shift_month, n1 AS n_before, n - n1 AS n_after,
       s1 / n1 / 10000 AS mean_before, (s - s1) / (n - n1) / 10000 AS mean_after,
       CASE WHEN n * q > s * s THEN round((s1 * n - n1 * s)::DOUBLE ^ 2 / (n1 * (n - n1)) / (n * q - s * s), 9) END AS explained
FROM (
  SELECT *, count(*) OVER v AS n, sum(x) OVER v AS s, sum(x * x) OVER v AS q,
         count(*) OVER w AS n1, sum(x) OVER w AS s1
  FROM (SELECT *, CAST(value * 10000 AS HUGEINT) AS x FROM ({_STORED_MEASUREMENTS_SQL}) e WHERE value IS NOT NULL) u
  WINDOW v AS (PARTITION BY service, group_name),
         w AS (PARTITION BY service, group_name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) c WHERE n1 >= 6 AND n - n1 >= 6
QUALIFY row_number() OVER (
  PARTITION BY service, group_name ORDER BY round((s1 * n - n1 * s)::DOUBLE ^ 2 / (n1 * (n - n1)), 3) DESC, month) = 1
"""

MARKET_CHANGE_BREAKDOWN_SQL = f"""
WITH m AS (SELECT * FROM ({_STORED_MEASUREMENTS_SQL}) e WHERE value IS NOT NULL),
steps AS (
  SELECT service, month, lag(month) OVER (PARTITION BY service ORDER BY month) AS prev_month
  FROM (SELECT DISTINCT service, month FROM m) d),
pairs AS (
  SELECT s.month, s.service, s.prev_month, a.value AS now, b.value AS before
  FROM steps s JOIN (SELECT DISTINCT service, group_name FROM m) g ON g.service = s.service
  LEFT JOIN m a ON a.month = s.month AND a.service = s.service AND a.group_name = g.group_name
  LEFT JOIN m b ON b.month = s.prev_month AND b.service = s.service AND b.group_name = g.group_name
  WHERE s.prev_month IS NOT NULL)
SELECT month, service, prev_month, stayed, entered, gone, round(change, 9) AS change,
       round(like_for_like, 9) AS like_for_like, round(change - like_for_like, 9) AS membership FROM (
  SELECT month, service, prev_month, count(*) FILTER (now IS NOT NULL AND before IS NOT NULL) AS stayed,
         count(*) FILTER (now IS NOT NULL AND before IS NULL) AS entered,
         count(*) FILTER (now IS NULL AND before IS NOT NULL) AS gone,
         avg(now) - avg(before) AS change,
         avg(now) FILTER (before IS NOT NULL) - avg(before) FILTER (now IS NOT NULL) AS like_for_like
  FROM pairs GROUP BY month, service, prev_month) p
"""

NEW_GROUP_SUGGESTIONS_SQL = f"""
SELECT new_name, known_name, CAST(levenshtein(n, k) AS INTEGER) AS distance FROM (
  SELECT DISTINCT group_name AS new_name, lower({strip_sql('group_name')}) AS n FROM indicator_rows
  WHERE group_name NOT IN (SELECT group_name FROM mart_groups WHERE group_name IS NOT NULL)
) a, (SELECT DISTINCT group_name AS known_name, lower({strip_sql('group_name')}) AS k FROM mart_groups) b
WHERE levenshtein(n, k) <= 2
"""

REPORT_RESTATEMENTS_SQL = f"""
WITH figures AS (
  SELECT t, service, month, count({stored_sql('value')}) AS n, sum({stored_sql('value')}) AS total FROM (
    SELECT t.loaded_at AS t, r.service, r.month, r.group_name, arg_max(r.value, (r.loaded_at, r.row_id)) AS value
    FROM (SELECT DISTINCT loaded_at FROM indicator_rows) t
    JOIN (SELECT * FROM ({_TARGET_SQL}) v WHERE reason IS NULL) r ON r.loaded_at <= t.loaded_at GROUP BY ALL
  ) m GROUP BY ALL),
states AS (
  SELECT *, lag(month) OVER w AS prev_month, lag(n) OVER w AS prev_n, lag(total) OVER w AS prev_total
  FROM figures WINDOW w AS (PARTITION BY t, service ORDER BY month)),
means AS (SELECT *, total::DOUBLE / nullif(n, 0) AS mean, prev_total::DOUBLE / nullif(prev_n, 0) AS prev_mean FROM states)
SELECT month, service, t AS published_at, n AS n_values, mean AS market_mean, prev_month,
       round((mean - prev_mean) / nullif(prev_mean, 0), 9) AS market_change
FROM means WINDOW w AS (PARTITION BY service, month ORDER BY t)
QUALIFY row_number() OVER w = 1 OR (n, total, prev_month, prev_n, prev_total) IS DISTINCT FROM
  (lag(n) OVER w, lag(total) OVER w, lag(prev_month) OVER w, lag(prev_n) OVER w, lag(prev_total) OVER w)
"""
