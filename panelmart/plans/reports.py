"""Report jobs over the loaded mart (mart_months, mart_services, mart_groups, mart_facts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.constants import LISTED_GROUPS
from panelmart.operators import analytics, checks, ranking, trends
from panelmart.operators.mart import fact_rows, mart_measurements
from panelmart.plans import views
from panelmart.plans.sql_fragments import strip_sql
from panelmart.sources.tables import read_mart, read_table


def _rows(spark: SparkSession, folder: str, require_service: bool | None) -> DataFrame:
    return fact_rows(read_mart(spark, folder), require_service=require_service)


def mart_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mart read back as fact_id, month, service, group_name, value."""
    return mart_measurements(read_mart(spark, folder))


def ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups ranked by value within each month and service, highest first; also the view ``mart_ranking``."""
    views.publish_over_files(spark, folder, "mart_ranking")
    return ranking.ranking(_rows(spark, folder, True)).orderBy(*ranking.REPORT_ORDER)


def ranking_top3_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking rows with rank 3 or better, ties included."""
    return ranking.ranking_top(_rows(spark, folder, True), 3).orderBy(*ranking.REPORT_ORDER)


def rank_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's best rank per month and service, and its move since last ranked."""
    return ranking.rank_changes(_rows(spark, folder, True))


def group_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact's month-over-month change against the group's preceding row."""
    rows = analytics.group_change(_rows(spark, folder, False))
    return rows.select("fact_id", "month", "group_name", "value", "prev_value", "own_change")


def group_change_by_service_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change within each (group, service) series."""
    rows = analytics.group_change(_rows(spark, folder, True), by_service=True)
    return rows.select("fact_id", "month", "service", "group_name", "value", "prev_value", "own_change")


def market_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """The market's monthly mean and its change from the previous month with data."""
    return analytics.market_series(_rows(spark, folder, None))


def market_series_by_service_job(spark: SparkSession, folder: str) -> DataFrame:
    """The market series within each service."""
    return analytics.market_series(_rows(spark, folder, True), by_service=True)


def relative_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Market change and the listed groups' spreads over it, per month; also the view ``mart_relative_performance``."""
    views.publish_over_files(spark, folder, "mart_relative_performance")
    return analytics.relative_performance(_rows(spark, folder, False)).orderBy("month")


def long_run_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's trend over its whole history beside that of its service's market."""
    return trends.long_run_trends(_rows(spark, folder, True))


def relative_performance_by_service_job(spark: SparkSession, folder: str) -> DataFrame:
    """Like-for-like relative performance per month and service."""
    return analytics.relative_performance(_rows(spark, folder, True), by_service=True)


def relative_performance_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spread over the market for every group and month."""
    return analytics.relative_performance_long(_rows(spark, folder, False))


def top_movers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the five groups whose change beat the market's by the most."""
    return analytics.top_movers(_rows(spark, folder, False), 5)


def group_value_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month by listed-group table of values."""
    return analytics.group_value_matrix(_rows(spark, folder, None))


def service_month_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and service: reporting groups and the spread of their values."""
    return analytics.service_month_summary(_rows(spark, folder, True))


def yearly_group_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's yearly average per service."""
    return analytics.yearly_group_average(_rows(spark, folder, True))


def group_month_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's span of reported months per service and the gaps inside it."""
    return analytics.group_month_coverage(_rows(spark, folder, True))


def approx_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile per month and service."""
    return analytics.value_quantiles(_rows(spark, folder, True))


def leader_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive months in which a group led its service."""
    return ranking.leader_streaks(_rows(spark, folder, True))


def yearly_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups ranked per year and service by their yearly average."""
    return ranking.yearly_ranking(analytics.yearly_group_average(_rows(spark, folder, True)))


def check_fact_grain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact grains held by more than one row."""
    return checks.check_fact_grain(read_mart(spark, folder).facts)


def check_natural_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row."""
    return checks.check_natural_keys(read_mart(spark, folder))


def check_required_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the required columns."""
    return checks.check_required_columns(read_mart(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys pointing at no dimension row."""
    return checks.check_foreign_keys(read_mart(spark, folder))


def check_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values exceeding declared sizes."""
    return checks.check_bounds(read_mart(spark, folder))


def integrity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of all five integrity checks."""
    return checks.integrity_report(read_mart(spark, folder))


def group_name_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group names that differ only by surrounding space or letter case."""
    mart_names = read_table(spark, folder, "mart_groups").select("group_name")
    export_names = read_table(spark, folder, "indicator_rows").select("group_name")
    return checks.group_name_collisions(mart_names.unionByName(export_names))




# Expected-result SQL (DuckDB) of the report jobs, over the input tables registered as views.

_ROWS_ANY_SERVICE = """
SELECT f.fact_id, m.month, s.service, g.group_name, f.value
FROM mart_facts f
JOIN mart_months m ON f.month_id = m.month_id
JOIN mart_groups g ON f.group_id = g.group_id
LEFT JOIN mart_services s ON f.service_id = s.service_id
"""

_ROWS_ALL_DIMS = """
SELECT f.fact_id, m.month, s.service, g.group_name, f.value
FROM mart_facts f
JOIN mart_months m ON f.month_id = m.month_id
JOIN mart_groups g ON f.group_id = g.group_id
JOIN mart_services s ON f.service_id = s.service_id
"""

MART_MEASUREMENTS_SQL = _ROWS_ALL_DIMS

_RANKED_ROWS_SQL = f"""
SELECT month, service, group_name, value,
       CAST(rank() OVER (PARTITION BY month, service ORDER BY value DESC NULLS FIRST) AS BIGINT) AS rank
FROM ({_ROWS_ALL_DIMS}) r
"""

RANKING_SQL = f"""
SELECT strftime(month, '%Y-%m') AS month, service, group_name, value, rank FROM ({_RANKED_ROWS_SQL}) k
"""

RANKING_TOP3_SQL = f"SELECT * FROM ({RANKING_SQL}) t WHERE rank <= 3"

GROUP_CHANGE_SQL = f"""
SELECT fact_id, month, group_name, value, prev_value,
       CASE WHEN prev_value <> 0 THEN (value - prev_value) / prev_value END AS own_change
FROM (
  SELECT fact_id, month, group_name, CAST(value AS DOUBLE) AS value,
         lag(CAST(value AS DOUBLE)) OVER (
           PARTITION BY group_name ORDER BY month, service ASC NULLS FIRST, fact_id) AS prev_value
  FROM ({_ROWS_ANY_SERVICE}) r
) t
"""

GROUP_CHANGE_BY_SERVICE_SQL = f"""
SELECT fact_id, month, service, group_name, value, prev_value,
       CASE WHEN prev_value <> 0 THEN (value - prev_value) / prev_value END AS own_change
FROM (
  SELECT fact_id, month, service, group_name, CAST(value AS DOUBLE) AS value,
         lag(CAST(value AS DOUBLE)) OVER (PARTITION BY group_name, service ORDER BY month, fact_id) AS prev_value
  FROM ({_ROWS_ALL_DIMS}) r
) t
"""


def _market_sql(rows: str, keys: str, partition: str) -> str:
    return f"""
SELECT {keys}, n_rows, n_values, market_mean, prev_month,
       CASE WHEN prev_mean <> 0 THEN (market_mean - prev_mean) / prev_mean END AS market_change
FROM (
  SELECT *, lag(month) OVER (PARTITION BY {partition} ORDER BY month) AS prev_month,
            lag(market_mean) OVER (PARTITION BY {partition} ORDER BY month) AS prev_mean
  FROM (
    SELECT {keys}, count(*) AS n_rows, count(value) AS n_values,
           CAST(sum(value) AS DOUBLE) / count(value) AS market_mean
    FROM ({rows}) r GROUP BY {keys}
  ) a
) b
"""


MARKET_SERIES_SQL = _market_sql(_ROWS_ANY_SERVICE, "month", "1")
MARKET_SERIES_BY_SERVICE_SQL = _market_sql(_ROWS_ALL_DIMS, "month, service", "service")


def _listed(value: str) -> str:
    return ",\n       ".join(
        f"max(CASE WHEN group_name = '{name}' THEN {value} END) AS {col}" for name, col in LISTED_GROUPS
    )


_SPREADS_SQL = f"""
SELECT c.month, c.group_name, 100 * m.market_change AS market_change_pct,
       100 * (c.own_change - m.market_change) AS spread_pct
FROM ({GROUP_CHANGE_SQL}) c JOIN ({MARKET_SERIES_SQL}) m ON c.month = m.month
WHERE c.own_change IS NOT NULL AND m.market_change IS NOT NULL
"""

RELATIVE_PERFORMANCE_SQL = f"""
SELECT strftime(month, '%Y-%m') AS month, max(market_change_pct) AS market_change_pct,
       {_listed('spread_pct')}
FROM ({_SPREADS_SQL}) s GROUP BY month
"""

RELATIVE_PERFORMANCE_BY_SERVICE_SQL = f"""
SELECT strftime(c.month, '%Y-%m') AS month, c.service, max(100 * m.market_change) AS market_change_pct,
       {_listed('100 * (c.own_change - m.market_change)')}
FROM ({GROUP_CHANGE_BY_SERVICE_SQL}) c
JOIN ({MARKET_SERIES_BY_SERVICE_SQL}) m ON c.month = m.month AND c.service = m.service
WHERE c.own_change IS NOT NULL AND m.market_change IS NOT NULL
GROUP BY c.month, c.service
"""

RELATIVE_PERFORMANCE_LONG_SQL = f"""
SELECT strftime(month, '%Y-%m') AS month, group_name, max(market_change_pct) AS market_change_pct,
       max(spread_pct) AS spread_pct, count(*) AS n_rows
FROM ({_SPREADS_SQL}) s GROUP BY month, group_name
"""

TOP_MOVERS_SQL = f"""
SELECT month, CAST(position AS INTEGER) AS position, group_name, spread_pct, market_change_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY spread_pct DESC, group_name) AS position
  FROM ({RELATIVE_PERFORMANCE_LONG_SQL}) l
) t WHERE position <= 5
"""

GROUP_VALUE_MATRIX_SQL = f"""
SELECT strftime(month, '%Y-%m') AS month, {_listed('value')}
FROM ({_ROWS_ANY_SERVICE}) r GROUP BY month
"""

SERVICE_MONTH_SUMMARY_SQL = f"""
SELECT month, service, count(*) AS n_rows, count(DISTINCT group_name) AS n_groups,
       count(*) FILTER (WHERE value IS NULL) AS n_null, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DOUBLE) / count(value) AS mean_value
FROM ({_ROWS_ALL_DIMS}) r GROUP BY month, service
"""

YEARLY_GROUP_AVERAGE_SQL = f"""
SELECT CAST(year(month) AS INTEGER) AS year, service, group_name, count(DISTINCT month) AS months,
       count(*) AS n_rows, CAST(sum(value) AS DOUBLE) / count(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM ({_ROWS_ALL_DIMS}) r WHERE value IS NOT NULL GROUP BY year(month), service, group_name
"""

GROUP_MONTH_COVERAGE_SQL = f"""
SELECT service, group_name, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month) AS months_present,
       date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month) AS months_missing
FROM ({_ROWS_ALL_DIMS}) r WHERE value IS NOT NULL GROUP BY service, group_name
"""

RANK_CHANGES_SQL = f"""
SELECT month, service, group_name, best_rank, prev_month, prev_rank, prev_rank - best_rank AS rank_change
FROM (
  SELECT *, lag(month) OVER w AS prev_month, lag(best_rank) OVER w AS prev_rank
  FROM (
    SELECT month, service, group_name, min(rank) AS best_rank FROM (
      SELECT month, service, group_name,
             CAST(rank() OVER (PARTITION BY month, service ORDER BY value DESC NULLS FIRST) AS BIGINT) AS rank
      FROM ({_ROWS_ALL_DIMS}) r
    ) x GROUP BY month, service, group_name
  ) b
  WINDOW w AS (PARTITION BY service, group_name ORDER BY month)
) t
"""

CHECK_FACT_GRAIN_SQL = """
SELECT month_id, service_id, group_id, count(*) AS n_rows, min(fact_id) AS min_fact_id, max(fact_id) AS max_fact_id
FROM mart_facts
WHERE month_id IS NOT NULL AND service_id IS NOT NULL AND group_id IS NOT NULL
GROUP BY month_id, service_id, group_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT fact_id, 'month_id' AS column_name, month_id AS key_value FROM mart_facts
WHERE month_id IS NOT NULL AND month_id NOT IN (SELECT month_id FROM mart_months WHERE month_id IS NOT NULL)
UNION ALL
SELECT fact_id, 'service_id', service_id FROM mart_facts
WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM mart_services WHERE service_id IS NOT NULL)
UNION ALL
SELECT fact_id, 'group_id', group_id FROM mart_facts
WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM mart_groups WHERE group_id IS NOT NULL)
"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT 'mart_months' AS table_name, 'month_id' AS column_name, count(*) FILTER (WHERE month_id IS NULL) AS null_rows FROM mart_months
UNION ALL SELECT 'mart_months', 'month', count(*) FILTER (WHERE month IS NULL) FROM mart_months
UNION ALL SELECT 'mart_months', 'year', count(*) FILTER (WHERE year IS NULL) FROM mart_months
UNION ALL SELECT 'mart_months', 'month_num', count(*) FILTER (WHERE month_num IS NULL) FROM mart_months
UNION ALL SELECT 'mart_services', 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM mart_services
UNION ALL SELECT 'mart_services', 'service', count(*) FILTER (WHERE service IS NULL) FROM mart_services
UNION ALL SELECT 'mart_groups', 'group_id', count(*) FILTER (WHERE group_id IS NULL) FROM mart_groups
UNION ALL SELECT 'mart_groups', 'group_name', count(*) FILTER (WHERE group_name IS NULL) FROM mart_groups
UNION ALL SELECT 'mart_facts', 'fact_id', count(*) FILTER (WHERE fact_id IS NULL) FROM mart_facts
"""

CHECK_NATURAL_KEYS_SQL = """
SELECT table_name, column_name, key_value, count(*) AS n_rows FROM (
  SELECT 'mart_months' AS table_name, 'month_id' AS column_name, CAST(month_id AS VARCHAR) AS key_value FROM mart_months
  UNION ALL SELECT 'mart_months', 'month', strftime(month, '%Y-%m-%d') FROM mart_months
  UNION ALL SELECT 'mart_services', 'service_id', CAST(service_id AS VARCHAR) FROM mart_services
  UNION ALL SELECT 'mart_services', 'service', service FROM mart_services
  UNION ALL SELECT 'mart_groups', 'group_id', CAST(group_id AS VARCHAR) FROM mart_groups
  UNION ALL SELECT 'mart_groups', 'group_name', group_name FROM mart_groups
  UNION ALL SELECT 'mart_facts', 'fact_id', CAST(fact_id AS VARCHAR) FROM mart_facts
) k WHERE key_value IS NOT NULL GROUP BY table_name, column_name, key_value HAVING count(*) > 1
"""

CHECK_BOUNDS_SQL = """
SELECT 'mart_groups' AS table_name, 'group_name' AS column_name, group_id AS row_key,
       CAST(length(group_name) AS VARCHAR) AS length_or_value
FROM mart_groups WHERE length(group_name) > 100
UNION ALL
SELECT 'mart_services', 'service', service_id, CAST(length(service) AS VARCHAR)
FROM mart_services WHERE length(service) > 50
UNION ALL
SELECT 'mart_facts', 'value', fact_id, CAST(value AS VARCHAR)
FROM mart_facts WHERE abs(value) >= 1000000 OR value <> round(value, 4)
"""

INTEGRITY_REPORT_SQL = f"""
SELECT 'fact_grain' AS check_name, (SELECT count(*) FROM ({CHECK_FACT_GRAIN_SQL}) a) AS violations
UNION ALL SELECT 'natural_keys', (SELECT count(*) FROM ({CHECK_NATURAL_KEYS_SQL}) b)
UNION ALL SELECT 'required', (SELECT CAST(sum(null_rows) AS BIGINT) FROM ({CHECK_REQUIRED_COLUMNS_SQL}) c)
UNION ALL SELECT 'foreign_keys', (SELECT count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) d)
UNION ALL SELECT 'bounds', (SELECT count(*) FROM ({CHECK_BOUNDS_SQL}) e)
"""

GROUP_NAME_COLLISIONS_SQL = f"""
SELECT group_name, normalized, count(*) OVER (PARTITION BY normalized) AS variants FROM (
  SELECT DISTINCT group_name, lower({strip_sql('group_name')}) AS normalized FROM (
    SELECT group_name FROM mart_groups UNION ALL SELECT group_name FROM indicator_rows
  ) n WHERE group_name IS NOT NULL
) d QUALIFY count(*) OVER (PARTITION BY normalized) >= 2
"""

LEADER_STREAKS_SQL = f"""
SELECT service, group_name, min(month) AS first_month, max(month) AS last_month, count(*) AS months
FROM (
  SELECT service, group_name, month,
         year(month) * 12 + month(month) - row_number() OVER (PARTITION BY service, group_name ORDER BY month) AS island
  FROM (
    SELECT DISTINCT service, group_name, month FROM ({_RANKED_ROWS_SQL}) r WHERE rank = 1
  ) f
) i GROUP BY service, group_name, island
"""

YEARLY_RANKING_SQL = f"""
SELECT year, service, group_name, months, mean_value,
       CAST(rank() OVER (PARTITION BY year, service ORDER BY mean_value DESC NULLS FIRST) AS BIGINT) AS rank
FROM ({YEARLY_GROUP_AVERAGE_SQL}) y
"""

LONG_RUN_TRENDS_SQL = f"""
WITH r AS (SELECT *, year(month) + month(month) / 12.0 AS years FROM ({_ROWS_ALL_DIMS}) a),
g AS (
  SELECT service, group_name, min(month) AS first_month, max(month) AS last_month, count(*) AS n_values,
         CASE WHEN count(DISTINCT month) > 1 THEN regr_slope(CAST(value AS DOUBLE), years) END AS trend
  FROM r WHERE value IS NOT NULL GROUP BY service, group_name),
m AS (SELECT service, month, any_value(years) AS years, CAST(sum(value) AS DOUBLE) / count(value) AS mean
      FROM r GROUP BY service, month HAVING count(value) > 0)
SELECT g.service, group_name, first_month, last_month, n_values, round(any_value(trend), 6) AS trend,
       round(CASE WHEN count(*) > 1 THEN regr_slope(mean, years) END, 6) AS market_trend
FROM g JOIN m ON m.service = g.service AND m.month BETWEEN first_month AND last_month
GROUP BY g.service, group_name, first_month, last_month, n_values
"""
