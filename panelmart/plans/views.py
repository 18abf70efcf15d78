"""The two headline reports as lasting SQL views.

A view names the mart's tables and not one load's files, so it shows every
later load without being published again, and other sessions can read it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelmart.constants import LISTED_GROUPS

#: The mart's tables in a catalog database, in the order of the arguments below.
CATALOG_TABLES = ("fact", "dim_month", "dim_service", "dim_group")
FILE_TABLES = ("mart_facts", "mart_months", "mart_services", "mart_groups")


def _rows(tables: list[str], service_join: str) -> str:
    facts, months, services, groups = tables
    return f"""
    SELECT f.fact_id, m.month, s.service, g.group_name, f.value
    FROM {facts} f JOIN {months} m ON f.month_id = m.month_id JOIN {groups} g ON f.group_id = g.group_id
    {service_join} JOIN {services} s ON f.service_id = s.service_id"""


def ranking_view(tables: list[str]) -> str:
    """Groups ranked by value in each month and service, nulls first, ties sharing a rank.

    Rows are counted by value before the running count, so that no task sorts
    all groups of a month.
    """
    return f"""
WITH named AS ({_rows(tables, "")}),
counted AS (SELECT month, service, value, count(*) AS n FROM named GROUP BY month, service, value),
ranked AS (
    SELECT month, service, value, CAST(1 + coalesce(sum(n) OVER (
        PARTITION BY month, service ORDER BY value DESC NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rank
    FROM counted)
SELECT date_format(n.month, 'yyyy-MM') AS month, n.service, n.group_name, n.value, r.rank
FROM named n JOIN ranked r ON n.month = r.month AND n.service = r.service AND n.value <=> r.value"""


def relative_performance_view(tables: list[str], groups: tuple[tuple[str, str], ...] = LISTED_GROUPS) -> str:
    """The market's monthly change, and how far each listed group's own change is above it."""
    names = [(name.replace("'", "\\'"), column) for name, column in groups]
    spreads = ",\n    ".join(
        f"max(CASE WHEN c.group_name = '{name}' THEN 100 * (c.change - m.change) END) AS {column}"
        for name, column in names
    )
    return f"""
WITH named AS ({_rows(tables, "LEFT")}),
moved AS (
    SELECT month, group_name, CAST(value AS DOUBLE) AS value, lag(CAST(value AS DOUBLE)) OVER (
        PARTITION BY group_name ORDER BY month, service NULLS FIRST, fact_id) AS before
    FROM named),
changes AS (
    SELECT month, group_name, CASE WHEN before <> 0 THEN (value - before) / before END AS change FROM moved),
means AS (SELECT month, CAST(sum(value) AS DOUBLE) / nullif(count(value), 0) AS mean FROM named GROUP BY month),
steps AS (SELECT month, mean, lag(mean) OVER (ORDER BY month) AS before FROM means),
market AS (SELECT month, CASE WHEN before <> 0 THEN (mean - before) / before END AS change FROM steps)
SELECT date_format(m.month, 'yyyy-MM') AS month, max(100 * m.change) AS market_change_pct,
    {spreads}
FROM changes c JOIN market m ON c.month = m.month
WHERE c.change IS NOT NULL AND m.change IS NOT NULL
GROUP BY m.month"""


def publish_reports(spark: SparkSession, database: str) -> None:
    """Create or replace ``<database>.ranking`` and ``<database>.relative_performance`` over the loaded mart."""
    tables = [f"{database}.{t}" for t in CATALOG_TABLES]
    spark.sql(f"CREATE OR REPLACE VIEW {database}.ranking AS {ranking_view(tables)}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.relative_performance AS {relative_performance_view(tables)}")


#: The reports that can be published over the mart's files, and the SQL of each.
FILE_REPORTS = {"mart_ranking": ranking_view, "mart_relative_performance": relative_performance_view}


def publish_over_files(spark: SparkSession, folder: str, name: str) -> None:
    """Create or replace the view ``name``, one of ``FILE_REPORTS``, over the mart's files in ``folder``."""
    tables = [f"parquet.`{folder}/{t}.parquet`" for t in FILE_TABLES]
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {FILE_REPORTS[name](tables)}")
