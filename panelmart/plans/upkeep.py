"""Relative performance kept current by changes only.

A kept report holds one row per month, service and group: the value, the value
of the group's preceding row and the change between them. It is stored by month.
A merge reads the months it names and the whole series of the groups it
touches, and writes only months in which a row is different afterwards: those
with new or corrected values, and those in which a touched group reported next.

``<root>/rows/load=<id>/month=<date>`` has the rows that one merge wrote.
``<root>/_months`` has a file for each merge that lists every month of the
report, the load that holds it and the month's market totals. The newest list is
the report, so a merge that stops half-way changes nothing. Merges into one root
have to run one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.functions import stored_value
from panelmart.operators import analytics, exports
from panelmart.operators.mart import mart_measurements
from panelmart.plans.exports import EXPORTS_TO_MEASUREMENTS_SQL
from panelmart.plans.reports import MART_MEASUREMENTS_SQL
from panelmart.plans.sql_fragments import stored_sql
from panelmart.session import cut_lineage, read_if_present, warehouse_dir
from panelmart.sources.mart_store import new_load_id
from panelmart.sources.tables import read_mart, read_table

GRAIN = ["month", "service", "group_name"]
_ROWS = "service string, group_name string, value decimal(10,4), prev_value double, own_change double"
_MONTHS = "version string, month date, load string, n_rows bigint, n_values bigint, total decimal(20,4)"


def kept_months(spark: SparkSession, root: str) -> DataFrame:
    """Every month of the report: version, month, the load with its rows, n_rows, n_values and total."""
    lists = read_if_present(lambda: spark.read.schema(_MONTHS).json(f"{root}/_months"))
    if lists is None:
        return spark.createDataFrame([], _MONTHS)
    return lists.where(F.col("version") == lists.agg(F.max("version")).first()[0])


def _rows_of(months: DataFrame, root: str) -> DataFrame:
    """The rows of some of the ``kept_months``, whose number the calendar bounds."""
    spark = months.sparkSession
    folders = [f"{root}/rows/load={m['load']}/month={m['month']}" for m in months.select("month", "load").collect()]
    if not folders:
        return spark.createDataFrame([], f"{_ROWS}, month date")
    rows = spark.read.schema(f"{_ROWS}, load string, month date").option("basePath", f"{root}/rows")
    return rows.parquet(*folders).drop("load")


def kept_changes(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the report: service, group_name, value, prev_value, own_change and month."""
    return _rows_of(kept_months(spark, root), root)


def kept_relative_performance(spark: SparkSession, root: str) -> DataFrame:
    """Spread over the market for every group and month, as ``relative_performance_long`` has it."""
    market = analytics.market_changes(kept_months(spark, root))
    return analytics.spreads_by_group(analytics.over_market(kept_changes(spark, root), market))


def merge_measurements(measurements: DataFrame, root: str) -> DataFrame:
    """Add new measurements to the report under ``root`` and correct those it has.

    ``measurements`` has one row per month, service and group, none of them
    null, and a value that may be. Returns the months that were written again,
    as ``kept_months`` has them; there are none if every value was known.
    """
    spark = measurements.sparkSession
    months = kept_months(spark, root)
    new = cut_lineage(measurements.select(*GRAIN, stored_value("value").alias("value")))
    named = _rows_of(months.join(new.select("month").distinct(), "month", "left_semi"), root)
    same = [new[c].eqNullSafe(named[c]) for c in (*GRAIN, "value")]
    changed = cut_lineage(new.join(named, same, "left_anti"))
    touched = changed.select("group_name").distinct()

    kept = _rows_of(months, root)
    before = kept.join(touched, "group_name", "left_semi")
    series = before.join(changed, GRAIN, "left_anti").select(*GRAIN, "value").unionByName(changed)
    # a group has one row for each month and service, so no further order is needed
    after = analytics.group_change(series.withColumn("fact_id", F.lit(0))).drop("fact_id")
    after = cut_lineage(after.withColumn("value", F.col("value").cast("decimal(10,4)")))
    same = [after[c].eqNullSafe(before[c]) for c in (*GRAIN, "value", "prev_value")]
    stale = cut_lineage(after.join(before, same, "left_anti").select("month").distinct())
    if stale.isEmpty():
        return months.limit(0)

    others = _rows_of(months.join(stale, "month", "left_semi"), root).join(touched, "group_name", "left_anti")
    rows = others.unionByName(after.join(F.broadcast(stale), "month", "left_semi"))
    load = new_load_id()
    # a month with very many groups is split over several writers
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(f"{root}/rows/load={load}")
    written = spark.read.schema(f"{_ROWS}, month date").parquet(f"{root}/rows/load={load}")
    totals = written.groupBy("month").agg(*analytics.market_totals()).withColumn("load", F.lit(load))
    listed = months.join(stale, "month", "left_anti").drop("version").unionByName(totals)
    listed.withColumn("version", F.lit(load)).coalesce(1).write.mode("append").json(f"{root}/_months")
    return kept_months(spark, root).where(F.col("load") == load)


def merged_relative_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every group's spread over the market once the current exports are merged into the mart's measurements."""
    root = f"{warehouse_dir(spark)}/panelmart_reports/{new_load_id()}"
    loaded = mart_measurements(read_mart(spark, folder))
    merge_measurements(loaded.groupBy(*GRAIN).agg(F.max_by("value", "fact_id").alias("value")), root)
    merge_measurements(exports.exports_to_measurements(read_table(spark, folder, "indicator_rows")), root)
    return kept_relative_performance(spark, root)


# Expected result (DuckDB): the same report computed in full over the merged measurements.
MERGED_RELATIVE_PERFORMANCE_SQL = f"""
WITH loaded AS (
  SELECT month, service, group_name, value FROM ({MART_MEASUREMENTS_SQL}) f
  QUALIFY row_number() OVER (PARTITION BY month, service, group_name ORDER BY fact_id DESC) = 1
),
landed AS (SELECT month, service, group_name, {stored_sql('value')} AS value FROM ({EXPORTS_TO_MEASUREMENTS_SQL}) e),
merged AS (
  SELECT * FROM landed UNION ALL
  SELECT * FROM loaded l WHERE NOT EXISTS (
    FROM landed n WHERE n.month = l.month AND n.service = l.service AND n.group_name = l.group_name)
),
own AS (
  SELECT month, group_name, CAST(value AS DOUBLE) AS value,
         lag(CAST(value AS DOUBLE)) OVER (PARTITION BY group_name ORDER BY month, service COLLATE "binary") AS prev
  FROM merged
),
market AS (
  SELECT month, mean, lag(mean) OVER (ORDER BY month) AS prev_mean FROM (
    SELECT month, CAST(sum(value) AS DOUBLE) / count(value) AS mean FROM merged GROUP BY month) t
),
both_changes AS (
  SELECT o.month, group_name, 100 * (value - prev) / prev AS own, 100 * (mean - prev_mean) / prev_mean AS market
  FROM own o JOIN market m ON o.month = m.month
  WHERE prev <> 0 AND prev_mean <> 0 AND value IS NOT NULL AND mean IS NOT NULL
)
SELECT strftime(month, '%Y-%m') AS month, group_name, max(market) AS market_change_pct,
       max(own - market) AS spread_pct, count(*) AS n_rows
FROM both_changes GROUP BY month, group_name
"""
