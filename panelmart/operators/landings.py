"""Landing audits of the export rows: re-landed files, revisions, quality, lateness.

A landing is one (source_file, loaded_at) pair. All reports here are grouped
aggregations that Spark pre-aggregates per map partition, so a landing holding
a large share of all rows (such as a consolidated history file) does not
concentrate its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.constants import TARGET_METRIC
from panelmart.operators.exports import GRAIN, latest_valid, target_rows, classify_rows

LANDING = ("source_file", "loaded_at")


def relanded_files(rows: DataFrame) -> DataFrame:
    """Files landed more than once, with the row counts of the first and last landing."""
    per_landing = rows.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_landing.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("n", "loaded_at").alias("rows_first"),
            F.max_by("n", "loaded_at").alias("rows_last"),
        )
        .where(F.col("landings") >= 2)
    )


def revision_audit(rows: DataFrame, target: str = TARGET_METRIC) -> DataFrame:
    """Every change of a grain's valid value, with the old and new sources.

    A grain's valid rows are bounded by its landings, so the window partition
    per grain stays small.
    """
    valid = target_rows(rows, target).where(F.col("reason").isNull())
    w = Window.partitionBy(*GRAIN).orderBy("loaded_at", "row_id")
    return (
        valid.select(*GRAIN, "row_id", "value", "source_file", "loaded_at")
        .withColumn("old_value", F.lag("value").over(w))
        .withColumn("old_source_file", F.lag("source_file").over(w))
        .where(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("value")))
        .select(
            F.col("row_id").alias("new_row_id"),
            *GRAIN,
            "old_value",
            F.col("value").alias("new_value"),
            "old_source_file",
            F.col("source_file").alias("new_source_file"),
            F.col("loaded_at").alias("new_loaded_at"),
        )
    )


def landing_quality_report(rows: DataFrame, target: str = TARGET_METRIC) -> DataFrame:
    """Per landing: all rows, target rows, rejects by first reason, valid rows, months."""
    classified = classify_rows(rows)
    is_target = F.col("metric") == F.lit(target)
    valid = is_target & F.col("reason").isNull()
    return classified.groupBy(*LANDING).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_target).alias("target_rows"),
        F.count_if(is_target & (F.col("reason") == "null_group")).alias("null_group"),
        F.count_if(is_target & (F.col("reason") == "not_a_month")).alias("not_a_month"),
        F.count_if(is_target & (F.col("reason") == "bad_value")).alias("bad_value"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("month"))).alias("months"),
    )


def late_landings(rows: DataFrame, target: str = TARGET_METRIC) -> DataFrame:
    """Per landing with valid target rows: months covered, lag in days, superseded rows.

    A winning row is identified by its landing, so the rows each landing
    still holds are counted from the winners without joining rows back.
    """
    classified = target_rows(rows, target)
    valid = classified.where(F.col("reason").isNull())
    per_landing = valid.groupBy(*LANDING).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("valid_rows"),
    )
    wins = latest_valid(classified).groupBy(*LANDING).agg(F.count(F.lit(1)).alias("wins"))
    return (
        per_landing.join(wins, list(LANDING), "left")
        .select(
            *LANDING,
            "first_month",
            "last_month",
            "valid_rows",
            F.datediff(F.to_date("loaded_at"), F.add_months("last_month", 1))
            .cast("int")
            .alias("lag_days"),
            (F.col("valid_rows") - F.coalesce(F.col("wins"), F.lit(0))).alias("superseded"),
        )
    )
