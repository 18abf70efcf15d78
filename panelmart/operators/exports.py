"""Long-form export rows to current measurements.

Export files are landed as rows of (service, group, metric, month label, raw
text). Files are landed again, corrected later, and overlap, so the current
value of a grain (month, service, group) is the valid row with the latest
``loaded_at``, then the greatest ``row_id``. Invalid rows are quarantined
with the first reason they fail and never win.

Winners are taken with a grouped ``max`` over an ordering struct. Spark sorts
the rows for it, so they are dealt out by grain first: a task then sorts one
shuffle partition, and not all that a compressed input split unfolds to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.constants import TARGET_METRIC
from panelmart.functions import month_of_label, parse_number, stored_value, strip_unicode
from panelmart.functions.labels import with_label_months

GRAIN = ("month", "service", "group_name")

def _reason(group_name: Column, month: Column, value: Column) -> Column:
    return (
        F.when(group_name.isNull(), F.lit("null_group"))
        .when(month.isNull(), F.lit("not_a_month"))
        .when(value.isNull(), F.lit("bad_value"))
    )


def classify_rows(rows: DataFrame, label_lookup: bool = True) -> DataFrame:
    """Add the trimmed ``metric``, parsed ``month`` and ``value``, and ``reason``.

    ``reason`` is null for a valid row, else the first failing test.
    ``raw_metric`` keeps the metric as written. With ``label_lookup`` month
    headers are normalised once per distinct spelling and joined back (see
    ``with_label_months``); streams, which cannot take a distinct of their
    own input, evaluate the expression per row instead.
    """
    if label_lookup:
        rows = with_label_months(rows, "month_label")
    else:
        rows = rows.withColumn("month", month_of_label("month_label"))
    return (
        rows.withColumn("raw_metric", F.col("metric"))
        .withColumn("metric", strip_unicode("raw_metric"))
        .withColumn("value", parse_number("raw_value"))
        .withColumn("reason", _reason(F.col("group_name"), F.col("month"), F.col("value")))
    )


def target_rows(rows: DataFrame, target: str = TARGET_METRIC, label_lookup: bool = True) -> DataFrame:
    """Classified rows of the target metric (trimmed, case and accents kept).

    The ``contains`` test is implied by the trimmed equality and is evaluated
    first, pushed to the scan, so rows of other metrics never reach the parsing.
    """
    return classify_rows(rows.where(F.col("metric").contains(target)), label_lookup).where(
        F.col("metric") == F.lit(target)
    )


def latest_valid(classified: DataFrame, keys: tuple[str, ...] = GRAIN) -> DataFrame:
    """One row per ``keys``: the valid row with the latest landing, then row_id."""
    winner = F.max(F.struct("loaded_at", "row_id", "value", "source_file")).alias("w")
    return (
        classified.where(F.col("reason").isNull())
        .select(*keys, "loaded_at", "row_id", "value", "source_file")
        .repartition(*keys)
        .groupBy(*keys)
        .agg(winner)
        .select(
            *keys,
            F.col("w.value").alias("value"),
            F.col("w.source_file").alias("source_file"),
            F.col("w.loaded_at").alias("loaded_at"),
        )
    )


def exports_to_measurements(rows: DataFrame, target: str = TARGET_METRIC) -> DataFrame:
    """Current measurements of ``target``: month, service, group_name, value, source_file, loaded_at."""
    return latest_valid(target_rows(rows, target))


def export_rejects(rows: DataFrame, target: str = TARGET_METRIC) -> DataFrame:
    """Target rows that cannot become measurements: row_id, source_file, reason."""
    return (
        target_rows(rows, target)
        .where(F.col("reason").isNotNull())
        .select("row_id", "source_file", "reason")
    )


def all_metric_measurements(rows: DataFrame) -> DataFrame:
    """Current measurements of every metric, keyed by the trimmed metric."""
    return latest_valid(classify_rows(rows), ("metric", *GRAIN)).select(
        "metric", *GRAIN, "value", "source_file", "loaded_at"
    )


def with_stored_value(measurements: DataFrame) -> DataFrame:
    """Replace ``value`` by its four-decimal stored form."""
    return measurements.withColumn("value", stored_value("value"))


def metric_catalog(rows: DataFrame) -> DataFrame:
    """Metrics after trimming, with row count, raw spellings and distinct groups."""
    return (
        rows.withColumn("trimmed", strip_unicode("metric"))
        .groupBy("trimmed")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("metric").alias("spellings"),
            F.count_distinct("group_name").alias("groups"),
        )
        .withColumnRenamed("trimmed", "metric")
    )
