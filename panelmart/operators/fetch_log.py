"""Download-log reports: per-file status, files to re-request, failure counts.

The log may ship a line twice (same attempt_id) and out of time order, so
each report first keeps one line per attempt_id (a grouped aggregation,
pre-aggregated on the map side) and orders attempts by (requested_at,
attempt_id) inside aggregates rather than by arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ATTEMPT_FIELDS = ("file_name", "url", "service", "year", "requested_at", "http_status", "n_bytes", "error")


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id (repeated lines are copies)."""
    return log.groupBy("attempt_id").agg(*[F.first(c).alias(c) for c in _ATTEMPT_FIELDS])


def _fetched(status: Column, n_bytes: Column) -> Column:
    return F.coalesce((status == 200) & (n_bytes > 0), F.lit(False))


def file_status(attempts: DataFrame) -> DataFrame:
    """Per file_name: attempts, first and last request, latest outcome, url, fetched.

    ``attempts`` holds each attempt once.
    """
    latest = F.max(
        F.struct("requested_at", "attempt_id", "http_status", "error", "url", "service", "year")
    )
    return (
        attempts.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
            latest.alias("latest"),
            F.max(_fetched(F.col("http_status"), F.col("n_bytes"))).alias("fetched"),
            F.count_if(F.col("http_status").isNull()).alias("no_response"),
        )
        .select(
            "file_name",
            "attempts",
            "first_requested_at",
            "last_requested_at",
            F.col("latest.http_status").alias("last_status"),
            F.col("latest.error").alias("last_error"),
            "fetched",
            F.col("latest.url").alias("url"),
            F.col("latest.service").alias("service"),
            F.col("latest.year").alias("year"),
            "no_response",
        )
    )


def fetch_status(log: DataFrame) -> DataFrame:
    """Per file: attempts, first/last requested_at, last status and error, fetched."""
    return file_status(distinct_attempts(log)).select(
        "file_name", "attempts", "first_requested_at", "last_requested_at",
        "last_status", "last_error", "fetched",
    )


def resume_fetch(log: DataFrame) -> DataFrame:
    """Files a restart must request again: not fetched, and not last seen as 404."""
    status = file_status(distinct_attempts(log))
    done = F.col("fetched") | F.coalesce(F.col("last_status") == 404, F.lit(False))
    return status.where(~done).select("file_name", "url", "attempts", "last_status", "last_requested_at")


def fetch_failure_summary(log: DataFrame) -> DataFrame:
    """Per (service, year): files fetched, missing upstream (404) and still failing."""
    status = file_status(distinct_attempts(log))
    missing = ~F.col("fetched") & F.coalesce(F.col("last_status") == 404, F.lit(False))
    return status.groupBy("service", "year").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("fetched")).alias("fetched"),
        F.count_if(missing).alias("missing"),
        F.count_if(~F.col("fetched") & ~missing).alias("failing"),
        F.sum("attempts").alias("attempts"),
        F.sum("no_response").alias("no_response"),
    )
