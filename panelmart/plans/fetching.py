"""Jobs over the report sources and the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.operators import fetch_log
from panelmart.session import run_id, warehouse_dir
from panelmart.sources import fetch
from panelmart.sources.tables import read_table


def source_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly files to fetch for every active report family."""
    return fetch.source_manifest(read_table(spark, folder, "indicator_sources"))


def fetch_sources(
    spark: SparkSession,
    folder: str,
    landing: str | None = None,
    fetcher: fetch.Fetcher = fetch.urllib_fetch,
    timeout: float = fetch.TIMEOUT_SECONDS,
) -> DataFrame:
    """Download every manifest file into a landing table; return one status row per file.

    The landing table (with contents) is written under ``landing``, by default a
    fresh folder under the warehouse. Name the folder of a stopped run to
    request only the files that it did not finish.
    """
    manifest = fetch.source_manifest(read_table(spark, folder, "indicator_sources"))
    target = landing or f"{warehouse_dir(spark)}/panelmart_landing/fetch-{run_id()}"
    return fetch.land_files(manifest, target, fetcher, timeout).drop("content")


def fetch_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the manifest files over HTTP; missing files and errors become status rows."""
    return fetch_sources(spark, folder)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts")


def fetch_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file summary of the download log."""
    return fetch_log.fetch_status(_log(spark, folder))


def resume_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files a restarted fetch must request again."""
    return fetch_log.resume_fetch(_log(spark, folder))


def fetch_failure_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and year: fetched, missing and failing files."""
    return fetch_log.fetch_failure_summary(_log(spark, folder))


# Expected-result SQL (DuckDB) of the download-log jobs, over the input tables registered as views.

_ATTEMPTS_SQL = "SELECT DISTINCT * FROM fetch_attempts"

_FILE_STATUS_SQL = f"""
SELECT file_name, count(*) AS attempts, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at,
       arg_max({{'v': http_status}}, (requested_at, attempt_id)).v AS last_status,
       arg_max({{'v': error}}, (requested_at, attempt_id)).v AS last_error,
       arg_max({{'v': url}}, (requested_at, attempt_id)).v AS url,
       arg_max({{'v': service}}, (requested_at, attempt_id)).v AS service,
       arg_max({{'v': year}}, (requested_at, attempt_id)).v AS year,
       coalesce(bool_or(http_status = 200 AND n_bytes > 0), false) AS fetched,
       count(*) FILTER (WHERE http_status IS NULL) AS no_response
FROM ({_ATTEMPTS_SQL}) a GROUP BY file_name
"""

FETCH_STATUS_SQL = f"""
SELECT file_name, attempts, first_requested_at, last_requested_at, last_status, last_error, fetched
FROM ({_FILE_STATUS_SQL}) s
"""

RESUME_FETCH_SQL = f"""
SELECT file_name, url, attempts, last_status, last_requested_at FROM ({_FILE_STATUS_SQL}) s
WHERE NOT fetched AND coalesce(last_status <> 404, true)
"""

FETCH_FAILURE_SUMMARY_SQL = f"""
SELECT service, year, count(*) AS files, count(*) FILTER (WHERE fetched) AS fetched,
       count(*) FILTER (WHERE NOT fetched AND last_status = 404) AS missing,
       count(*) FILTER (WHERE NOT fetched AND coalesce(last_status <> 404, true)) AS failing,
       CAST(sum(attempts) AS BIGINT) AS attempts, CAST(sum(no_response) AS BIGINT) AS no_response
FROM ({_FILE_STATUS_SQL}) s GROUP BY service, year
"""

SOURCE_MANIFEST_SQL = """
SELECT service, CAST(y AS INTEGER) AS year, service || lpad(CAST(y AS VARCHAR), 4, '0') || '.ods' AS file_name,
       base_url || service || lpad(CAST(y AS VARCHAR), 4, '0') || '.ods' AS url
FROM (SELECT service, base_url, unnest(range(first_year, last_year + 1)) AS y
      FROM indicator_sources WHERE active AND last_year >= first_year) s
"""
