"""Source manifest and fault-tolerant bulk fetch of report files.

The manifest expands each active report family into one file per year. The
fetch runs on the executors: the manifest is hash-partitioned by URL and each
task downloads its files with ``mapInPandas``, one request at a time, so a
slow or failing source holds up only its own task. A missing file (404) and
every other HTTP or connection error become status rows instead of failures.
Spark may run a task twice, so downloads are written to a landing table before
anything reads them, and a later run requests only what that table lacks.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.session import cut_lineage, read_if_present

FETCH_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

CHUNK_BYTES = 8192
TIMEOUT_SECONDS = 60.0


def source_manifest(sources: DataFrame) -> DataFrame:
    """service, year, file_name, url for every active family and year.

    Each family expands to its own year range with ``sequence`` + ``explode``;
    a family whose last year precedes its first gives no rows.
    """
    years = F.when(
        F.col("last_year") >= F.col("first_year"), F.sequence("first_year", "last_year")
    ).otherwise(F.array().cast("array<int>"))
    expanded = sources.where(F.col("active")).select(
        "service", "base_url", F.explode(years).alias("year")
    )
    file_name = F.concat(F.col("service"), F.lpad(F.col("year").cast("string"), 4, "0"), F.lit(".ods"))
    return expanded.select(
        "service",
        F.col("year").cast("int").alias("year"),
        file_name.alias("file_name"),
        F.concat(F.col("base_url"), file_name).alias("url"),
    )


class Answer(NamedTuple):
    """What a source said to one request; 304 means that the file is as it was."""

    status: int | None
    content: bytes | None = None
    error: str | None = None
    etag: str | None = None
    last_modified: str | None = None


def request_file(
    url: str, timeout: float = TIMEOUT_SECONDS, etag: str | None = None, last_modified: str | None = None
) -> Answer:
    """One GET, for a file that changed since it had the given validators; no exception escapes.

    A source that ignores the condition but names the same validators again
    isn't read any further.
    """
    known = {"If-None-Match": etag, "If-Modified-Since": last_modified}
    request = urllib.request.Request(url, headers={k: v for k, v in known.items() if v})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            found = response.headers.get("ETag"), response.headers.get("Last-Modified")
            if any(found) and found == (etag, last_modified):
                return Answer(304, None, None, *found)
            chunks = []
            while True:
                chunk = response.read(CHUNK_BYTES)
                if not chunk:
                    break
                chunks.append(chunk)
            return Answer(getattr(response, "status", None) or 200, b"".join(chunks), None, *found)
    except urllib.error.HTTPError as exc:
        if exc.code == 304:
            return Answer(304, None, None, etag, last_modified)
        return Answer(exc.code, None, f"{exc.code} {exc.reason}")
    except Exception as exc:  # connection errors, timeouts, bad URLs: reported, not raised
        missing = isinstance(getattr(exc, "reason", None), FileNotFoundError)  # of a file: address
        return Answer(404 if missing else None, None, f"{type(exc).__name__}: {exc}")


Fetcher = Callable[[str, float], tuple[int | None, bytes | None, str | None]]


def urllib_fetch(url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[int | None, bytes | None, str | None]:
    """(status, content, error) of one GET; no exception escapes."""
    return request_file(url, timeout)[:3]


def _fetch_batches(
    batches: Iterator[pd.DataFrame], fetcher: Fetcher, timeout: float
) -> Iterator[pd.DataFrame]:
    """Download one file at a time and pass it on, so a task holds no more than that."""
    for batch in batches:
        for rec in batch.itertuples(index=False):
            requested_at = datetime.now(timezone.utc).replace(tzinfo=None)
            status, content, error = fetcher(rec.url, timeout)
            ok = status == 200 and error is None
            row = (
                rec.service, rec.year, rec.file_name, rec.url, requested_at, status,
                len(content) if ok and content is not None else None,
                content if ok else None,
                error,
            )
            yield pd.DataFrame.from_records([row], columns=FETCH_SCHEMA.fieldNames())


def fetch_files(
    manifest: DataFrame,
    fetcher: Fetcher = urllib_fetch,
    timeout: float = TIMEOUT_SECONDS,
    connections: int = 8,
) -> DataFrame:
    """Download every manifest URL on the executors: one status row per file.

    The manifest is spread over ``connections`` tasks, each fetching its
    files one after another, so the source server sees at most that many
    concurrent requests however large the cluster. ``fetcher`` is called as
    ``fetcher(url, timeout)`` and returns (status, content, error); pass
    another to use a different client.
    """
    spread = manifest.select("service", "year", "file_name", "url").repartition(connections, "url")
    return spread.mapInPandas(lambda it: _fetch_batches(it, fetcher, timeout), FETCH_SCHEMA)


def land_files(
    manifest: DataFrame,
    landing: str,
    fetcher: Fetcher = urllib_fetch,
    timeout: float = TIMEOUT_SECONDS,
    connections: int = 8,
    files_per_write: int = 1000,
) -> DataFrame:
    """Download what ``landing`` lacks and return the last status row of every manifest file.

    Files that ``landing`` holds, or that the source answered with 404, are not
    requested again. Downloads are appended about ``files_per_write`` at a time,
    so a run that stops half-way is resumed by calling this again.
    """
    spark = manifest.sparkSession

    def landed() -> DataFrame | None:
        return read_if_present(lambda: spark.read.schema(FETCH_SCHEMA).parquet(landing))

    rows, wanted = landed(), manifest
    if rows is not None:
        done = F.col("content").isNotNull() | F.coalesce(F.col("http_status") == 404, F.lit(False))
        wanted = manifest.join(rows.where(done).select("url"), "url", "left_anti")
    wanted = cut_lineage(wanted)
    parts = -(-wanted.count() // files_per_write)
    for part in range(parts):
        some = wanted.where(F.pmod(F.xxhash64("url"), F.lit(parts)) == part)
        fetch_files(some, fetcher, timeout, connections).write.mode("append").parquet(landing)
    rows = landed()
    if rows is None:
        return spark.createDataFrame([], FETCH_SCHEMA)
    last = rows.groupBy("url").agg(F.max("requested_at").alias("requested_at"))
    return rows.join(last, ["url", "requested_at"], "left_semi").join(manifest.select("url"), "url", "left_semi")


def landed_workbooks(landed: DataFrame, folder_uri: str = "landing:") -> DataFrame:
    """The fetched files with content as a binary listing like ``binaryFile`` gives."""
    return landed.where(F.col("content").isNotNull()).select(
        F.concat(F.lit(folder_uri.rstrip("/") + "/"), F.col("file_name")).alias("path"),
        F.col("requested_at").cast("timestamp").alias("modification_time"),
        F.col("n_bytes").alias("length"),
        "content",
    )
