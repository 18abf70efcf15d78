"""A landing folder kept up to date with a source whose files change.

Every run asks for every file, with the validators (ETag, Last-Modified) that
the source gave with its last answer, so unchanged files are not transferred.
The folder is a table that only grows: one row for each file and run, with the
content where it is new or differs from what the file held before. What a
source can't deliver now is asked for again in the next run.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.session import cut_lineage, read_if_present
from panelmart.sources.fetch import TIMEOUT_SECONDS, Answer, request_file

#: Called as client(url, timeout, etag, last_modified).
Client = Callable[[str, float, str | None, str | None], Answer]

ANSWERS = (
    "url string, path string, modification_time timestamp, http_status int, error string, etag string, "
    "last_modified string, digest string, n_bytes bigint, content binary"
)
SCHEMA = f"{ANSWERS}, run string, started_at timestamp"


def _passing(answer: Answer) -> bool:
    """Whether another request may soon do better: no answer, too many requests, or a server's own error."""
    return answer.status is None or answer.status == 429 or answer.status >= 500


def _ask(
    batches: Iterable[pd.DataFrame], client: Client, timeout: float, pauses: tuple[float, ...]
) -> Iterator[pd.DataFrame]:
    """Request one file at a time and pass its row on, so a task holds one file's content."""
    columns = [part.split()[0] for part in ANSWERS.split(", ")]
    for batch in batches:
        for file in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
            answer = client(file.url, timeout, file.etag, file.last_modified)
            for pause in pauses:
                if not _passing(answer):
                    break
                time.sleep(pause)
                answer = client(file.url, timeout, file.etag, file.last_modified)
            content, digest = None, None
            if answer.status == 304:
                digest = file.digest
            elif answer.status == 200 and answer.error is None:
                content = answer.content or b""
                digest = hashlib.sha256(content).hexdigest()
                if digest == file.digest:
                    content = None
            size = None if content is None else len(content)
            row = (file.url, file.path, file.modification_time, answer.status, answer.error, answer.etag,
                   answer.last_modified, digest, size, content)
            yield pd.DataFrame.from_records([row], columns=columns).astype({"http_status": "Int32", "n_bytes": "Int64"})


def _read(spark: SparkSession, landing: str) -> DataFrame | None:
    return read_if_present(lambda: spark.read.schema(SCHEMA).parquet(landing))


def update_landing(
    listing: DataFrame,
    landing: str,
    run: str,
    client: Client = request_file,
    timeout: float = TIMEOUT_SECONDS,
    connections: int = 8,
    pauses: tuple[float, ...] = (1, 4, 16),
    files_per_write: int = 1000,
) -> DataFrame:
    """Ask for every file of ``listing`` and land what is new or has changed.

    ``listing`` has url, path and modification_time, which are stored with the
    content that arrives. After a passing failure a file is asked for again
    after each of ``pauses`` (seconds). Answers are written about
    ``files_per_write`` at a time; calling this again with the ``run`` of a
    stopped run only asks for the files that have no good answer in it.

    Returns this run's rows without contents. ``n_bytes`` is null for a file
    that brought nothing new.
    """
    spark = listing.sparkSession
    wanted = listing.select("url", "path", "modification_time").dropDuplicates(["url"])
    rows = _read(spark, landing)
    if rows is None:
        rows = spark.createDataFrame([], SCHEMA)
    good = rows.where("digest IS NOT NULL")
    last = good.groupBy("url").agg(F.max_by(F.struct("etag", "last_modified", "digest"), "started_at").alias("last"))
    wanted = wanted.join(good.where(F.col("run") == run).select("url"), "url", "left_anti")
    wanted = cut_lineage(wanted.join(last, "url", "left").select(*wanted.columns, "last.*"))
    parts = -(-wanted.count() // files_per_write)
    for part in range(parts):
        some = wanted.where(F.pmod(F.xxhash64("url"), F.lit(parts)) == part).repartition(connections, "url")
        answers = some.mapInPandas(lambda batches: _ask(batches, client, timeout, pauses), ANSWERS)
        # one time for the whole write, from one clock, puts the runs in order
        started = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        answers.withColumn("run", F.lit(run)).withColumn("started_at", started).write.mode("append").parquet(landing)
    landed = _read(spark, landing)
    landed = spark.createDataFrame([], SCHEMA) if landed is None else landed
    return landed.where(F.col("run") == run).drop("content")


def landed_files(spark: SparkSession, landing: str) -> DataFrame | None:
    """The present content of every file that ever arrived, as a binary listing with its url."""
    rows = _read(spark, landing)
    if rows is None:
        return None
    arrived = rows.where("n_bytes IS NOT NULL")
    last = arrived.groupBy("url").agg(F.max("started_at").alias("started_at"))
    present = arrived.join(last, ["url", "started_at"], "left_semi")
    return present.select("url", "path", "modification_time", F.col("n_bytes").alias("length"), "content")


def transfers(spark: SparkSession, landing: str) -> DataFrame:
    """Per url: first_run and last_run that brought new content, and ``transfers``, how many did."""
    arrived = spark.read.schema(SCHEMA).parquet(landing).where("n_bytes IS NOT NULL")
    return arrived.groupBy("url").agg(
        F.min("run").alias("first_run"), F.max("run").alias("last_run"), F.count_distinct("run").alias("transfers")
    )
