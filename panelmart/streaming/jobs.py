"""Streaming jobs. Each reads its table as a file stream, processes every
available file with an ``availableNow`` trigger, checkpoints its progress, and
returns the current state read back from its sink.

Restarting after a stop resumes from the checkpoint: files already committed
are not read again and a replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.constants import TARGET_METRIC
from panelmart.operators import exports
from panelmart.operators.fetch_log import _fetched
from panelmart.plans import workbooks as workbook_jobs
from panelmart.sources import workbooks
from panelmart.streaming.sink import batch_writer, fold, read_log, stream_locations

GRAIN = ["month", "service", "group_name"]


def _stream(spark: SparkSession, path: str, max_files: int | None, schema=None) -> DataFrame:
    """File stream over ``path``: a folder of Parquet files, or one file.

    A file stream watches a folder; a single file is watched through its
    folder with a name filter. Without ``schema`` it is read from the files
    already there.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_exports_to_measurements(
    spark: SparkSession,
    source: str,
    target: str = TARGET_METRIC,
    max_files: int | None = None,
    state_root: str | None = None,
) -> DataFrame:
    """Maintain current measurements from an export-row stream; return them.

    Each micro-batch is processed as a batch DataFrame: its rows are
    classified (month headers through the per-batch label lookup), invalid
    rows are written to the rejects log with their reason, and the batch's
    own winner per grain is appended to the current log with its ordering key
    (loaded_at, row_id). At the end, new batches are folded into the snapshot,
    where the greatest key of each grain stays, so late landings and corrections win exactly when they
    would in one batch over the whole table, and invalid rows never reach it.
    """
    checkpoint, sink = stream_locations(spark, "exports_to_measurements", source, state_root)
    rows = _stream(spark, source, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = exports.target_rows(batch, target).cache()
        try:
            rejects = classified.where(F.col("reason").isNotNull()).select("row_id", "source_file", "reason")
            rejects.write.mode("overwrite").parquet(f"{sink}/rejects/batch={batch_id}")
            winners = (
                classified.where(F.col("reason").isNull())
                .groupBy(*GRAIN)
                .agg(F.max(F.struct("loaded_at", "row_id", "value", "source_file")).alias("w"))
                .select(*GRAIN, "w.*")
            )
            winners.write.mode("overwrite").parquet(f"{sink}/current/batch={batch_id}")
        finally:
            classified.unpersist()

    query = (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    schema = (
        "month date, service string, group_name string, loaded_at timestamp_ntz, row_id bigint, "
        "value double, source_file string"
    )
    current = fold(spark, sink, schema, GRAIN, ["loaded_at", "row_id"])
    return current.select(*GRAIN, "value", "source_file", "loaded_at")


def export_rejects_log(spark: SparkSession, source: str, state_root: str | None = None) -> DataFrame:
    """Rejected export rows the stream has quarantined so far: row_id, source_file, reason."""
    _, sink = stream_locations(spark, "exports_to_measurements", source, state_root)
    log = read_log(spark, f"{sink}/rejects", "row_id bigint, source_file string, reason string")
    return log.select("row_id", "source_file", "reason").dropDuplicates(["row_id"])


def stream_export_rejects(
    spark: SparkSession, source: str, max_files: int | None = None, state_root: str | None = None
) -> DataFrame:
    """Bring the export stream up to date and return the rows it has rejected so far, each once."""
    stream_exports_to_measurements(spark, source, max_files=max_files, state_root=state_root)
    return export_rejects_log(spark, source, state_root)


def stream_export_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows that the measurement stream has quarantined, with the first reason each fails."""
    return stream_export_rejects(spark, f"{folder.rstrip('/')}/indicator_rows.parquet")


def stream_exports_to_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current export measurements maintained by a restartable stream."""
    return stream_exports_to_measurements(spark, f"{folder.rstrip('/')}/indicator_rows.parquet")


def stream_workbook_ingest(
    spark: SparkSession,
    source: str,
    target: str = TARGET_METRIC,
    max_files: int | None = None,
    state_root: str | None = None,
) -> DataFrame:
    """Ingest landed workbooks as they arrive; return current measurements.

    A file (path and modification time) is processed once: the stream keeps
    the set of files seen. Each micro-batch decodes its files and writes the
    measurements it found with their ordering key (modification_time, path,
    row_idx); the current value of a grain is the greatest key over all
    batches, so the outcome is independent of arrival order. Undecodable
    files are logged to a rejects folder and change nothing.
    """
    checkpoint, sink = stream_locations(spark, "workbook_ingest", source, state_root)
    files = workbooks.select_workbooks(_stream(spark, source, max_files)).dropDuplicates(
        ["path", "modification_time"]
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = workbook_jobs.workbook_cells(workbooks.spread_files(batch)).cache()
        try:
            rejects = decoded.where(F.col("error").isNotNull()).select("source_file", "path", "error")
            rejects.write.mode("overwrite").parquet(f"{sink}/rejects/batch={batch_id}")
            measured = workbook_jobs.cell_ops.target_cells(decoded, target, file_key="path").where(
                F.col("reason").isNull()
            )
            candidates = measured.groupBy(*GRAIN).agg(
                F.max(F.struct("modification_time", "path", "row_idx", "value", "source_file")).alias("w")
            ).select(*GRAIN, "w.*")
            candidates.write.mode("overwrite").parquet(f"{sink}/current/batch={batch_id}")
        finally:
            decoded.unpersist()

    query = (
        files.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    schema = (
        "month date, service string, group_name string, modification_time timestamp, path string, "
        "row_idx int, value double, source_file string"
    )
    current = fold(spark, sink, schema, GRAIN, ["modification_time", "path", "row_idx"])
    return current.select(*GRAIN, "value", "source_file")


def workbook_rejects_log(spark: SparkSession, source: str, state_root: str | None = None) -> DataFrame:
    """Undecodable workbooks the stream has reported so far: source_file, path, error."""
    _, sink = stream_locations(spark, "workbook_ingest", source, state_root)
    log = read_log(spark, f"{sink}/rejects", "source_file string, path string, error string")
    return log.select("source_file", "path", "error").dropDuplicates(["path"])


def stream_workbook_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current workbook measurements maintained by a restartable stream."""
    return stream_workbook_ingest(spark, f"{folder.rstrip('/')}/workbook_files.parquet")


def stream_fetch_status(
    spark: SparkSession,
    source: str,
    max_files: int | None = None,
    state_root: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain per-file download status from a log stream; return it.

    Repeated log lines are dropped by attempt_id in streaming state, across
    batches; the per-file status is a streaming aggregation whose changed
    rows are appended per batch, the latest batch holding each file's status.

    Every attempt_id is remembered for good unless ``lateness``, such as
    "7 days", says how far behind the newest request a line may arrive. Older
    ids are then forgotten, which keeps the state small. Lines within that time
    count as they do in a batch, and later ones are left out. Each ``lateness``
    has a state of its own.
    """
    name = "fetch_status" if lateness is None else f"fetch_status-{lateness.replace(' ', '-')}"
    checkpoint, sink = stream_locations(spark, name, source, state_root)
    attempts = _stream(spark, source, max_files)
    if lateness is None:
        attempts = attempts.dropDuplicates(["attempt_id"])
    else:
        timed = attempts.withColumn("event_time", F.col("requested_at").cast("timestamp"))
        attempts = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["attempt_id"])
    status = attempts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.max(F.struct("requested_at", "attempt_id", "http_status", "error")).alias("latest"),
        F.max(_fetched(F.col("http_status"), F.col("n_bytes"))).alias("fetched"),
    ).select(
        "file_name", "attempts", "first_requested_at", "last_requested_at",
        F.col("latest.http_status").alias("last_status"),
        F.col("latest.error").alias("last_error"),
        "fetched",
    )
    query = (
        status.writeStream.outputMode("update")
        .foreachBatch(lambda df, i: batch_writer(f"{sink}/current")(df.withColumn("batch_seq", F.lit(i)), i))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    schema = (
        "file_name string, attempts bigint, first_requested_at timestamp_ntz, "
        "last_requested_at timestamp_ntz, last_status int, last_error string, fetched boolean, "
        "batch_seq long"
    )
    return fold(spark, sink, schema, ["file_name"], ["batch_seq"]).drop("batch_seq")


def stream_fetch_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file download status maintained by a restartable stream."""
    return stream_fetch_status(spark, f"{folder.rstrip('/')}/fetch_attempts.parquet")


