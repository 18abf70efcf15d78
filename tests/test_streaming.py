"""Streaming jobs: any batching, restarts and repeats give the batch result."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelmart.operators import exports, fetch_log
from panelmart.plans import workbooks as workbook_jobs
from panelmart.streaming import jobs
from panelmart.streaming.sink import snapshot, stream_locations
from tests.conftest import assert_same_rows, spark_rows, table_folder


def split_into_files(spark, table: str, parts: int, extra_copies: float = 0.0) -> tuple[str, str]:
    """Write ``table`` of sf0.001 as ``parts`` files into a fresh folder; return (folder, staging)."""
    src = spark.read.parquet(f"{table_folder('sf0.001')}/{table}.parquet")
    if extra_copies:
        src = src.unionByName(src.sample(fraction=extra_copies, seed=11))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src.repartition(parts).write.parquet(f"{base}/staging")
    return f"{base}/stream", f"{base}/staging"


def move_files(spark, staging: str, target: str, take: slice) -> None:
    """Copy some staged part files into the watched folder (new files landing)."""
    import shutil

    Path(target).mkdir(parents=True, exist_ok=True)
    for f in sorted(Path(staging).glob("part-*.parquet"))[take]:
        shutil.copy(f, Path(target) / f.name)


def test_stream_exports_survives_restart(spark):
    folder, staging = split_into_files(spark, "indicator_rows", 6)
    move_files(spark, staging, folder, slice(0, 2))
    jobs.stream_exports_to_measurements(spark, folder, max_files=1).collect()
    move_files(spark, staging, folder, slice(2, None))
    got = jobs.stream_exports_to_measurements(spark, folder, max_files=2)
    want = exports.exports_to_measurements(spark.read.parquet(f"{table_folder('sf0.001')}/indicator_rows.parquet"))
    assert_same_rows(spark_rows(got), spark_rows(want))
    # a rerun with nothing new changes nothing
    again = jobs.stream_exports_to_measurements(spark, folder)
    assert_same_rows(spark_rows(again), spark_rows(want))
    rejects = exports.export_rejects(spark.read.parquet(f"{table_folder('sf0.001')}/indicator_rows.parquet"))
    assert_same_rows(spark_rows(jobs.export_rejects_log(spark, folder)), spark_rows(rejects))


def test_stream_fetch_status_counts_repeats_once(spark):
    folder, staging = split_into_files(spark, "fetch_attempts", 4, extra_copies=0.3)
    move_files(spark, staging, folder, slice(0, 1))
    jobs.stream_fetch_status(spark, folder, max_files=1).collect()
    move_files(spark, staging, folder, slice(1, None))
    got = jobs.stream_fetch_status(spark, folder, max_files=1)
    want = fetch_log.fetch_status(spark.read.parquet(f"{table_folder('sf0.001')}/fetch_attempts.parquet"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_stated_lateness_bounds_the_state(spark, tmp_path):
    log = spark.read.parquet(f"{table_folder('sf0.01')}/fetch_attempts.parquet").dropDuplicates(["attempt_id"])
    times = [r[0] for r in log.select("requested_at").orderBy("requested_at").collect()]
    folder, lateness = str(tmp_path / "log"), pd.Timedelta(days=10)
    for i in range(6):
        start, end = (times[min(len(times) - 1, n * len(times) // 6)] for n in (i, i + 1))
        # each file repeats the last days of the one before
        part = log.where(F.col("requested_at").between(start - lateness / 2, end))
        part.coalesce(1).write.mode("append").parquet(folder)
        got = jobs.stream_fetch_status(spark, folder, lateness="10 days")
    assert_same_rows(spark_rows(got), spark_rows(fetch_log.fetch_status(log)))
    checkpoint, _ = stream_locations(spark, "fetch_status-10-days", folder)
    held = [spark.read.format("statestore").option("operatorId", i).load(checkpoint) for i in (0, 1)]
    ids = next(state for state in held if "attempt_id" in state.select("key.*").columns)
    assert 0 < ids.count() < len(times) / 2


def test_stream_workbook_ingest_equals_batch(spark):
    folder, staging = split_into_files(spark, "workbook_files", 3)
    move_files(spark, staging, folder, slice(0, 1))
    jobs.stream_workbook_ingest(spark, folder, max_files=1).collect()
    move_files(spark, staging, folder, slice(1, None))
    got = jobs.stream_workbook_ingest(spark, folder, max_files=1)
    files = spark.read.parquet(f"{table_folder('sf0.001')}/workbook_files.parquet")
    want = workbook_jobs.workbook_measurements(files)
    assert_same_rows(spark_rows(got), spark_rows(want))
    from panelmart.sources import workbooks

    bad = {r["source_file"] for r in jobs.workbook_rejects_log(spark, folder).collect()}
    assert bad == {r["source_file"] for r in workbooks.workbook_rejects(files).collect()} and bad


def test_snapshots_hold_one_row_per_key(spark):
    folder, staging = split_into_files(spark, "indicator_rows", 5)
    move_files(spark, staging, folder, slice(0, 3))
    jobs.stream_exports_to_measurements(spark, folder, max_files=1)
    move_files(spark, staging, folder, slice(3, None))
    want = jobs.stream_exports_to_measurements(spark, folder, max_files=1)
    _, sink = stream_locations(spark, "exports_to_measurements", folder)
    upto, path = snapshot(spark, sink)
    stored = spark.read.parquet(path)
    assert upto == 4
    assert stored.count() == stored.select(*jobs.GRAIN).distinct().count() == want.count()


def test_a_damaged_sink_is_an_error(spark):
    folder, staging = split_into_files(spark, "fetch_attempts", 2)
    move_files(spark, staging, folder, slice(0, None))
    jobs.stream_fetch_status(spark, folder)
    _, sink = stream_locations(spark, "fetch_status", folder)
    _, path = snapshot(spark, sink)
    for part in Path(path).glob("*.parquet"):
        part.write_bytes(b"damaged")
    for check in Path(path).glob(".*.crc"):
        check.write_bytes(b"")
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        jobs.stream_fetch_status(spark, folder).collect()


@pytest.mark.parametrize("single", [True, False])
def test_a_rewritten_file_is_read_again(spark, single):
    folder, staging = split_into_files(spark, "indicator_rows", 2)
    rows = spark.read.parquet(staging)
    names = [f.name for f in sorted(Path(staging).glob("part-*.parquet"))]
    Path(folder).mkdir()
    # the first file as it was before its other half arrived, made up for the test
    half = pd.read_parquet(f"{staging}/{names[0]}").iloc[::2]
    half.to_parquet(f"{folder}/{names[0]}", coerce_timestamps="us")
    source = f"{folder}/{names[0]}" if single else folder
    jobs.stream_exports_to_measurements(spark, source)
    move_files(spark, staging, folder, slice(0, None))
    want = exports.exports_to_measurements(spark.read.parquet(f"{staging}/{names[0]}") if single else rows)
    assert_same_rows(spark_rows(jobs.stream_exports_to_measurements(spark, source)), spark_rows(want))
