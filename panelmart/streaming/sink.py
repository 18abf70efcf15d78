"""A restart-safe keyed sink for streaming jobs: an append log of micro-batches.

Each micro-batch is written to its own folder ``<sink>/batch=<id>`` with
overwrite, so a batch replayed after a failure replaces its own earlier
output and nothing is duplicated. At the end of a run, the batches since the
last one are folded into a snapshot with one row per key, by a grouped ``max``
over an ordering struct. Readers and later runs use the newest snapshot and
never go back to the batches in it, which retention may then remove.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.session import durable_dir, read_if_present, run_id


# Version of the checkpoint and sink layout; a new layout starts new state
# rather than resuming a checkpoint written by another query shape.
LAYOUT = "layout4"


def stream_locations(
    spark: SparkSession, name: str, source: str, state_root: str | None = None
) -> tuple[str, str]:
    """(checkpoint, sink) folders for stream ``name`` reading ``source``.

    Both live side by side under the configured checkpoint folder, so the
    progress record never outlives or runs ahead of the output it describes.
    They depend on the source path: distinct inputs never share state, and a
    rerun on the same input resumes where it stopped. A file stream never
    reads a file twice, so if one that it knows has been rewritten, the stream
    starts over with new state. ``state_root`` replaces the configured
    checkpoint folder as the base.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = (state_root or durable_dir(spark)).rstrip("/")
    root = f"{base}/panelmart_streams/{LAYOUT}/{name}-{tag}"
    state = f"{root}/state-{_generation(spark, source, f'{root}/files')}"
    return f"{state}/checkpoint", f"{state}/sink"


def _generation(spark: SparkSession, source: str, record: str) -> int:
    """How often the stream has started over. ``record`` keeps the files that each generation has met."""
    modified = F.unix_micros("modificationTime").alias("modified")
    present = spark.read.format("binaryFile").load(source).select("path", modified, "length")
    schema = "generation int, path string, modified long, length long"
    met = read_if_present(lambda: spark.read.schema(schema).json(record))
    generation, new = 0, present
    if met is not None:
        generation = met.agg(F.max("generation")).first()[0] or 0
        met = met.where(F.col("generation") == generation).drop("generation")
        if present.join(met, ["path", "modified", "length"], "left_anti").join(met, "path", "left_semi").isEmpty():
            new = present.join(met, "path", "left_anti")
            if new.isEmpty():
                return generation
        else:
            generation += 1
    new.withColumn("generation", F.lit(generation)).coalesce(1).write.mode("append").json(record)
    return generation


def batch_writer(path: str):
    """foreachBatch function writing each micro-batch to ``<path>/batch=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a batch log (an empty frame before the first batch)."""
    schema = f"{schema}, batch long"
    log = read_if_present(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if log is None else log


def snapshot(spark: SparkSession, sink: str) -> tuple[int, str | None]:
    """The last batch in the newest snapshot and the snapshot's folder; -1 and None before the first."""
    schema = "upto long, folder string"
    done = read_if_present(lambda: spark.read.schema(schema).json(f"{sink}/_snapshots"))
    newest = None if done is None else done.agg(F.max(F.struct("upto", "folder")).alias("s")).first()["s"]
    return (-1, None) if newest is None else (newest["upto"], newest["folder"])


def fold(spark: SparkSession, sink: str, schema: str, keys: list[str], order: list[str]) -> DataFrame:
    """Fold new batches of ``<sink>/current`` into a snapshot and return it: one row per key.

    Of the rows of a key, the one with the greatest ``order`` tuple stays. A
    snapshot counts only once its pointer is written, so a run that stops
    half-way leaves the previous one in force. Without new batches the newest
    snapshot is returned as it is.
    """
    upto, folder = snapshot(spark, sink)
    new = read_log(spark, f"{sink}/current", schema).where(F.col("batch") > upto)
    last = new.agg(F.max("batch")).first()[0]
    if last is not None:
        rows = new.drop("batch")
        if folder:
            rows = rows.unionByName(spark.read.schema(schema).parquet(folder))
        values = [c for c in rows.columns if c not in keys]
        best = F.max(F.struct(*order, *[c for c in values if c not in order])).alias("w")
        folder = f"{sink}/snapshot/{last:010d}-{run_id()}"
        rows.groupBy(*keys).agg(best).select(*keys, *[F.col("w")[c].alias(c) for c in values]).write.parquet(folder)
        pointer = spark.createDataFrame([(last, folder)], "upto long, folder string")
        pointer.coalesce(1).write.mode("append").json(f"{sink}/_snapshots")
    return spark.read.schema(schema).parquet(folder) if folder else new.drop("batch")
