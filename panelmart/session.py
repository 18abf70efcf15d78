"""Session helpers: durable work folders and recommended settings."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def durable_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage-cutting tables and streaming state under it, so on a
    cluster it must be a shared, durable file system. The configured base
    folder is used rather than the per-application subfolder Spark creates
    for RDD checkpoints, since stream state must outlive the application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def warehouse_dir(spark: SparkSession) -> str:
    """The folder for managed outputs: the catalog's warehouse, where all machines share it.

    Spark's default warehouse is a folder on the local disk. On a cluster whose
    warehouse was left at that, outputs go below the durable folder instead.
    The default lies where Spark was started, which the process may have left since.
    """
    configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return configured
    default = spark.sparkContext._jvm.java.io.File("spark-warehouse").getCanonicalPath()
    if configured.removeprefix("file://").removeprefix("file:") == default:
        return f"{durable_dir(spark)}/panelmart_warehouse"
    return configured


def run_id() -> str:
    """A fresh identifier for one run's output folder."""
    return uuid.uuid4().hex


def cut_lineage(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Used where a plan is read several times and must give the same rows each
    time (for example numbering after a sampled range partitioning), and so
    that a lost executor does not recompute a long lineage. Writing a table
    computes the plan once, where ``DataFrame.checkpoint`` computes it once to
    count and again to save; the reloaded frame is columnar and prunable.
    The folder is left for the checkpoint folder's retention to remove.

    Rows of many megabytes need small row groups (``row_group_bytes``): a writer
    holds one group in memory, and tasks can only share a file between groups.
    """
    spark = df.sparkSession
    path = f"{durable_dir(spark)}/panelmart_tables/{run_id()}"
    # by default a writer looks at a group's size after a hundred rows at the earliest
    groups = {"parquet.block.size": row_group_bytes, "parquet.page.size.row.check.min": 1} if row_group_bytes else {}
    df.write.options(**groups).parquet(path)
    return spark.read.parquet(path)


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist yet. Any other failure is raised."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    """Session settings the jobs are designed for.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    ones in joins and turns joins whose built side proves small at run time
    into broadcasts. ``shuffle_partitions`` should give roughly 128-256 MB
    per partition at the largest shuffle. The Arrow byte bound keeps the
    workbook decoder's input batches small when workbooks are large. Stream
    state (seen attempt ids, seen files) grows with the log, so it is kept
    in RocksDB on local disk rather than on the JVM heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
