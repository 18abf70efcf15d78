"""A lasting history of the indicator: every landing is kept, and values have validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.constants import TARGET_METRIC
from panelmart.operators.exports import GRAIN, target_rows
from panelmart.session import read_if_present, run_id

LANDED = (
    "month date, service string, group_name string, loaded_at timestamp_ntz, row_id bigint, value double, "
    "source_file string"
)


def append_landings(rows: DataFrame, table: str, target: str = TARGET_METRIC) -> DataFrame:
    """Append the landings of export ``rows`` that ``table`` lacks, and return the whole table.

    A landing is a file at a time. It keeps one row per month, service and
    group, the valid one with the greatest row_id. Appending a landing again
    changes nothing. Each run writes a folder of its own, which counts once it
    is finished: a run that stops half-way is as if it had never been.
    """
    spark = rows.sparkSession
    known = read_parts(spark, table, LANDED)
    if known is not None:
        rows = rows.join(known.select("source_file", "loaded_at").distinct(), ["source_file", "loaded_at"], "left_anti")
    last = F.max(F.struct("row_id", "value")).alias("last")
    valid = target_rows(rows, target).where(F.col("reason").isNull())
    landed = valid.groupBy(*GRAIN, "source_file", "loaded_at").agg(last)
    landed = landed.select(*GRAIN, "loaded_at", "last.row_id", "last.value", "source_file")
    append_part(landed.repartitionByRange("loaded_at", "source_file"), table)
    return read_parts(spark, table, LANDED)


def append_part(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to a growing table as one part, which counts once it is finished."""
    part = run_id()
    rows.write.parquet(f"{table}/part={part}")
    done = rows.sparkSession.createDataFrame([(part,)], "part string")
    done.coalesce(1).write.mode("append").json(f"{table}/_finished")


def read_parts(spark: SparkSession, table: str, schema: str) -> DataFrame | None:
    """The finished parts of a growing table, or None before the first."""
    finished = read_if_present(lambda: spark.read.schema("part string").json(f"{table}/_finished"))
    if finished is None:
        return None
    return spark.read.schema(f"{schema}, part string").parquet(table).join(finished, "part", "left_semi").drop("part")


def value_versions(landed: DataFrame) -> DataFrame:
    """Unbroken periods in which a grain's current value stays equal.

    Returns month, service, group_name, value, source_file, valid_from and
    valid_to, which is null for the version in force. Of rows landed at one
    moment, the greatest row_id counts. A window holds one grain's landings.
    """
    current = landed.groupBy(*GRAIN, "loaded_at").agg(F.max(F.struct("row_id", "value", "source_file")).alias("c"))
    in_order = Window.partitionBy(*GRAIN).orderBy("loaded_at")
    changed = current.withColumn("before", F.lag("c").over(in_order)).where(
        F.col("before").isNull() | (F.col("before.value") != F.col("c.value"))
    )
    return changed.select(
        *GRAIN, "c.value", "c.source_file", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
    )
