"""Building the star schema from measurements with reproducible dense keys.

Keys are positions in natural-key order (code-point order of names, month
order), so a rebuild from the same measurements gives the same keys whatever
the file order or partitioning. A global ``row_number`` would run in one task,
so keys are assigned per range partition plus the running row count of the
partitions before it: distinct keys are range-partitioned, numbered locally,
and offset by a prefix sum over one row per partition. The numbered keys are
checkpointed first, because range bounds come from a sample and the plan
must number the same partitions each time it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.constants import VALUE_TYPE
from panelmart.functions import stored_value
from panelmart.session import cut_lineage


def bounded_keys(df: DataFrame, order: list[str], key: str) -> DataFrame:
    """Add ``key`` = position in ``order`` with one ordered window.

    For dimensions bounded by the domain (calendar months, report families):
    the window runs in a single task over at most a few thousand rows, which
    is cheaper than the range-partitioned numbering.
    """
    return df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def dense_keys(df: DataFrame, order: list[str], key: str, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = 1-based position of each (distinct) row in ``order``.

    ``df`` must hold each ``order`` tuple once. Strings sort by code point,
    as Spark compares UTF-8 bytes.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = cut_lineage(ranged.withColumn("_local", F.row_number().over(local)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    prefix = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(prefix), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def dim_service(measurements: DataFrame) -> DataFrame:
    """service_id, service: distinct services numbered in code-point order."""
    services = measurements.select("service").distinct()
    return bounded_keys(services, ["service"], "service_id").select("service_id", "service")


def dim_group(measurements: DataFrame) -> DataFrame:
    """group_id, group_name: distinct names (exactly as written) in code-point order."""
    # written first: range partitioning reads its input twice, once for a sample
    groups = cut_lineage(measurements.select("group_name").distinct())
    return dense_keys(groups, ["group_name"], "group_id").select("group_id", "group_name")


def dim_month(measurements: DataFrame) -> DataFrame:
    """month_id, month, year, month_num for each month with a measurement."""
    months = measurements.select("month").distinct()
    return bounded_keys(months, ["month"], "month_id").select(
        "month_id", "month", F.year("month").alias("year"), F.month("month").alias("month_num")
    )


def fact_table(
    measurements: DataFrame,
    months: DataFrame,
    services: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    """fact_id, month_id, service_id, group_id, value (stored form) per measurement.

    ``fact_id`` follows (month, service, group_name). Measurements must be
    unique per that grain. Spark broadcasts a dimension whose written size is
    under its threshold, which holds for months and services, and joins a
    larger one by shuffle.
    """
    keyed = (
        measurements.select("month", "service", "group_name", stored_value("value").alias("value"))
        .join(months.select("month_id", "month"), "month")
        .join(services.select("service_id", "service"), "service")
        .join(groups.select("group_id", "group_name"), "group_name")
    )
    # written first: range partitioning reads its input twice, once for a sample
    numbered = dense_keys(cut_lineage(keyed), ["month", "service", "group_name"], "fact_id")
    return numbered.select(
        "fact_id", "month_id", "service_id", "group_id", F.col("value").cast(VALUE_TYPE).alias("value")
    )


def star_schema(measurements: DataFrame) -> dict[str, DataFrame]:
    """The four tables built from unique measurements, keyed by table name.

    Each dimension is written once, and the fact joins what was written. The
    measurements are read three times: for months and services together, for
    groups and for the fact.
    """
    calendar = cut_lineage(measurements.select("month", "service").distinct())
    services = cut_lineage(dim_service(calendar))
    months = cut_lineage(dim_month(calendar))
    groups = cut_lineage(dim_group(measurements))
    return {
        "dim_service": services,
        "dim_group": groups,
        "dim_month": months,
        "fact": fact_table(measurements, months, services, groups),
    }
