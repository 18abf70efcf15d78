"""Jobs building each star-schema table from the current export measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.operators import exports, star
from panelmart.session import cut_lineage
from panelmart.sources.tables import read_table


def _measurements(spark: SparkSession, folder: str) -> DataFrame:
    return exports.exports_to_measurements(read_table(spark, folder, "indicator_rows"))


def dim_service_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Service dimension with dense keys in code-point order."""
    return star.dim_service(_measurements(spark, folder))


def dim_group_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group dimension with dense keys in code-point order of the names as written."""
    return star.dim_group(_measurements(spark, folder))


def dim_month_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension of the months with measurements."""
    return star.dim_month(_measurements(spark, folder))


def fact_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table: each measurement's three keys, stored value and row key."""
    m = cut_lineage(_measurements(spark, folder))
    return star.star_schema(m)["fact"]
