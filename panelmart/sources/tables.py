"""Reading the landed and mart tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Mart:
    """The four tables of a loaded mart."""

    months: DataFrame
    services: DataFrame
    groups: DataFrame
    facts: DataFrame


def read_mart(spark: SparkSession, folder: str, prefix: str = "mart_") -> Mart:
    """Read ``<prefix>months``, ``services``, ``groups`` and ``facts`` from ``folder``."""
    return Mart(
        months=read_table(spark, folder, f"{prefix}months"),
        services=read_table(spark, folder, f"{prefix}services"),
        groups=read_table(spark, folder, f"{prefix}groups"),
        facts=read_table(spark, folder, f"{prefix}facts"),
    )
