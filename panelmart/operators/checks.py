"""Integrity checks of a mart, re-aimed from database constraints.

Parquet tables enforce no keys, so each constraint is a job returning the
violating rows: uniqueness (grain and keys), required columns, foreign keys
and declared sizes. Loads run them before writing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.constants import GROUP_NAME_MAX_CHARS, SERVICE_MAX_CHARS, VALUE_LIMIT
from panelmart.functions import strip_unicode
from panelmart.sources.tables import Mart

FACT_GRAIN = ("month_id", "service_id", "group_id")

# table name -> columns that may not be null
REQUIRED_COLUMNS = (
    ("mart_months", ("month_id", "month", "year", "month_num")),
    ("mart_services", ("service_id", "service")),
    ("mart_groups", ("group_id", "group_name")),
    ("mart_facts", ("fact_id",)),
)

# (table, column) pairs whose values must be unique
UNIQUE_COLUMNS = (
    ("mart_months", "month_id"),
    ("mart_months", "month"),
    ("mart_services", "service_id"),
    ("mart_services", "service"),
    ("mart_groups", "group_id"),
    ("mart_groups", "group_name"),
    ("mart_facts", "fact_id"),
)


def _tables(mart: Mart) -> dict[str, DataFrame]:
    return {
        "mart_months": mart.months,
        "mart_services": mart.services,
        "mart_groups": mart.groups,
        "mart_facts": mart.facts,
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_fact_grain(facts: DataFrame) -> DataFrame:
    """Grains held by more than one fact row (rows with a null key skipped)."""
    keyed = facts.where(
        F.col("month_id").isNotNull() & F.col("service_id").isNotNull() & F.col("group_id").isNotNull()
    )
    return (
        keyed.groupBy(*FACT_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("fact_id").alias("min_fact_id"),
            F.max("fact_id").alias("max_fact_id"),
        )
        .where(F.col("n_rows") > 1)
    )


def _as_text(df: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    if dict(df.dtypes)[column] == "date":
        return df.select(F.date_format(c, "yyyy-MM-dd").alias("key_value"))
    return df.select(c.cast("string").alias("key_value"))


def check_natural_keys(mart: Mart) -> DataFrame:
    """Key values held by more than one row: table_name, column_name, key_value, n_rows."""
    tables = _tables(mart)
    frames = [
        _as_text(tables[t], c)
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "n_rows")
        for t, c in UNIQUE_COLUMNS
    ]
    return _union(frames)


def check_required_columns(mart: Mart) -> DataFrame:
    """Null count of every required column, one row each, zeros included."""
    tables = _tables(mart)
    frames = []
    for t, cols in REQUIRED_COLUMNS:
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
                F.lit(t).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(frames)


def _with_orphans(mart: Mart) -> DataFrame:
    """Facts with ``orphans``: column_name and key_value of each key that points at no dimension row.

    Null keys pass. Each dimension's keys are joined as a flag column, so the
    fact is scanned once; Spark broadcasts a key set under its size threshold
    and shuffles a larger one.
    """
    facts, found = mart.facts, []
    for column, dim in (("month_id", mart.months), ("service_id", mart.services), ("group_id", mart.groups)):
        keys = dim.select(column).where(F.col(column).isNotNull()).distinct().withColumn(f"_{column}", F.lit(True))
        facts = facts.join(keys, column, "left")
        missing = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        found.append(F.when(missing, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("key_value"))))
    return facts.select("fact_id", "value", F.array_compact(F.array(*found)).alias("orphans"))


def check_foreign_keys(mart: Mart) -> DataFrame:
    """Fact keys that point at no dimension row: fact_id, column_name, key_value."""
    return _with_orphans(mart).select("fact_id", F.explode("orphans").alias("o")).select("fact_id", "o.*")


def check_bounds(mart: Mart) -> DataFrame:
    """Names over their declared length and values outside decimal(10,4)."""
    def too_long(df: DataFrame, table: str, id_col: str, col: str, limit: int) -> DataFrame:
        length = F.char_length(col)
        return df.where(length > limit).select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(id_col).alias("row_key"),
            length.cast("string").alias("length_or_value"),
        )

    value = F.col("value")
    bad_value = (F.abs(value) >= VALUE_LIMIT) | (value != F.round(value, 4))
    values = mart.facts.where(bad_value).select(
        F.lit("mart_facts").alias("table_name"),
        F.lit("value").alias("column_name"),
        F.col("fact_id").alias("row_key"),
        value.cast("string").alias("length_or_value"),
    )
    return _union([
        too_long(mart.groups, "mart_groups", "group_id", "group_name", GROUP_NAME_MAX_CHARS),
        too_long(mart.services, "mart_services", "service_id", "service", SERVICE_MAX_CHARS),
        values,
    ])


def integrity_report(mart: Mart) -> DataFrame:
    """check_name, violations: the size of each check's result.

    The fact is read three times: once for foreign keys, required fact ids
    and value bounds together, once grouped by grain and once within the
    natural-key check; the dimensions are small and checked on their own.
    """
    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check_name"), "n")

    value = F.col("value")
    of_facts = _with_orphans(mart).agg(
        F.coalesce(F.sum(F.size("orphans")), F.lit(0)).cast("bigint").alias("foreign_keys"),
        F.count_if(F.col("fact_id").isNull()).alias("required"),
        F.count_if((F.abs(value) >= VALUE_LIMIT) | (value != F.round(value, 4))).alias("bounds"),
    )
    dims = Mart(mart.months, mart.services, mart.groups, mart.facts.limit(0))
    dim_nulls = check_required_columns(dims).where(F.col("table_name") != "mart_facts")
    counts = _union([
        of_facts.selectExpr(
            "stack(3, 'foreign_keys', foreign_keys, 'required', required, 'bounds', bounds) as (check_name, n)"
        ),
        dim_nulls.select(F.lit("required").alias("check_name"), F.col("null_rows").alias("n")),
        count_of("bounds", check_bounds(dims)),
        count_of("fact_grain", check_fact_grain(mart.facts)),
        count_of("natural_keys", check_natural_keys(mart)),
    ])
    return counts.groupBy("check_name").agg(F.sum("n").cast("bigint").alias("violations"))


def group_name_collisions(names: DataFrame) -> DataFrame:
    """Raw names sharing their trimmed, lower-cased form with another raw name.

    ``names`` has one column ``group_name``. The normalised form is grouped
    once and joined back only for the colliding forms.
    """
    distinct = names.where(F.col("group_name").isNotNull()).distinct().withColumn(
        "normalized", F.lower(strip_unicode("group_name"))
    )
    shared = (
        distinct.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )
    return distinct.join(shared, "normalized").select("group_name", "normalized", "variants")
