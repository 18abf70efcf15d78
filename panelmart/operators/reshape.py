"""Wide-report reshaping: for reports that arrive as wide tables (CSV, Parquet).

A wide report has identifier columns (group, metric) and one column per month
header, and each yearly file has its own set of columns. These operators
mirror what the cell table gives for free: drop empty columns and rows, tag
the service, align yearly tables by column name, and unpivot the month
columns into the long form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.constants import GROUP_HEADER, METRIC_HEADER


def _q(name: str) -> str:
    """Back-quote a column name (month headers contain dots and slashes)."""
    return "`" + name.replace("`", "``") + "`"


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that hold no non-null value.

    One aggregation pass counts every column's values (partial counts per
    partition); only a row of counts reaches the driver.
    """
    if not df.columns:
        return df
    counts = df.agg(*[F.count(F.col(_q(c))).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[F.col(_q(c)) for c in keep])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop the rows whose every column is null."""
    return df.na.drop(how="all")


def tag_service(df: DataFrame, file_name: str, column: str = "service", tag_length: int | None = None) -> DataFrame:
    """Add ``column``: the leading letters of the file name, or its first ``tag_length`` characters."""
    if tag_length is not None:
        return df.withColumn(column, F.lit(file_name[:tag_length]))
    letters = ""
    for ch in file_name:
        if not ch.isalpha():
            break
        letters += ch
    return df.withColumn(column, F.lit(letters))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union all, aligned by column name; missing columns are null; duplicates kept.

    Every column is cast to string first, so a month that holds numbers in
    one file and text such as "-" in another still lines up.
    """
    as_text = [f.select(*[F.col(_q(c)).cast("string").alias(c) for c in f.columns]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), as_text)


def unpivot_months(
    df: DataFrame,
    ids: tuple[str, ...] = ("service", GROUP_HEADER, METRIC_HEADER),
    label: str = "label",
    value: str = "raw_value",
) -> DataFrame:
    """Long form: one row per identifier row and non-identifier column; nulls kept."""
    values = [c for c in df.columns if c not in ids]
    text = df.select(*[F.col(_q(c)) for c in ids], *[F.col(_q(c)).cast("string").alias(c) for c in values])
    return text.unpivot([_q(c) for c in ids], [_q(c) for c in values], label, value)


def wide_to_long(
    tables: dict[str, DataFrame],
    tag_length: int | None = None,
    group: str = GROUP_HEADER,
    metric: str = METRIC_HEADER,
) -> DataFrame:
    """Yearly wide tables keyed by file name to the long form of all of them.

    Each file loses its empty columns and rows, gets its service tag, and the
    files are unioned by name and unpivoted: service, group_name, metric,
    label, raw_value.
    """
    cleaned = [
        tag_service(drop_empty_rows(drop_empty_columns(df)), name, tag_length=tag_length)
        for name, df in sorted(tables.items())
    ]
    long = unpivot_months(union_by_name(cleaned), ("service", group, metric))
    return long.select(
        "service",
        F.col(_q(group)).alias("group_name"),
        F.col(_q(metric)).alias("metric"),
        "label",
        "raw_value",
    )
