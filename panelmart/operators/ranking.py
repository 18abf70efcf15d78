"""Ranking of groups within (month, service).

``rank`` is 1 plus the number of rows of the partition strictly before the
row when ordered by value descending, nulls first. Rather than sorting every
row of a (month, service) partition in one task, rows are first counted per
distinct value (pre-aggregated on the map side); the running count is taken
over the distinct values only, whose number is bounded by the value type's
resolution, and joined back on (month, service, value). The join tolerates a
hot value through adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Report order of a ranking: month, service, rank, then group for ties.
REPORT_ORDER = ("month", "service", "rank", "group_name")


def rank_desc(
    df: DataFrame,
    partition: tuple[str, ...],
    value: str = "value",
    out: str = "rank",
    nulls_first: bool = True,
    buckets: float | None = None,
) -> DataFrame:
    """Add ``out``: rank by ``value`` descending, ties shared with gaps.

    With ``nulls_first`` a null value sorts before every number (as SQL
    ``DESC`` does in PostgreSQL). Otherwise a rank counts only strictly
    greater values, so null rows rank 1 and numbers ignore them.

    Values that are nearly all distinct, such as means, need ``buckets``, the
    number of ranges for each unit of value. A running count over the ranges
    and one within each range add up to the rank, so no task sorts them all.
    """
    counts = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))

    def before(keys: tuple[str, ...], by: str) -> Column:
        order = F.col(by).desc_nulls_first() if nulls_first else F.col(by).desc_nulls_last()
        rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(rows), F.lit(0))

    if buckets is None:
        preceding = before(partition, value)
    else:
        # a null value has a range of its own, named so that a plain join finds it
        low = F.floor(F.col(value).cast("double") * buckets)
        counts = counts.withColumn("_range", low).withColumn("_key", F.coalesce(low.cast("string"), F.lit("")))
        ranges = counts.groupBy(*partition, "_range", "_key").agg(F.sum("_n").alias("_n"))
        above = ranges.select(*partition, "_key", before(partition, "_range").alias("_above"))
        counts = counts.join(above, [*partition, "_key"])
        preceding = F.col("_above") + before((*partition, "_key"), value)
    if not nulls_first:
        preceding = F.when(F.col(value).isNull(), F.lit(0)).otherwise(preceding)
    ranks = counts.select(
        *partition,
        F.col(value).alias("_v"),
        (F.lit(1) + preceding).cast("bigint").alias(out),
    )
    cond = [df[c] == ranks[c] for c in partition] + [df[value].eqNullSafe(ranks["_v"])]
    return df.join(ranks, cond, "inner").select(df["*"], ranks[out])


def ranking(rows: DataFrame, nulls_first: bool = True) -> DataFrame:
    """month 'YYYY-MM', service, group_name, value, rank for each measurement row."""
    ranked = rank_desc(rows, ("month", "service"), nulls_first=nulls_first)
    return ranked.select(
        F.date_format("month", "yyyy-MM").alias("month"), "service", "group_name", "value", "rank"
    )


def ranking_top(rows: DataFrame, k: int = 3) -> DataFrame:
    """Rows of the ranking with rank at most ``k``, ties included."""
    return ranking(rows).where(F.col("rank") <= k)


def rank_changes(rows: DataFrame) -> DataFrame:
    """Each group's best rank per (month, service) and its move since its previous ranked month."""
    best = (
        rank_desc(rows, ("month", "service"))
        .groupBy("month", "service", "group_name")
        .agg(F.min("rank").alias("best_rank"))
    )
    w = Window.partitionBy("service", "group_name").orderBy("month")
    return (
        best.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_rank", F.lag("best_rank").over(w))
        .withColumn("rank_change", F.col("prev_rank") - F.col("best_rank"))
        .select("month", "service", "group_name", "best_rank", "prev_month", "prev_rank", "rank_change")
    )


def leader_streaks(rows: DataFrame) -> DataFrame:
    """Runs of consecutive months in which a group ranked first in its service.

    One row per run: service, group_name, first_month, last_month, months.
    A run is an island of consecutive calendar months: the month's index
    minus the row number within (service, group) is constant along it. The
    window partitions per (service, group), bounded by the calendar.
    """
    firsts = (
        rank_desc(rows, ("month", "service"))
        .where(F.col("rank") == 1)
        .select("service", "group_name", "month")
        .distinct()
    )
    index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("service", "group_name").orderBy("month")
    islands = firsts.withColumn("_island", index - F.row_number().over(w))
    return (
        islands.groupBy("service", "group_name", "_island")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("months"),
        )
        .drop("_island")
    )


def yearly_ranking(yearly: DataFrame) -> DataFrame:
    """Groups ranked per (year, service) by their yearly mean, highest first, ties shared."""
    ranked = rank_desc(yearly, ("year", "service"), value="mean_value", buckets=100)
    return ranked.select("year", "service", "group_name", "months", "mean_value", "rank")
