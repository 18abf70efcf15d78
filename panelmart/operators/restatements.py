"""Every state that the published market figures have had, as later landings added and corrected values.

All values are followed as changes: a landing adds to or takes from a month's
count and sum, and running totals give each state. No landing time is
computed from the start again, so the work grows with the landings and not with
their square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import stored_value
from panelmart.operators.exports import GRAIN
from panelmart.operators.history import append_part, read_parts

STATES = (
    "month date, service string, published_at timestamp_ntz, n_values bigint, market_mean double, prev_month date, "
    "market_change double"
)
MONTH = ("service", "month")


def month_versions(landed: DataFrame) -> DataFrame:
    """The count ``n`` and exact sum ``total`` of each month's stored values, from ``since`` until ``until``."""
    current = landed.groupBy(*GRAIN, "loaded_at").agg(F.max_by("value", "row_id").alias("value"))
    current = current.withColumn("value", stored_value("value"))
    in_order = Window.partitionBy(*GRAIN).orderBy("loaded_at")
    before = F.lag("value").over(in_order)

    def change(of: Column, was: Column) -> Column:
        return F.coalesce(of, F.lit(0)) - F.coalesce(was, F.lit(0))

    steps = current.select(
        *MONTH, "loaded_at", change(F.col("value"), before).alias("total"),
        (F.col("value").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("n"),
    ).groupBy(*MONTH, "loaded_at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    of_month = Window.partitionBy(*MONTH).orderBy("loaded_at")
    first = F.row_number().over(of_month) == 1
    steps = steps.withColumn("first", first).where("first OR n != 0 OR total != 0")
    return steps.select(
        *MONTH, F.col("loaded_at").alias("since"), F.lead("loaded_at").over(of_month).alias("until"),
        F.sum("n").over(of_month).alias("n"), F.sum("total").over(of_month).alias("total"),
    )


def _previous_months(versions: DataFrame) -> DataFrame:
    """Which earlier month each month is compared with, from ``start`` until ``end``. Bounded by the calendar."""
    shown = versions.groupBy(*MONTH).agg(F.min("since").alias("shown"))
    earlier = shown.select("service", F.col("month").alias("prev_month"), F.col("shown").alias("prev_shown"))
    pairs = shown.join(earlier, "service").where("prev_month < month")
    nearer = Window.partitionBy(*MONTH).orderBy(F.desc("prev_month")).rowsBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumn("start", F.greatest("shown", "prev_shown")).withColumn("end", F.min("prev_shown").over(nearer))
    return pairs.where("end IS NULL OR start < end").select(*MONTH, "prev_month", "start", "end")


def published_states(landed: DataFrame) -> DataFrame:
    """Every state of each month's figures, with the landing time at which it was first published.

    ``landed`` holds the valid rows of every landing (see ``append_landings``). A
    month gets a new state when its own values or those of the month it is
    compared with change in number or sum, or when it is compared with another.
    """
    versions = month_versions(landed)
    own = versions.select(*MONTH, F.col("since").alias("published_at"), F.struct("n", "total").alias("own"))
    before = versions.select("service", F.col("month").alias("prev_month"), "since", "until", "n", "total")
    before = _previous_months(versions).join(before, ["service", "prev_month"])
    before = before.where("(end IS NULL OR since < end) AND (until IS NULL OR start < until)").select(
        *MONTH, F.greatest("start", "since").alias("published_at"), F.struct("prev_month", "n", "total").alias("prev")
    )
    changes = own.unionByName(before, allowMissingColumns=True).groupBy(*MONTH, "published_at")
    changes = changes.agg(F.max("own").alias("own"), F.max("prev").alias("prev"))
    so_far = Window.partitionBy(*MONTH).orderBy("published_at")
    states = changes.select(
        *MONTH, "published_at",
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("own", "prev")],
    )

    def mean(of: str) -> Column:
        return F.when(F.col(f"{of}.n") > 0, F.col(f"{of}.total").cast("double") / F.col(f"{of}.n"))

    change = F.when(mean("prev") != 0, (mean("own") - mean("prev")) / mean("prev"))
    return states.select(
        "month", "service", "published_at", F.col("own.n").alias("n_values"), mean("own").alias("market_mean"),
        F.col("prev.prev_month").alias("prev_month"), F.round(change, 9).alias("market_change"),
    )


def keep_states(landed: DataFrame, table: str) -> DataFrame:
    """Add the states that landings since the last run brought to ``table``, and return all of it.

    States already kept stay as they are, also if their landings are gone.
    """
    spark = landed.sparkSession
    kept, states = read_parts(spark, table, STATES), published_states(landed)
    last = None if kept is None else kept.agg(F.max("published_at")).first()[0]
    if last is not None:
        states = states.where(F.col("published_at") > F.lit(last).cast("timestamp_ntz"))
    append_part(states, table)
    return read_parts(spark, table, STATES)
