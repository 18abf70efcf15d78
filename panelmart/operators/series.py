"""Whole series of a group within a service: one history from two metrics, and lasting shifts of level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.constants import TARGET_METRIC
from panelmart.functions import stored_value

SERIES = ("service", "group_name")


def unified_history(measurements: DataFrame, successor: str, target: str = TARGET_METRIC) -> DataFrame:
    """Join the histories of ``target`` and its ``successor`` into one series per group.

    The successor is moved by ``level_gap``, the mean of target minus successor
    over the ``shared`` months that have both, so the change of metric leaves no
    step. Target values are never changed. A successor's value without any shared
    month stays as a row with a null value, since its level isn't known.
    ``measurements`` has metric, month, service, group_name and value.
    """

    def of(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    months = measurements.where(F.col("metric").isin(target, successor)).groupBy("month", *SERIES)
    months = months.agg(of(target).alias("target"), of(successor).alias("successor"))
    series = Window.partitionBy(*SERIES)  # no longer than the calendar
    gap = F.avg(F.col("target") - F.col("successor")).over(series)
    shared = F.count(F.col("target") - F.col("successor")).over(series)
    joined = months.withColumn("gap", gap).withColumn("shared", shared)
    return joined.select(
        "month", *SERIES,
        F.when(F.col("target").isNotNull(), "target").otherwise("successor").alias("origin"),
        F.coalesce("target", F.round(F.col("successor") + F.col("gap"), 9)).alias("value"),
        F.round("gap", 9).alias("level_gap"), "shared",
    )


def level_shifts(measurements: DataFrame, lasting: int = 6) -> DataFrame:
    """The month that best divides each series into two levels of at least ``lasting`` measurements.

    Best is the division with the smallest squared deviations from the means of
    its parts; the earliest of equals wins. Values are compared as whole
    ten-thousandths, so rounding never decides. ``explained`` is the share of the
    series' squared deviations that the division removes.
    """
    units = (stored_value("value") * 10000).cast("bigint")
    rows = measurements.select("month", *SERIES, units.alias("x")).where(F.col("x").isNotNull())
    series = Window.partitionBy(*SERIES)  # one value a month at most
    earlier = series.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    exact = F.col("x").cast("decimal(19,0)")
    rows = rows.select(
        *SERIES, "month",
        F.count("x").over(series).alias("n"), F.sum("x").over(series).alias("total"),
        F.sum(exact * exact).over(series).alias("squares"),
        F.count("x").over(earlier).alias("n_before"), F.sum("x").over(earlier).alias("before"),
    )
    rows = rows.where((F.col("n_before") >= lasting) & (F.col("n") - F.col("n_before") >= lasting))
    # the deviations removed are step * step / (n * weight)
    step = (F.col("before") * F.col("n") - F.col("n_before") * F.col("total")).cast("decimal(19,0)")
    weight = (F.col("n_before") * (F.col("n") - F.col("n_before"))).cast("decimal(10,0)")
    split = F.struct("month", "n_before", "before", (step * step).alias("gain"), weight.alias("weight"))
    found = rows.groupBy(*SERIES, "n", "total", "squares").agg(F.sort_array(F.collect_list(split)).alias("splits"))
    best = F.reduce(
        "splits", F.get("splits", F.lit(0)),
        lambda a, b: F.when(b["gain"] * a["weight"] > a["gain"] * b["weight"], b).otherwise(a),
    )
    n, total = F.col("n").cast("decimal(10,0)"), F.col("total").cast("decimal(19,0)")
    spread = (n * F.col("squares") - total * total).cast("double")
    after = F.col("n") - F.col("best.n_before")
    removed = F.col("best.gain").cast("double") / F.col("best.weight").cast("double")
    return found.withColumn("best", best).select(
        *SERIES, F.col("best.month").alias("shift_month"), "best.n_before", after.alias("n_after"),
        (F.col("best.before") / F.col("best.n_before") / 10000).alias("mean_before"),
        ((F.col("total") - F.col("best.before")) / after / 10000).alias("mean_after"),
        F.when(spread > 0, F.round(removed / spread, 9)).alias("explained"),
    )


def market_change_breakdown(measurements: DataFrame) -> DataFrame:
    """Split each service's monthly change into a like-for-like part and a membership part.

    ``change`` is the mean of the month's values minus that of ``prev_month``, the
    service's latest earlier month with any; ``like_for_like`` is the same over
    the groups measured in both, and ``membership`` the rest, which only comes
    from groups that ``entered`` or are ``gone``.
    """
    rows = measurements.select("month", *SERIES, stored_value("value").alias("value")).dropna(subset=["value"])
    calendar = Window.partitionBy("service").orderBy("month")  # a row for each month
    months = rows.select("service", "month").distinct()
    months = months.withColumn("next_month", F.lead("month").over(calendar))
    now = rows.select("month", *SERIES, F.col("value").alias("now"), F.lit(None).cast("date").alias("prev_month"))
    before = rows.join(months.where("next_month IS NOT NULL"), ["service", "month"])
    before = before.select(
        F.col("next_month").alias("month"), *SERIES, F.col("value").alias("before"), F.col("month").alias("prev_month")
    )
    pairs = now.unionByName(before, allowMissingColumns=True).groupBy("month", *SERIES).agg(
        F.max("now").alias("now"), F.max("before").alias("before"), F.max("prev_month").alias("prev_month")
    )
    both = F.col("now").isNotNull() & F.col("before").isNotNull()

    def mean(value: str, which: Column) -> Column:
        counted = F.when(which, F.col(value))
        return F.sum(counted).cast("double") / F.nullif(F.count(counted), F.lit(0))

    parts = pairs.groupBy("month", "service").agg(
        F.max("prev_month").alias("prev_month"), F.count_if(both).alias("stayed"),
        F.count_if(F.col("before").isNull()).alias("entered"), F.count_if(F.col("now").isNull()).alias("gone"),
        (mean("now", F.lit(True)) - mean("before", F.lit(True))).alias("change"),
        (mean("now", both) - mean("before", both)).alias("like_for_like"),
    )
    return parts.where(F.col("prev_month").isNotNull()).select(
        "month", "service", "prev_month", "stayed", "entered", "gone", F.round("change", 9).alias("change"),
        F.round("like_for_like", 9).alias("like_for_like"),
        F.round(F.col("change") - F.col("like_for_like"), 9).alias("membership"),
    )
