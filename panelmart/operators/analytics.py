"""Panel analytics: each group's change, the market's change and the spread.

For a row r of month t: ``own(r) = (value - prev) / prev`` with ``prev`` the
group's preceding row; ``M(t)`` is the unweighted mean of the month's values
(an exact decimal sum divided by the count); ``market(t)`` compares M(t) with
M(u), u the latest earlier month that has rows. The spread of a row is
``100 * (own - market)``; reports keep rows where both changes exist.

Scale: a group's rows are bounded by months x services in a clean mart, so
the per-group window stays small however many groups there are. The market series is
aggregated per month first (one row per calendar month), so its lag runs over
a frame bounded by the calendar, and it is broadcast back by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.constants import LISTED_GROUPS


def _change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev, null when either is null or prev is 0."""
    return F.when(prev != 0, (cur - prev) / prev)


def group_change(rows: DataFrame, by_service: bool = False) -> DataFrame:
    """Add ``prev_value`` and ``own_change`` to measurement rows.

    Rows carry fact_id, month, service, group_name and value. The group's
    rows are ordered by month, service (unmatched first) and fact_id; with
    ``by_service`` the series is per (group, service). The lag is one window per
    group, which a clean mart bounds by months x services.
    """
    keys = ["group_name", "service"] if by_service else ["group_name"]
    order = ["month", "fact_id"] if by_service else ["month", "service", "fact_id"]
    rows = rows.withColumn("value", F.col("value").cast("double"))
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    lagged = rows.withColumn("prev_value", F.lag("value").over(w))
    return lagged.withColumn("own_change", _change(F.col("value"), F.col("prev_value")))


def market_series(rows: DataFrame, by_service: bool = False) -> DataFrame:
    """Per month (and service): n_rows, n_values, market_mean, prev_month, market_change."""
    keys = ("month", "service") if by_service else ("month",)
    return market_changes(rows.groupBy(*keys).agg(*market_totals()), by_service)


def market_totals() -> list[Column]:
    """What a month's market figures are made of: n_rows, n_values and the total of the values."""
    return [F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values"), F.sum("value").alias("total")]


def market_changes(totals: DataFrame, by_service: bool = False) -> DataFrame:
    """The market series from the ``market_totals`` of each month (and service)."""
    keys = ("month", "service") if by_service else ("month",)
    per_month = totals.withColumn("market_mean", F.try_divide(F.col("total").cast("double"), F.col("n_values")))
    w = Window.partitionBy(*keys[1:]).orderBy("month")
    prev_mean = F.lag("market_mean").over(w)
    return (
        per_month.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("market_change", _change(F.col("market_mean"), prev_mean))
        .select(*keys, "n_rows", "n_values", "market_mean", "prev_month", "market_change")
    )


def spreads(rows: DataFrame, by_service: bool = False) -> DataFrame:
    """Rows with both changes: month, [service], group_name, market_change_pct, spread_pct."""
    return over_market(group_change(rows, by_service), market_series(rows, by_service), by_service)


def over_market(changes: DataFrame, market: DataFrame, by_service: bool = False) -> DataFrame:
    """The spread of each row of ``group_change`` over its ``market_series``, where both changes exist.

    The market series has one row per calendar month (and service) with
    data, a size bounded by the calendar rather than by the rows, so it is
    broadcast to the rows without a shuffle of the rows by month.
    """
    keys = ("month", "service") if by_service else ("month",)
    changes = changes.where(F.col("own_change").isNotNull())
    market = market.where(F.col("market_change").isNotNull())
    return changes.join(F.broadcast(market.select(*keys, "market_change")), list(keys)).select(
        *keys,
        "group_name",
        (F.col("market_change") * 100).alias("market_change_pct"),
        ((F.col("own_change") - F.col("market_change")) * 100).alias("spread_pct"),
    )


def _listed_columns(value: str, groups: tuple[tuple[str, str], ...]) -> list[Column]:
    names = [name for name, _ in groups]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError("listed groups must differ in more than letter case")
    return [F.max(F.when(F.col("group_name") == name, F.col(value))).alias(col) for name, col in groups]


def relative_performance(
    rows: DataFrame,
    groups: tuple[tuple[str, str], ...] = LISTED_GROUPS,
    by_service: bool = False,
) -> DataFrame:
    """One row per month (and service) with market_change_pct and a spread column per listed group."""
    keys = ("month", "service") if by_service else ("month",)
    kept = spreads(rows, by_service)
    out = kept.groupBy(*keys).agg(
        F.first("market_change_pct").alias("market_change_pct"),
        *_listed_columns("spread_pct", groups),
    )
    return out.withColumn("month", F.date_format("month", "yyyy-MM")).select(
        *keys, "market_change_pct", *[c for _, c in groups]
    )


def relative_performance_long(rows: DataFrame) -> DataFrame:
    """One row per (month, group) with kept rows: market_change_pct, spread_pct (max), n_rows."""
    return spreads_by_group(spreads(rows))


def spreads_by_group(kept: DataFrame) -> DataFrame:
    """The rows of ``spreads`` as one for each month and group."""
    return (
        kept.groupBy("month", "group_name")
        .agg(
            F.first("market_change_pct").alias("market_change_pct"),
            F.max("spread_pct").alias("spread_pct"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(
            F.date_format("month", "yyyy-MM").alias("month"),
            "group_name",
            "market_change_pct",
            "spread_pct",
            "n_rows",
        )
    )


def top_per_key(
    df: DataFrame,
    keys: tuple[str, ...],
    order: list[Column],
    k: int,
    position: str = "position",
    buckets: int = 64,
    bucket_by: str | None = None,
) -> DataFrame:
    """The first ``k`` rows per ``keys`` in ``order``, numbered 1..k in ``position``.

    Exact two-stage top-k: rows are spread over ``buckets`` sub-partitions by
    a hash of ``bucket_by``, each keeps its own first k, and only those
    candidates (at most k x buckets per key) meet in one partition. A key
    holding a large share of the rows is therefore sorted in parallel.
    """
    if bucket_by is not None:
        salt = F.pmod(F.xxhash64(bucket_by), F.lit(buckets))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_r", F.row_number().over(w1))
            .where(F.col("_r") <= k)
            .drop("_salt", "_r")
        )
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def top_movers(rows: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the ``k`` groups with the largest spread over the market."""
    long = relative_performance_long(rows)
    top = top_per_key(
        long,
        ("month",),
        [F.col("spread_pct").desc(), F.col("group_name").asc()],
        k,
        bucket_by="group_name",
    )
    return top.select("month", "position", "group_name", "spread_pct", "market_change_pct")


def group_value_matrix(rows: DataFrame, groups: tuple[tuple[str, str], ...] = LISTED_GROUPS) -> DataFrame:
    """Per month with rows: each listed group's largest value that month."""
    return (
        rows.groupBy("month")
        .agg(*_listed_columns("value", groups))
        .withColumn("month", F.date_format("month", "yyyy-MM"))
        .select("month", *[c for _, c in groups])
    )


def service_month_summary(rows: DataFrame) -> DataFrame:
    """Per (month, service): rows, distinct groups, null values, min, max and mean value."""
    return rows.groupBy("month", "service").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("group_name").alias("n_groups"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum("value").cast("double") / F.count("value")).alias("mean_value"),
    )


def yearly_group_average(rows: DataFrame) -> DataFrame:
    """Per (year, service, group): months reported, rows, mean, min and max of non-null values."""
    return (
        rows.where(F.col("value").isNotNull())
        .withColumn("year", F.year("month"))
        .groupBy("year", "service", "group_name")
        .agg(
            F.count_distinct("month").alias("months"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.sum("value").cast("double") / F.count("value")).alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def group_month_coverage(rows: DataFrame) -> DataFrame:
    """Per (service, group): first and last month with a value, months present and missing."""
    span = F.months_between("last_month", "first_month").cast("bigint") + 1
    return (
        rows.where(F.col("value").isNotNull())
        .groupBy("service", "group_name")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count_distinct("month").alias("months_present"),
        )
        .withColumn("months_missing", span - F.col("months_present"))
    )


def value_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (month, service): exact count and approximate median and 90th percentile.

    The quantile sketch has rank error at most n / ``accuracy`` and merges
    across partitions, so no group's values are gathered in one place.
    """
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        rows.where(F.col("value").isNotNull())
        .groupBy("month", "service")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "service", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_groups(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (month, service): estimated distinct group_name count.

    A mergeable HLL sketch (relative standard error about 1.04 / 2^(k/2),
    under 1% at k = 14) is built per map partition. Small sets stay in the
    sketch's exact list mode, so counts of a few dozen are exact.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("group_name", lg_config_k))
    return rows.groupBy("month", "service").agg(est.cast("double").alias("est_groups"))
