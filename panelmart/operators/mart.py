"""Reading the star schema back as named rows (the star join).

The calendar and service dimensions are bounded by the calendar and by the
handful of report families; the group dimension grows with the data. The
dimensions are stored tables, so the planner knows their size from the files
and broadcasts a dimension only below ``spark.sql.autoBroadcastJoinThreshold``;
a larger one (a grown group table) is joined by shuffle instead. No hint
forces a broadcast here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.sources.tables import Mart


def _dims(mart: Mart) -> tuple[DataFrame, DataFrame, DataFrame]:
    months = mart.months.select("month_id", "month")
    services = mart.services.select("service_id", "service")
    groups = mart.groups.select("group_id", "group_name")
    return months, services, groups


def fact_rows(mart: Mart, require_service: bool | None = True) -> DataFrame:
    """Facts joined to their dimensions: fact_id, month, service, group_name, value.

    Facts need a matching month and group. With ``require_service`` they also
    need a matching service; with False ``service`` is null when unmatched;
    with None the service dimension is not read at all and ``service`` is
    null (for reports that ignore it, so the scan skips ``service_id``).
    Repeated grains and names held by two ids each stay separate rows.
    """
    months, services, groups = _dims(mart)
    facts = mart.facts.select("fact_id", "month_id", "service_id", "group_id", "value")
    joined = facts.join(months, "month_id", "inner").join(groups, "group_id", "inner")
    if require_service is None:
        joined = joined.withColumn("service", F.lit(None).cast("string"))
    else:
        joined = joined.join(services, "service_id", "inner" if require_service else "left")
    return joined.select("fact_id", "month", "service", "group_name", "value")


def mart_measurements(mart: Mart) -> DataFrame:
    """Facts whose three keys all match a dimension row, as named measurements."""
    return fact_rows(mart, require_service=True)
