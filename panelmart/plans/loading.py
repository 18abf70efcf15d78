"""Loading the mart: checked full refresh, incremental merge, partitioned export.

Checks run on the measurements before anything is written; a failing check
or empty input leaves the previous mart as it was. The measurements are
checkpointed once, since the checks and the four tables all read them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.constants import GROUP_NAME_MAX_CHARS, SERVICE_MAX_CHARS, TARGET_METRIC
from panelmart.functions import stored_value
from panelmart.functions.text import last_path_segment
from panelmart.operators import cells, exports, star
from panelmart.operators.cells import target_cells
from panelmart.operators.mart import fact_rows
from panelmart.plans import views
from panelmart.plans import workbooks as workbook_jobs
from panelmart.session import cut_lineage, warehouse_dir
from panelmart.sources import fetch, mart_store, updates
from panelmart.sources import workbooks as workbook_sources
from panelmart.sources.workbooks import is_workbook
from panelmart.sources.tables import Mart, read_mart, read_table

log = logging.getLogger(__name__)

GRAIN = ("month", "service", "group_name")


class MartCheckError(ValueError):
    """Measurements that would break the mart's constraints."""


#: Each way in which measurements may break the mart's constraints, in words.
VIOLATIONS = {
    "repeated_grain": "repeated grains",
    "long_group": f"group names over {GROUP_NAME_MAX_CHARS} characters",
    "long_service": f"services over {SERVICE_MAX_CHARS} characters",
    "unstored_value": "grains with a value outside decimal(10,4)",
}


def measurement_violations(measurements: DataFrame) -> DataFrame:
    """Every violation: violation, month, service, group_name and n_rows, the rows of that grain."""
    unstored = F.col("value").isNull() | stored_value("value").isNull()
    per_grain = measurements.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(unstored).alias("unstored")
    )
    tests = {
        "repeated_grain": F.col("n_rows") > 1,
        "long_group": F.char_length("group_name") > GROUP_NAME_MAX_CHARS,
        "long_service": F.char_length("service") > SERVICE_MAX_CHARS,
        "unstored_value": F.col("unstored") > 0,
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(kind)) for kind, test in tests.items()]))
    return per_grain.select(F.explode(found).alias("violation"), *GRAIN, "n_rows")


def check_measurements(measurements: DataFrame, table: str) -> str | None:
    """None if the measurements may be loaded, else what is wrong with them.

    All violations are written to ``table``, a folder that the message names;
    nothing is written if there are none.
    """
    found = cut_lineage(measurement_violations(measurements))
    counts = {r["violation"]: r["count"] for r in found.groupBy("violation").count().collect()}
    if not counts:
        return None
    found.write.parquet(table)
    named = ", ".join(f"{counts[kind]} {words}" for kind, words in VIOLATIONS.items() if kind in counts)
    return f"{named}; all listed in {table}"


def load_star(
    measurements: DataFrame,
    root: str,
    database: str | None = None,
    on_violation: str = "raise",
) -> DataFrame:
    """Replace the mart under ``root`` with the star built from ``measurements``.

    Returns the load report (table_name, n_rows). With no measurements the
    load is skipped and the report is empty. If a check fails, the mart stays
    as it was and every violation is listed in a table under
    ``<root>/_violations``. The failure then raises ``MartCheckError`` naming
    that table or, with ``on_violation='skip'``, is logged and the report is
    empty.
    """
    spark = measurements.sparkSession
    m = cut_lineage(measurements.select(*GRAIN, "value"))
    if m.isEmpty():
        log.warning("no measurements: load skipped, previous mart kept")
        return mart_store.empty_report(spark)
    failure = check_measurements(m, f"{root}/_violations/{mart_store.new_load_id()}")
    if failure:
        if on_violation == "raise":
            raise MartCheckError(failure)
        log.warning("load skipped, previous mart kept: %s", failure)
        return mart_store.empty_report(spark)
    return mart_store.replace_tables(spark, star.star_schema(m), root, database)


def cell_ops_target(cells: DataFrame, target: str) -> DataFrame:
    """Cells of target rows with ``reason``, sheet rows identified by path."""
    return target_cells(cells, target, file_key="path")


def _target_root(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/panelmart_marts/{name}"


def load_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the current export measurements (a checked full refresh)."""
    m = exports.exports_to_measurements(read_table(spark, folder, "indicator_rows"))
    return load_star(m, _target_root(spark, "exports"), database="mart_exports", on_violation="skip")


def load_star_from_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from decoded sheet measurements, without deduplication."""
    m = cells.cells_to_measurements(read_table(spark, folder, "sheet_cells"))
    return load_star(m, _target_root(spark, "cells"), database="mart_cells", on_violation="skip")


def _load_workbooks(
    files: DataFrame, root: str, database: str | None, target: str, on_violation: str
) -> tuple[DataFrame, DataFrame]:
    """``refresh_mart`` with a second result: path, undecodable and facts of every workbook read."""
    spark = files.sparkSession
    cells = cut_lineage(workbook_jobs.workbook_cells(files))
    measured = cell_ops_target(cells, target)
    winner = F.max(F.struct("modification_time", "path", "row_idx", "value"))
    valid = measured.where(F.col("reason").isNull())
    winners = cut_lineage(valid.groupBy(*GRAIN).agg(winner.alias("w")).select(*GRAIN, "w.value", "w.path"))
    quarantine = f"{root}/_rejects/{mart_store.new_load_id()}"
    cells.where(F.col("error").isNotNull()).select("path", "source_file", "error").write.parquet(
        f"{quarantine}/workbooks"
    )
    measured.where(F.col("reason").isNotNull()).select(
        "path", "source_file", "row_idx", "col_idx", "reason"
    ).write.parquet(f"{quarantine}/cells")
    log.warning(
        "%d undecodable workbooks and %d rejected cells listed in %s",
        spark.read.parquet(f"{quarantine}/workbooks").count(),
        spark.read.parquet(f"{quarantine}/cells").count(),
        quarantine,
    )
    report = load_star(winners, root, database, on_violation)
    loaded = not report.isEmpty()
    if database and loaded:
        views.publish_reports(spark, database)
    facts = winners.where(F.lit(loaded)).groupBy("path").agg(F.count(F.lit(1)).alias("facts"))
    read = cells.groupBy("path").agg(F.max(F.col("error").isNotNull()).alias("undecodable"))
    return report, read.join(facts, "path", "left")


def refresh_mart(
    files: DataFrame,
    root: str,
    database: str | None = None,
    target: str = TARGET_METRIC,
    on_violation: str = "raise",
) -> DataFrame:
    """Landed workbooks to a checked mart, then the two reports published as views.

    The views are published in ``database``, over its tables (see
    ``plans.views``); without a database there is nothing to publish over.
    Undecodable files and rejected cells do not stop the load: they are
    written to ``<root>/_rejects/<id>/workbooks`` and ``.../cells`` and
    counted in the log. A grain found in several files keeps the newest
    file's value (modification_time, then path, then row_idx). The decoded
    cells are written once, since the measurements and both reject tables
    read them.
    """
    return _load_workbooks(files, root, database, target, on_violation)[0]


def refresh_from_sources(
    sources: DataFrame,
    root: str,
    landing: str,
    database: str | None = None,
    fetcher: fetch.Fetcher = fetch.urllib_fetch,
    on_violation: str = "raise",
) -> tuple[DataFrame, DataFrame]:
    """Fetch every source file, then refresh the mart from what arrived.

    Returns (load report, fetch status). Files are landed in ``landing`` before
    decoding; calling this again after a stop requests only those it lacks.
    """
    manifest = fetch.source_manifest(sources)
    landed = fetch.land_files(manifest, landing, fetcher)
    files = fetch.landed_workbooks(landed, folder_uri=landing)
    report = refresh_mart(files, root, database, on_violation=on_violation)
    return report, landed.drop("content")


def refresh_from_addresses(
    listing: DataFrame,
    root: str,
    landing: str,
    database: str | None = None,
    fetcher: fetch.Fetcher = fetch.urllib_fetch,
    target: str = TARGET_METRIC,
    on_violation: str = "raise",
) -> DataFrame:
    """Fetch the files of ``listing``, refresh the mart from them, and report on every file.

    ``listing`` has url, path and modification_time; path names the file and,
    with the time, decides which of several values for a grain is newest.
    Returns file (its path), outcome, n_bytes received and facts, the fact rows
    that came from it. The outcome is 'missing' (not served), 'ignored' (no
    workbook by its name), 'undecodable' or 'decoded'.
    """
    requested = listing.select(
        F.lit(None).cast("string").alias("service"), F.lit(None).cast("int").alias("year"),
        last_path_segment("path").alias("file_name"), "url",
    )
    landed = fetch.land_files(requested, landing, fetcher).where(F.col("content").isNotNull())
    arrived = listing.join(landed.select("url", "content", F.col("n_bytes").alias("length")), "url")
    files = arrived.select("path", "modification_time", "length", "content")
    _, read = _load_workbooks(files, root, database, target, on_violation)
    known = arrived.select("path", F.col("length").alias("n_bytes")).join(read, "path", "left")
    outcome = (
        F.when(F.col("n_bytes").isNull(), "missing")
        .when(F.col("undecodable").isNull(), F.when(is_workbook("path"), "decoded").otherwise("ignored"))
        .when(F.col("undecodable"), "undecodable")
        .otherwise("decoded")
    )
    return listing.select("path").join(known, "path", "left").select(
        F.col("path").alias("file"), outcome.alias("outcome"), "n_bytes", F.coalesce("facts", F.lit(0)).alias("facts")
    )


def scheduled_refresh(
    listing: DataFrame,
    root: str,
    landing: str,
    run: str,
    database: str | None = None,
    client: updates.Client = fetch.request_file,
    target: str = TARGET_METRIC,
    on_violation: str = "raise",
) -> tuple[DataFrame, DataFrame]:
    """One of many runs over a source that changes: bring ``landing`` up to date, then load all it holds.

    ``listing`` is as for ``refresh_from_addresses``, and ``run`` names this run
    (see ``updates.update_landing``). Only new and changed files are
    transferred; one that is missing or fails now keeps the content that it
    landed with. Returns the load report and, for every landed file, its url,
    n_bytes and facts.
    """
    spark = listing.sparkSession
    updates.update_landing(listing, landing, run, client)
    files = updates.landed_files(spark, landing)
    if files is None:
        none = spark.createDataFrame([], "url string, n_bytes bigint, facts bigint")
        return mart_store.empty_report(spark), none
    report, read = _load_workbooks(files, root, database, target, on_violation)
    landed = files.select("url", "path", F.col("length").alias("n_bytes")).join(read, "path", "left")
    return report, landed.select("url", "n_bytes", F.coalesce("facts", F.lit(0)).alias("facts"))


def refresh_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end refresh from landed workbooks."""
    files = workbook_sources.spread_files(read_table(spark, folder, "workbook_files"))
    return refresh_mart(files, _target_root(spark, "workbooks"), database="mart", on_violation="skip")


def _dims_of(mart: Mart) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        mart.months.select("month_id", "month"),
        mart.services.select("service_id", "service"),
        mart.groups.select("group_id", "group_name"),
    )


def merge_changes(mart: Mart, measurements: DataFrame) -> DataFrame:
    """Classify every grain of the old mart and the new measurements.

    change is 'inserted', 'kept', 'unchanged' or 'updated'; value is the
    merged stored value. Old grains repeated in the fact keep the greatest
    fact_id's value.
    """
    old = (
        fact_rows(mart, require_service=True)
        .groupBy(*GRAIN)
        .agg(F.max_by("value", "fact_id").alias("old_value"))
    )
    new = measurements.select(*GRAIN, stored_value("value").alias("new_value"), F.lit(True).alias("_new"))
    both = old.withColumn("_old", F.lit(True)).join(new, list(GRAIN), "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_new").isNull(), "kept")
        .when(F.col("old_value") == F.col("new_value"), "unchanged")
        .otherwise("updated")
    )
    value = F.when(F.col("_new").isNull(), F.col("old_value")).otherwise(F.col("new_value"))
    return both.select(*GRAIN, value.alias("value"), change.alias("change"))


def _extend_keys(
    existing: DataFrame,
    wanted: DataFrame,
    key: str,
    natural: str,
    number: Callable[[DataFrame, list[str], str], DataFrame] = star.bounded_keys,
) -> DataFrame:
    """Existing keys kept; new natural keys numbered above the current maximum in natural order."""
    new = cut_lineage(wanted.select(natural).distinct().join(existing.select(natural), natural, "left_anti"))
    top = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    added = number(new, [natural], "_pos").select((F.lit(top) + F.col("_pos")).cast("bigint").alias(key), natural)
    return cut_lineage(existing.select(key, natural).unionByName(added))


def _old_facts(mart: Mart) -> DataFrame:
    """The fact of each grain with its keys; of repeated grains the one with the greatest fact_id."""
    months, services, groups = _dims_of(mart)
    named = mart.facts.join(months, "month_id").join(services, "service_id").join(groups, "group_id")
    best = F.max(F.struct("fact_id", "month_id", "service_id", "group_id")).alias("f")
    return named.groupBy(*GRAIN).agg(best).select(*GRAIN, "f.*")


def incremental_merge(mart: Mart, measurements: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merged grain table and the rewritten mart tables, surrogate keys preserved.

    A grain that the mart has keeps its fact with all its keys, also where a
    name is held by several ids. New grains get new fact ids, and of several
    ids for a name the smallest.
    """
    changes = cut_lineage(merge_changes(mart, measurements))
    months_old, services_old, groups_old = _dims_of(mart)
    months = _extend_keys(months_old, changes, "month_id", "month")
    services = _extend_keys(services_old, changes, "service_id", "service")
    groups = _extend_keys(groups_old, changes, "group_id", "group_name", star.dense_keys)
    month_dim = months.select(
        "month_id", "month", F.year("month").alias("year"), F.month("month").alias("month_num")
    )
    keyed = cut_lineage(changes.join(_old_facts(mart), list(GRAIN), "left"))
    fresh = keyed.where(F.col("fact_id").isNull()).select(*GRAIN, "value")
    dims = ((months, "month_id", "month"), (services, "service_id", "service"), (groups, "group_id", "group_name"))
    for dim, key, natural in dims:
        fresh = fresh.join(dim.groupBy(natural).agg(F.min(key).alias(key)), natural)
    top = mart.facts.agg(F.coalesce(F.max("fact_id"), F.lit(0))).first()[0]
    fresh = star.dense_keys(cut_lineage(fresh), list(GRAIN), "_pos")
    fresh = fresh.withColumn("fact_id", (F.lit(top) + F.col("_pos")).cast("bigint"))
    columns = ["fact_id", "month_id", "service_id", "group_id", F.col("value").cast("decimal(10,4)")]
    facts = keyed.where(F.col("fact_id").isNotNull()).select(*columns).unionByName(fresh.select(*columns))
    return changes, {"dim_month": month_dim, "dim_service": services, "dim_group": groups, "fact": facts}


def incremental_mart_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current export measurements into the mart as last loaded.

    The merged mart is written as a new load under the warehouse; the change
    table is returned.
    """
    mart = read_mart(spark, folder)
    m = exports.exports_to_measurements(read_table(spark, folder, "indicator_rows"))
    changes, tables = incremental_merge(mart, m)
    mart_store.replace_tables(spark, tables, _target_root(spark, "merged"))
    return changes


def publish_reports(mart: Mart, measurements: DataFrame, root: str, database: str) -> DataFrame:
    """Publish both reports over a mart, merge new measurements into it, and read the reports by name.

    The views are published once, before the merge, and show what it loads.
    Returns a row per month of the ranking: month, ranked, first_places and the
    market_change_pct of the relative-performance report.
    """
    spark = measurements.sparkSession
    loaded = {"dim_month": mart.months, "dim_service": mart.services, "dim_group": mart.groups, "fact": mart.facts}
    mart_store.replace_tables(spark, loaded, root, database)
    views.publish_reports(spark, database)
    _, merged = incremental_merge(mart, measurements)
    mart_store.replace_tables(spark, merged, root, database)
    ranked = spark.table(f"{database}.ranking").groupBy("month").agg(
        F.count(F.lit(1)).alias("ranked"), F.count_if(F.col("rank") == 1).alias("first_places")
    )
    change = spark.table(f"{database}.relative_performance").select("month", "market_change_pct")
    return ranked.join(change, "month", "left")


def publish_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting report views over the mart, read by name after a later load."""
    m = exports.exports_to_measurements(read_table(spark, folder, "indicator_rows"))
    return publish_reports(read_mart(spark, folder), m, _target_root(spark, "reports"), "mart_reports")


def export_measurements_folder(measurements: DataFrame, target: str) -> DataFrame:
    """Write measurements partitioned by service and year, replacing only this run's partitions.

    The rebalance hint lets adaptive execution split a large (service, year)
    over several writers and merge small ones, so file sizes stay even.

    Returns one row per partition written: service, year, n_rows.
    """
    out = measurements.withColumn("year", F.year("month"))
    (
        out.hint("rebalance", "service", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("service", "year")
        .parquet(target)
    )
    return out.groupBy("service", "year").agg(F.count(F.lit(1)).alias("n_rows"))


def export_measurements_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current export measurements to a service/year partitioned folder."""
    m = cut_lineage(exports.exports_to_measurements(read_table(spark, folder, "indicator_rows")))
    target = f"{warehouse_dir(spark)}/panelmart_exports/measurements"
    return export_measurements_folder(m, target)


