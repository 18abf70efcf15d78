"""Plan properties: no Python in the relational jobs, pushed filters, pruned scans."""

from __future__ import annotations

import re

import pytest

from panelmart.plans import exports, reports, sheets
from tests.conftest import table_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.relative_performance_job,
        reports.ranking_job,
        reports.integrity_report_job,
        exports.exports_to_measurements_job,
        exports.landing_quality_report_job,
        sheets.cells_to_measurements_job,
    ],
)
def test_relational_jobs_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, table_folder("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_target_filter_is_pushed_to_the_scan(spark):
    text = plan_text(exports.exports_to_measurements_job(spark, table_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(metric), StringContains(metric," in text


def test_star_join_reads_only_needed_columns(spark):
    text = plan_text(reports.market_series_job(spark, table_folder("sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    facts = [s for s in scans if "mart_facts" in s]
    assert facts and all("service_id" not in s for s in facts)
    groups = [s for s in scans if "mart_groups" in s]
    assert groups and all("ReadSchema: struct<group_id:bigint>" in s for s in groups)


def test_ranking_does_not_sort_a_whole_partition_of_rows_per_month(spark):
    text = plan_text(reports.ranking_job(spark, table_folder("sf0.001")))
    lines = text.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*(0123456789)")) for line in lines]
    windows = [i for i, line in enumerate(lines) if line.lstrip(" :+-*(0123456789)").startswith("Window [")]
    assert windows
    for i in windows:
        end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        below = "".join(lines[i + 1 : end])
        # what the window sorts was counted by value before
        assert re.search(r"HashAggregate\(keys=\[month#\d+, service#\d+, (knownfloatingpoint\S*)?value#\d+", below)


def test_rows_are_dealt_out_by_grain_before_they_are_sorted(spark):
    text = plan_text(exports.all_metric_measurements_job(spark, table_folder("sf0.001")))
    above, dealt, below = text.partition("REPARTITION_BY_COL")
    assert dealt and "SortAggregate" in above and "Sort" not in below
