"""Each job against its expected-result SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from panelmart.plans import exports, fetching, reports, sheets, star_build, workbooks
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, table_folder

CASES = {
    "mart_measurements": (reports.mart_measurements_job, reports.MART_MEASUREMENTS_SQL),
    "ranking": (reports.ranking_job, reports.RANKING_SQL),
    "long_run_trends": (reports.long_run_trends_job, reports.LONG_RUN_TRENDS_SQL),
    "leader_streaks": (reports.leader_streaks_job, reports.LEADER_STREAKS_SQL),
    "yearly_ranking": (reports.yearly_ranking_job, reports.YEARLY_RANKING_SQL),
    "ranking_top3": (reports.ranking_top3_job, reports.RANKING_TOP3_SQL),
    "rank_changes": (reports.rank_changes_job, reports.RANK_CHANGES_SQL),
    "group_change": (reports.group_change_job, reports.GROUP_CHANGE_SQL),
    "group_change_by_service": (reports.group_change_by_service_job, reports.GROUP_CHANGE_BY_SERVICE_SQL),
    "market_series": (reports.market_series_job, reports.MARKET_SERIES_SQL),
    "market_series_by_service": (reports.market_series_by_service_job, reports.MARKET_SERIES_BY_SERVICE_SQL),
    "relative_performance": (reports.relative_performance_job, reports.RELATIVE_PERFORMANCE_SQL),
    "relative_performance_by_service": (
        reports.relative_performance_by_service_job,
        reports.RELATIVE_PERFORMANCE_BY_SERVICE_SQL,
    ),
    "relative_performance_long": (reports.relative_performance_long_job, reports.RELATIVE_PERFORMANCE_LONG_SQL),
    "top_movers": (reports.top_movers_job, reports.TOP_MOVERS_SQL),
    "group_value_matrix": (reports.group_value_matrix_job, reports.GROUP_VALUE_MATRIX_SQL),
    "service_month_summary": (reports.service_month_summary_job, reports.SERVICE_MONTH_SUMMARY_SQL),
    "yearly_group_average": (reports.yearly_group_average_job, reports.YEARLY_GROUP_AVERAGE_SQL),
    "group_month_coverage": (reports.group_month_coverage_job, reports.GROUP_MONTH_COVERAGE_SQL),
    "check_fact_grain": (reports.check_fact_grain_job, reports.CHECK_FACT_GRAIN_SQL),
    "check_foreign_keys": (reports.check_foreign_keys_job, reports.CHECK_FOREIGN_KEYS_SQL),
    "check_required_columns": (reports.check_required_columns_job, reports.CHECK_REQUIRED_COLUMNS_SQL),
    "check_natural_keys": (reports.check_natural_keys_job, reports.CHECK_NATURAL_KEYS_SQL),
    "check_bounds": (reports.check_bounds_job, reports.CHECK_BOUNDS_SQL),
    "integrity_report": (reports.integrity_report_job, reports.INTEGRITY_REPORT_SQL),
    "exports_to_measurements": (exports.exports_to_measurements_job, exports.EXPORTS_TO_MEASUREMENTS_SQL),
    "export_rejects": (exports.export_rejects_job, exports.EXPORT_REJECTS_SQL),
    "all_metric_measurements": (exports.all_metric_measurements_job, exports.ALL_METRIC_MEASUREMENTS_SQL),
    "metric_catalog": (exports.metric_catalog_job, exports.METRIC_CATALOG_SQL),
    "month_label_map": (exports.month_label_map_job, exports.MONTH_LABEL_MAP_SQL),
    "value_parse_map": (exports.value_parse_map_job, exports.VALUE_PARSE_MAP_SQL),
    "relanded_files": (exports.relanded_files_job, exports.RELANDED_FILES_SQL),
    "revision_audit": (exports.revision_audit_job, exports.REVISION_AUDIT_SQL),
    "landing_quality_report": (exports.landing_quality_report_job, exports.LANDING_QUALITY_REPORT_SQL),
    "late_landings": (exports.late_landings_job, exports.LATE_LANDINGS_SQL),
    "current_ranking": (exports.current_ranking_job, exports.CURRENT_RANKING_SQL),
    "metric_compatibility": (exports.metric_compatibility_job, exports.METRIC_COMPATIBILITY_SQL),
    "measurement_history": (exports.measurement_history_job, exports.MEASUREMENT_HISTORY_SQL),
    "report_restatements": (exports.report_restatements_job, exports.REPORT_RESTATEMENTS_SQL),
    "unified_history": (exports.unified_history_job, exports.UNIFIED_HISTORY_SQL),
    "level_shifts": (exports.level_shifts_job, exports.LEVEL_SHIFTS_SQL),
    "market_change_breakdown": (exports.market_change_breakdown_job, exports.MARKET_CHANGE_BREAKDOWN_SQL),
    "new_group_suggestions": (exports.new_group_suggestions_job, exports.NEW_GROUP_SUGGESTIONS_SQL),
    "unit_errors": (sheets.unit_errors_job, sheets.UNIT_ERRORS_SQL),
    "dim_service_build": (star_build.dim_service_build_job, exports.DIM_SERVICE_BUILD_SQL),
    "dim_group_build": (star_build.dim_group_build_job, exports.DIM_GROUP_BUILD_SQL),
    "dim_month_build": (star_build.dim_month_build_job, exports.DIM_MONTH_BUILD_SQL),
    "fact_keys": (star_build.fact_keys_job, exports.FACT_KEYS_SQL),
    "current_relative_performance": (
        exports.current_relative_performance_job,
        exports.CURRENT_RELATIVE_PERFORMANCE_SQL,
    ),
    "group_name_collisions": (reports.group_name_collisions_job, reports.GROUP_NAME_COLLISIONS_SQL),
    "cells_to_measurements": (sheets.cells_to_measurements_job, sheets.CELLS_TO_MEASUREMENTS_SQL),
    "cell_rejects": (sheets.cell_rejects_job, sheets.CELL_REJECTS_SQL),
    "cells_to_long": (sheets.cells_to_long_job, sheets.CELLS_TO_LONG_SQL),
    "bad_labels": (sheets.bad_labels_job, sheets.BAD_LABELS_SQL),
    "sheet_quality_report": (sheets.sheet_quality_report_job, sheets.SHEET_QUALITY_REPORT_SQL),
    "fetch_status": (fetching.fetch_status_job, fetching.FETCH_STATUS_SQL),
    "resume_fetch": (fetching.resume_fetch_job, fetching.RESUME_FETCH_SQL),
    "fetch_failure_summary": (fetching.fetch_failure_summary_job, fetching.FETCH_FAILURE_SUMMARY_SQL),
    "source_manifest": (fetching.source_manifest_job, fetching.SOURCE_MANIFEST_SQL),
    "duplicate_workbooks": (workbooks.duplicate_workbooks_job, workbooks.DUPLICATE_WORKBOOKS_SQL),
}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, data):
    job, sql = CASES[name]
    folder = table_folder(data)
    actual = job(spark, folder)
    expected = duck_rows(duck(folder), sql)
    assert_same_rows(spark_rows(actual), expected)
