"""A report kept current by changes equals the one computed in full, and leaves other months alone."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelmart.operators import analytics
from panelmart.plans import upkeep
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, table_folder

SCHEMA = "month date, service string, group_name string, value double"


def _frame(spark, values):
    return spark.createDataFrame([(*grain, value) for grain, value in values.items()], SCHEMA)


def _full_report(spark, values):
    rows = _frame(spark, values).withColumn("value", F.col("value").cast("decimal(10,4)"))
    return spark_rows(analytics.relative_performance_long(rows.withColumn("fact_id", F.lit(0))))


def test_random_merges_equal_a_full_run(spark, tmp_path):
    draw = random.Random(5)
    grains = [
        (dt.date(2020 + m // 12, m % 12 + 1, 1), service, f"group {g}")
        for m in range(14) for service in ("fixed", "mobile") for g in range(6)
    ]
    values = {}
    for size in (60, 8, 1, 25):
        new = {g: draw.choice([None, 0.0, round(draw.uniform(1, 99), 4)]) for g in draw.sample(grains, size)}
        values |= new
        upkeep.merge_measurements(_frame(spark, new), str(tmp_path))
        kept = upkeep.kept_relative_performance(spark, str(tmp_path))
        assert_same_rows(spark_rows(kept), _full_report(spark, values))


def test_only_months_with_other_rows_are_written(spark, tmp_path):
    root = str(tmp_path)
    months = [dt.date(2021, m, 1) for m in range(1, 10)]
    # group b pauses from March to July
    values = {(m, "fixed", g): 10.0 + i for i, m in enumerate(months) for g in "ab" if g == "a" or not 3 <= m.month <= 7}
    upkeep.merge_measurements(_frame(spark, values), root)
    first = {r["month"]: r["load"] for r in upkeep.kept_months(spark, root).collect()}
    written = upkeep.merge_measurements(_frame(spark, {(months[1], "fixed", "b"): 50.0}), root)
    assert sorted(r["month"].month for r in written.collect()) == [2, 8]
    second = {r["month"]: r["load"] for r in upkeep.kept_months(spark, root).collect()}
    assert {m.month for m in months if first[m] != second[m]} == {2, 8}
    # what is known already changes nothing
    assert upkeep.merge_measurements(_frame(spark, {(months[1], "fixed", "b"): 50.0}), root).isEmpty()
    assert upkeep.merge_measurements(_frame(spark, values).limit(0), root).isEmpty()


def test_a_merge_that_stops_leaves_the_report_as_it_was(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    grain = (dt.date(2021, 1, 1), "fixed", "a")
    upkeep.merge_measurements(_frame(spark, {grain: 1.0}), root)

    def stop():
        raise RuntimeError("stopped after the rows were written")

    monkeypatch.setattr(upkeep.analytics, "market_totals", stop)
    with pytest.raises(RuntimeError):
        upkeep.merge_measurements(_frame(spark, {grain: 2.0}), root)
    assert [float(r["value"]) for r in upkeep.kept_changes(spark, root).collect()] == [1.0]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_merged_report_matches_expected_sql(spark, data):
    folder = table_folder(data)
    actual = spark_rows(upkeep.merged_relative_performance_job(spark, folder))
    assert_same_rows(actual, duck_rows(duck(folder), upkeep.MERGED_RELATIVE_PERFORMANCE_SQL))
