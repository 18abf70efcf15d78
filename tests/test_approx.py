"""Sketch-based monitors against exact answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from panelmart.operators import analytics, exports
from panelmart.plans import exports as export_jobs, reports
from tests.conftest import table_folder


def test_approx_distinct_groups_within_bounds(spark):
    folder = table_folder("sf0.01")
    est = {(r["month"], r["service"]): r["est_groups"] for r in export_jobs.approx_distinct_groups_job(spark, folder).collect()}
    m = exports.exports_to_measurements(spark.read.parquet(f"{folder}/indicator_rows.parquet"))
    exact = {(r["month"], r["service"]): r["n"] for r in m.groupBy("month", "service").agg(
        F.count_distinct("group_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 20:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.05 * n


def test_large_distinct_counts(spark):
    rnd = random.Random(5)
    rows = [(1, "S", f"g{rnd.randint(0, 50000)}") for _ in range(60000)]
    df = spark.createDataFrame(rows, "month int, service string, group_name string")
    est = analytics.approx_distinct_groups(df).first()["est_groups"]
    exact = len({r[2] for r in rows})
    assert abs(est - exact) / exact < 0.05


def test_quantiles_rank_bound(spark):
    folder = table_folder("sf0.01")
    q = reports.approx_value_quantiles_job(spark, folder).collect()
    from panelmart.operators.mart import mart_measurements
    from panelmart.sources.tables import read_mart

    vals: dict = {}
    for r in mart_measurements(read_mart(spark, folder)).where("value is not null").collect():
        vals.setdefault((r["month"], r["service"]), []).append(r["value"])
    assert {(r["month"], r["service"]) for r in q} == set(vals)
    for r in q:
        xs = sorted(vals[(r["month"], r["service"])])
        n = len(xs)
        assert r["n"] == n
        for qq, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
