"""Star building, checked loads, incremental merge and the partitioned export.

Measurements here are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from panelmart.operators import star
from panelmart.plans import loading, views
from panelmart.sources import mart_store
from panelmart.sources.tables import Mart

SCHEMA = "month date, service string, group_name string, value double"


def measurements(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def sample_rows(n=300, seed=3):
    rnd = random.Random(seed)
    seen, rows = set(), []
    while len(rows) < n:
        key = (dt.date(2013 + rnd.randint(0, 5), rnd.randint(1, 12), 1), rnd.choice(["MOV", "FIXA", "BANDA"]),
               rnd.choice(["A", "B", "b", "A ", "Ç", "Z", "ÉLAN", "a"]) + str(rnd.randint(0, 30)))
        if key not in seen:
            seen.add(key)
            rows.append((*key, round(rnd.uniform(0, 100), 6)))
    return rows


def test_dense_keys_equal_global_row_number(spark):
    df = spark.createDataFrame([(f"k{i:05d}" + "x" * (i % 3),) for i in random.Random(1).sample(range(5000), 2000)],
                               "k string")
    got = star.dense_keys(df, ["k"], "id", partitions=7)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("k")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_star_keys_follow_natural_order_whatever_the_input_order(spark):
    rows = sample_rows()
    a = star.star_schema(measurements(spark, rows))
    b = star.star_schema(measurements(spark, list(reversed(rows))).repartition(5))
    for t in mart_store.TABLES:
        assert sorted(map(tuple, a[t].collect())) == sorted(map(tuple, b[t].collect()))
    groups = [r["group_name"] for r in a["dim_group"].orderBy("group_id").collect()]
    assert groups == sorted(groups, key=lambda s: s.encode("utf-8"))
    facts = a["fact"].join(a["dim_month"], "month_id").join(a["dim_service"], "service_id").join(
        a["dim_group"], "group_id").orderBy("fact_id").collect()
    keys = [(r["month"], r["service"].encode(), r["group_name"].encode()) for r in facts]
    assert keys == sorted(keys) and [r["fact_id"] for r in facts] == list(range(1, len(rows) + 1))


def test_load_twice_equals_load_once_and_failures_keep_old_mart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    rows = sample_rows()
    report = {r["table_name"]: r["n_rows"] for r in loading.load_star(measurements(spark, rows), root).collect()}
    assert report["fact"] == len(rows)
    first = {t: sorted(map(tuple, df.collect())) for t, df in mart_store.read_current(spark, root).items()}
    loading.load_star(measurements(spark, rows), root)
    second = {t: sorted(map(tuple, df.collect())) for t, df in mart_store.read_current(spark, root).items()}
    assert first == second
    # star join gives the measurements back, values stored to four decimals
    t = mart_store.read_current(spark, root)
    back = t["fact"].join(t["dim_month"], "month_id").join(t["dim_service"], "service_id").join(
        t["dim_group"], "group_id").select("month", "service", "group_name", "value").collect()
    assert sorted((r[0], r[1], r[2], float(r[3])) for r in back) == sorted(
        (m, s, g, round(v, 4)) for m, s, g, v in rows)
    bad_rows = [
        rows + [rows[0]],
        rows + [(dt.date(2019, 1, 1), "MOV", "X" * 101, 1.0)],
        rows + [(dt.date(2019, 1, 1), "S" * 51, "X", 1.0)],
        rows + [(dt.date(2019, 1, 1), "MOV", "Y", 1e7)],
    ]
    for bad in bad_rows:
        with pytest.raises(loading.MartCheckError):
            loading.load_star(measurements(spark, bad), root)
        assert loading.load_star(measurements(spark, bad), root, on_violation="skip").isEmpty()
    assert loading.load_star(measurements(spark, []), root).isEmpty()
    after = {t: sorted(map(tuple, df.collect())) for t, df in mart_store.read_current(spark, root).items()}
    assert after == first


def test_catalog_tables_follow_the_load(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    loading.load_star(measurements(spark, sample_rows(50)), root, database="mart_test")
    assert spark.table("mart_test.fact").count() == 50
    desc = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE mart_test.dim_group").collect()}
    assert desc["group_name"].startswith("Group name")
    loading.load_star(measurements(spark, sample_rows(80, seed=9)), root, database="mart_test")
    assert spark.table("mart_test.fact").count() == 80


@pytest.mark.parametrize("step", range(1, 6))
def test_a_load_that_stops_leaves_every_name_as_it_was(spark, monkeypatch, step):
    root, database = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart", f"mart_stopped_{step}"
    loading.load_star(measurements(spark, sample_rows(50)), root, database)

    def by_name():
        reader = spark.newSession()
        return {t: sorted(map(tuple, reader.table(f"{database}.{t}").collect())) for t in mart_store.TABLES}

    before, tables = by_name(), star.star_schema(measurements(spark, sample_rows(80, seed=9)))
    writes = []

    def failing(name):
        write = getattr(DataFrameWriter, name)

        def run(writer, path, *args, **kwargs):
            writes.append(path)
            if len(writes) == step:
                raise OSError("stopped for the test")
            return write(writer, path, *args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        for name in ("parquet", "json"):
            patch.setattr(DataFrameWriter, name, failing(name))
        with pytest.raises(OSError):
            mart_store.replace_tables(spark, tables, root, database)
    assert len(writes) == step and by_name() == before
    mart_store.replace_tables(spark, tables, root, database)
    assert len(by_name()["fact"]) == 80


def test_a_name_reads_only_the_committed_load(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    for seed in (1, 2, 3):
        loading.load_star(measurements(spark, sample_rows(60, seed=seed)), root, "mart_pruned")
    facts = spark.table("mart_pruned.fact")
    facts.collect()
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*load#\d+ = [^]]*ubquery", plan)
    with pytest.raises(ValueError):
        loading.load_star(measurements(spark, sample_rows(60)), root + "2", "mart_pruned")


def _mart_from(spark, tables) -> Mart:
    return Mart(tables["dim_month"], tables["dim_service"], tables["dim_group"], tables["fact"])


def test_incremental_merge(spark):
    old_rows = sample_rows(100, seed=5)
    old = _mart_from(spark, star.star_schema(measurements(spark, old_rows)))
    new_rows = [(m, s, g, v + 1) for m, s, g, v in old_rows[:30]] + [(m, s, g, v) for m, s, g, v in old_rows[30:60]]
    new_rows += [(dt.date(2020, 1, 1), "TVA", "NOVO", 42.0)]
    changes, tables = loading.incremental_merge(old, measurements(spark, new_rows))
    kinds = {}
    for r in changes.collect():
        kinds[r["change"]] = kinds.get(r["change"], 0) + 1
    assert kinds == {"updated": 30, "unchanged": 30, "kept": 40, "inserted": 1}
    old_ids = {(r["group_name"]): r["group_id"] for r in old.groups.collect()}
    new_ids = {(r["group_name"]): r["group_id"] for r in tables["dim_group"].collect()}
    assert all(new_ids[g] == i for g, i in old_ids.items())
    assert new_ids["NOVO"] == max(old_ids.values()) + 1
    merged = _mart_from(spark, {k: v.cache() for k, v in tables.items()})
    again, _ = loading.incremental_merge(merged, measurements(spark, new_rows))
    assert {r["change"] for r in again.collect()} <= {"unchanged", "kept"}


def test_export_folder_replaces_only_present_partitions(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/measurements"
    first = [(dt.date(2015, 1, 1), "MOV", "A", 1.0), (dt.date(2016, 1, 1), "FIXA", "B", 2.0)]
    loading.export_measurements_folder(measurements(spark, first), target).collect()
    second = [(dt.date(2015, 2, 1), "MOV", "C", 3.0)]
    report = loading.export_measurements_folder(measurements(spark, second), target).collect()
    assert [(r["service"], r["year"], r["n_rows"]) for r in report] == [("MOV", 2015, 1)]
    back = sorted((r["group_name"], r["service"], r["year"]) for r in spark.read.parquet(target).collect())
    assert back == [("B", "FIXA", 2016), ("C", "MOV", 2015)]


def test_every_violation_is_listed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = sample_rows(20)
    assert loading.check_measurements(measurements(spark, rows), f"{root}/none") is None
    bad = rows + rows[:12] + [(dt.date(2019, 1, 1), "MOV", "X" * 101, 1e7)]
    message = loading.check_measurements(measurements(spark, bad), f"{root}/bad")
    assert message == (
        "12 repeated grains, 1 group names over 100 characters, 1 grains with a value outside decimal(10,4); "
        f"all listed in {root}/bad"
    )
    columns = ("violation", "month", "service", "group_name", "n_rows")
    found = [tuple(r) for r in spark.read.parquet(f"{root}/bad").select(*columns).collect()]
    expected = [("repeated_grain", m, s, g, 2) for m, s, g, _ in rows[:12]]
    expected += [(v, dt.date(2019, 1, 1), "MOV", "X" * 101, 1) for v in ("long_group", "unstored_value")]
    assert sorted(found) == sorted(expected)


def test_merge_keeps_the_keys_of_every_kept_fact(spark):
    day = dt.date(2019, 1, 1)
    # one name is held by two ids, and the facts use the greater one
    old = Mart(
        spark.createDataFrame([(1, day)], "month_id bigint, month date"),
        spark.createDataFrame([(1, "MOV"), (2, "TVA")], "service_id bigint, service string"),
        spark.createDataFrame([(4, "TWIN"), (7, "TWIN")], "group_id bigint, group_name string"),
        spark.createDataFrame(
            [(10, 1, 1, 7, 5.0), (11, 1, 2, 7, 6.0)],
            "fact_id bigint, month_id bigint, service_id bigint, group_id bigint, value double",
        ),
    )
    new = measurements(spark, [(day, "MOV", "TWIN", 8.0), (dt.date(2019, 2, 1), "MOV", "TWIN", 9.0)])
    _, tables = loading.incremental_merge(old, new)
    facts = tables["fact"].selectExpr("fact_id", "month_id", "service_id", "group_id", "double(value)").collect()
    facts = sorted(map(tuple, facts))
    assert facts == [(10, 1, 1, 7, 8.0), (11, 1, 2, 7, 6.0), (12, 2, 1, 4, 9.0)]


def test_published_views_follow_later_loads(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    first = [(dt.date(2019, m, 1), "MOV", g, v) for m in (1, 2) for g, v in (("AURORA TELECOM", 50.0 * m), ("B", 50.0))]
    loading.load_star(measurements(spark, first), root, database="mart_views")
    views.publish_reports(spark, "mart_views")

    def read():
        other = spark.newSession()  # another session reads the views by name
        ranking = {(r["month"], r["group_name"]): r["rank"] for r in other.table("mart_views.ranking").collect()}
        changes = other.table("mart_views.relative_performance").collect()
        change = {r["month"]: (r["market_change_pct"], r["aurora_telecom"]) for r in changes}
        return ranking, change

    assert read() == (
        {("2019-01", "AURORA TELECOM"): 1, ("2019-01", "B"): 1, ("2019-02", "AURORA TELECOM"): 1, ("2019-02", "B"): 2},
        {"2019-02": (50.0, 50.0)},
    )
    loading.load_star(measurements(spark, [*first, (dt.date(2019, 3, 1), "MOV", "B", 150.0)]), root, database="mart_views")
    ranking, change = read()
    assert ranking["2019-03", "B"] == 1 and change["2019-03"] == (100.0, None)


def test_cells_load_refuses_repeated_grains(spark):
    from panelmart.operators import cells as cell_ops
    from tests.ods_writer import preamble, workbook

    header = ["CONGLOMERADO", "INDICADOR", "jan/15"]
    # a made-up sheet that repeats one group's row
    content = workbook([preamble() + [header, ["A", loading.TARGET_METRIC, 1.0], ["A", loading.TARGET_METRIC, 2.0]]])
    files = spark.createDataFrame(
        [("file:/l/MOV2015.ods", dt.datetime(2020, 1, 1), len(content), bytearray(content))],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    from panelmart.sources import workbooks

    m = cell_ops.cells_to_measurements(workbooks.read_workbooks(files))
    assert m.count() == 2
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    assert loading.load_star(m, root, on_violation="skip").isEmpty()
    assert mart_store.read_current(spark, root) is None
