"""Small cases with results worked out by hand. All groups, files and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelmart.constants import GROUP_HEADER, METRIC_HEADER, TARGET_METRIC
from panelmart.operators import cells, checks, history, landings, ranking, restatements
from panelmart.sources.tables import Mart


def month(text: str) -> dt.date:
    return dt.date(int(text[:4]), int(text[5:]), 1)


def named(spark, rows):
    """Measurements from (month, group, value), all of one service."""
    data = [(i, month(m), "MOV", g, None if v is None else float(v)) for i, (m, g, v) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, "fact_id bigint, month date, service string, group_name string, value double")


def exports(spark, rows):
    """Export rows from (row_id, file, day landed, group, label, value)."""
    data = [
        (i, f, dt.datetime(2015, 1, 1) + dt.timedelta(days=d), "MOV", g, TARGET_METRIC, label, v)
        for i, f, d, g, label, v in rows
    ]
    return spark.createDataFrame(
        data,
        "row_id bigint, source_file string, loaded_at timestamp_ntz, service string, group_name string, "
        "metric string, month_label string, raw_value string",
    )


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


LEAGUE = [
    ("2015-01", "A", 90), ("2015-01", "B", 80), ("2015-01", "C", 80),
    ("2015-02", "A", 70), ("2015-02", "B", 70),
    ("2015-03", "B", 60), ("2015-03", "C", 99),
    ("2015-04", "A", 50), ("2015-04", "C", 40),
]


def test_leader_streaks(spark):
    # A leads in January, shares February and leads again in April after a month without values
    assert rows_of(ranking.leader_streaks(named(spark, LEAGUE))) == [
        ("MOV", "A", month("2015-01"), month("2015-02"), 2),
        ("MOV", "A", month("2015-04"), month("2015-04"), 1),
        ("MOV", "B", month("2015-02"), month("2015-02"), 1),
        ("MOV", "C", month("2015-03"), month("2015-03"), 1),
    ]


def test_rank_changes(spark):
    changes = ranking.rank_changes(named(spark, LEAGUE)).collect()
    found = {(r["month"].month, r["group_name"]): (r["best_rank"], r["rank_change"]) for r in changes}
    assert found == {
        (1, "A"): (1, None), (1, "B"): (2, None), (1, "C"): (2, None),
        (2, "A"): (1, 0), (2, "B"): (1, 1),
        (3, "B"): (2, -1), (3, "C"): (1, 1),
        (4, "A"): (1, 0), (4, "C"): (2, -1),
    }


def test_yearly_ranking(spark):
    # the means of C and D fall in one range; E has no value at all
    means = [("A", 10.0), ("B", 99.5), ("C", 50.001), ("D", 50.002), ("E", None), ("F", 50.002)]
    df = spark.createDataFrame(
        [(2015, "MOV", g, 12, v) for g, v in means],
        "year int, service string, group_name string, months bigint, mean_value double",
    )
    ranks = {r["group_name"]: r["rank"] for r in ranking.yearly_ranking(df).collect()}
    assert ranks == {"E": 1, "B": 2, "D": 3, "F": 3, "C": 5, "A": 6}


LANDED = [
    (1, "a.csv", 40, "A", "jan/15", "10"),
    (2, "a.csv", 40, "A", "fev/15", "20"),
    (3, "a.csv", 40, "A", "fev/15", "21"),  # the same grain twice in one landing
    (4, "b.csv", 60, "A", "jan/15", "10.0"),
    (5, "b.csv", 60, "A", "fev/15", "x"),
    (6, "c.csv", 90, "A", "jan/15", "12"),
    (7, "d.csv", 95, "A", "jan/15", "10"),
]


def test_revision_audit(spark):
    audit = landings.revision_audit(exports(spark, LANDED))
    found = audit.select("new_row_id", "old_value", "new_value", "old_source_file").collect()
    assert sorted(map(tuple, found)) == [(3, 20.0, 21.0, "a.csv"), (6, 10.0, 12.0, "b.csv"), (7, 12.0, 10.0, "c.csv")]


def test_late_landings(spark):
    # a.csv landed on 10 February, before its last month was over; day 60 is 2 March
    late = landings.late_landings(exports(spark, LANDED)).collect()
    found = {r["source_file"]: (r["valid_rows"], r["lag_days"], r["superseded"]) for r in late}
    assert found == {"a.csv": (3, -19, 2), "b.csv": (1, 29, 1), "c.csv": (1, 59, 1), "d.csv": (1, 64, 0)}


def test_value_versions(spark, tmp_path):
    rows, table = exports(spark, LANDED), f"{tmp_path}/history"

    def day(n):
        return dt.datetime(2015, 1, 1) + dt.timedelta(days=n)

    expected = [
        (1, 10.0, "a.csv", day(40), day(90)), (1, 10.0, "d.csv", day(95), None),
        (1, 12.0, "c.csv", day(90), day(95)), (2, 21.0, "a.csv", day(40), None),
    ]

    def versions(landed):
        keep = ("value", "source_file", "valid_from", "valid_to")
        rows = history.value_versions(landed).collect()
        return sorted(((r["month"].month, *(r[c] for c in keep)) for r in rows), key=str)

    history.append_landings(rows.where("loaded_at < '2015-03-15'"), table)
    assert versions(history.append_landings(rows, table)) == expected
    again = history.append_landings(rows, table)
    assert versions(again) == expected and again.count() == 5


def test_sheet_quality_report(spark):
    def row(idx, *texts):
        labels = [GROUP_HEADER, METRIC_HEADER, "jan/15", "Obs."]
        filled = [(c, t) for c, t in enumerate(texts) if t is not None]
        return [("MOV2015.ods", idx, c, labels[c], None, "string", t, None, None, None) for c, t in filled]

    data = [
        *row(9, "A", TARGET_METRIC + " ", "85.5", "a note"),
        *row(10, None, TARGET_METRIC, "80"),
        *row(11, "B", "another metric", "1"),
        *row(12, "C", TARGET_METRIC, "n/d"),
        ("MOV2016.ods", None, None, None, None, None, None, None, None, "not a workbook"),
    ]
    df = spark.createDataFrame(
        data,
        "source_file string, row_idx int, col_idx int, label_text string, label_date date, kind string, text string, "
        "number double, date_value date, error string",
    )
    assert rows_of(cells.sheet_quality_report(df)) == [
        ("MOV2015.ods", False, 4, 3, 1, 1, 2),
        ("MOV2016.ods", True, 0, 0, 0, 0, 0),
    ]


def test_integrity_report_and_orphans(spark):
    mart = Mart(
        spark.createDataFrame([(1, dt.date(2015, 1, 1), 2015, 1)], "month_id bigint, month date, year int, month_num int"),
        spark.createDataFrame([(1, "MOV")], "service_id bigint, service string"),
        spark.createDataFrame([(1, "A"), (2, "A" * 101)], "group_id bigint, group_name string"),
        spark.createDataFrame(
            [(1, 1, 1, 1, 5.0), (2, 1, 1, 1, 6.0), (3, 9, 1, 8, 7.0), (4, None, 1, 2, 8.0)],
            "fact_id bigint, month_id bigint, service_id bigint, group_id bigint, value double",
        ),
    )
    assert rows_of(checks.check_foreign_keys(mart)) == [(3, "group_id", 8), (3, "month_id", 9)]
    assert rows_of(checks.integrity_report(mart)) == [
        ("bounds", 1), ("fact_grain", 1), ("foreign_keys", 2), ("natural_keys", 0), ("required", 0),
    ]


def test_published_states_are_kept_and_only_added_to(spark, tmp_path):
    rows = exports(spark, LANDED)
    valid = history.append_landings(rows, f"{tmp_path}/all")
    whole = {tuple(r) for r in restatements.published_states(valid).collect()}
    moments = [r[0] for r in valid.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    assert len(moments) > 1
    earlier = set()
    for moment in moments:
        landed = valid.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz"))
        kept = {tuple(r) for r in restatements.keep_states(landed, f"{tmp_path}/states").collect()}
        assert earlier <= kept <= whole
        earlier = kept
    assert earlier == whole
