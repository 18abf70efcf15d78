"""Worked cases of the mart reports, on small marts built here (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelmart.operators import analytics, ranking
from panelmart.operators.mart import fact_rows
from panelmart.sources.tables import Mart

D = Decimal


def make_mart(spark, facts):
    """facts: (month 'YYYY-MM', service, group, value) rows; ids assigned here."""
    months = sorted({f[0] for f in facts})
    services = sorted({f[1] for f in facts})
    groups = sorted({f[2] for f in facts})
    mid = {m: i + 1 for i, m in enumerate(months)}
    sid = {s: i + 1 for i, s in enumerate(services)}
    gid = {g: i + 1 for i, g in enumerate(groups)}
    m_df = spark.createDataFrame(
        [(mid[m], dt.date(int(m[:4]), int(m[5:]), 1), int(m[:4]), int(m[5:])) for m in months],
        "month_id bigint, month date, year int, month_num int",
    )
    s_df = spark.createDataFrame([(sid[s], s) for s in services], "service_id bigint, service string")
    g_df = spark.createDataFrame([(gid[g], g) for g in groups], "group_id bigint, group_name string")
    f_df = spark.createDataFrame(
        [(i + 1, mid[m], sid[s], gid[g], None if v is None else D(str(v))) for i, (m, s, g, v) in enumerate(facts)],
        "fact_id bigint, month_id bigint, service_id bigint, group_id bigint, value decimal(10,4)",
    )
    return Mart(m_df, s_df, g_df, f_df)


GROUPS = (("ALGAR", "algar"), ("CLARO", "claro"), ("OI", "oi"))

# One service with a gap, a zero, a tie and a group outside the listed ones.
ONE_SERVICE = [
    ("2015-01", "SMP", "ALGAR", 80), ("2015-01", "SMP", "CLARO", 100), ("2015-01", "SMP", "OI", 0),
    ("2015-01", "SMP", "OTHER", 60),
    ("2015-02", "SMP", "ALGAR", 88), ("2015-02", "SMP", "CLARO", 90), ("2015-02", "SMP", "OI", 50),
    ("2015-02", "SMP", "OTHER", 60),
    ("2015-03", "SMP", "ALGAR", 90), ("2015-03", "SMP", "CLARO", 90), ("2015-03", "SMP", "OTHER", 63),
    ("2015-04", "SMP", "ALGAR", 81), ("2015-04", "SMP", "OI", 75), ("2015-04", "SMP", "OTHER", 62.7),
]


def test_relative_performance_one_service(spark):
    rows = fact_rows(make_mart(spark, ONE_SERVICE), require_service=False)
    out = {r["month"]: r for r in analytics.relative_performance(rows, GROUPS).collect()}
    assert sorted(out) == ["2015-02", "2015-03", "2015-04"]
    expected = {
        "2015-02": (20, -10, -30, None),
        "2015-03": (12.5, -10.227273, -12.5, None),
        "2015-04": (-10, 0, None, 60),
    }
    for month, (market, algar, claro, oi) in expected.items():
        r = out[month]
        assert r["market_change_pct"] == pytest.approx(market, abs=1e-6)
        for col, want in (("algar", algar), ("claro", claro), ("oi", oi)):
            assert (r[col] is None) if want is None else r[col] == pytest.approx(want, abs=1e-6)


def test_market_means_one_service(spark):
    rows = fact_rows(make_mart(spark, ONE_SERVICE), require_service=False)
    means = [r["market_mean"] for r in analytics.market_series(rows).orderBy("month").collect()]
    assert means == pytest.approx([60, 72, 81, 72.9])


def test_ranks_one_service(spark):
    rows = fact_rows(make_mart(spark, ONE_SERVICE), require_service=True)
    got = {(r["month"], r["group_name"]): r["rank"] for r in ranking.ranking(rows).collect()}
    expected = {
        "2015-01": {"ALGAR": 2, "CLARO": 1, "OI": 4, "OTHER": 3},
        "2015-02": {"ALGAR": 2, "CLARO": 1, "OI": 4, "OTHER": 3},
        "2015-03": {"ALGAR": 1, "CLARO": 1, "OTHER": 3},
        "2015-04": {"ALGAR": 1, "OI": 2, "OTHER": 3},
    }
    assert got == {(m, g): k for m, ranks in expected.items() for g, k in ranks.items()}


def test_null_values_rank_first_and_tie(spark):
    facts = [("2015-01", "SMP", "A", None), ("2015-01", "SMP", "B", None), ("2015-01", "SMP", "C", 5),
             ("2015-01", "SMP", "D", 5), ("2015-01", "SMP", "E", 1)]
    rows = fact_rows(make_mart(spark, facts), require_service=True)
    got = {r["group_name"]: r["rank"] for r in ranking.ranking(rows).collect()}
    assert got == {"A": 1, "B": 1, "C": 3, "D": 3, "E": 5}
    strict = {r["group_name"]: r["rank"] for r in ranking.ranking(rows, nulls_first=False).collect()}
    assert strict == {"A": 1, "B": 1, "C": 1, "D": 1, "E": 3}


TWO_SERVICES = [
    ("2015-01", "SCM", "ALGAR", 50), ("2015-01", "SMP", "ALGAR", 100),
    ("2015-02", "SCM", "ALGAR", 60), ("2015-02", "SMP", "ALGAR", 90),
]


def test_two_services_follow_month_then_service(spark):
    rows = fact_rows(make_mart(spark, TWO_SERVICES), require_service=False)
    out = analytics.relative_performance(rows, GROUPS).collect()
    assert len(out) == 1 and out[0]["month"] == "2015-02"
    assert out[0]["market_change_pct"] == pytest.approx(0.0)
    assert out[0]["algar"] == pytest.approx(50.0)


def test_two_services_like_for_like(spark):
    rows = fact_rows(make_mart(spark, TWO_SERVICES), require_service=True)
    out = {r["service"]: r for r in analytics.relative_performance(rows, GROUPS, by_service=True).collect()}
    assert out["SCM"]["market_change_pct"] == pytest.approx(20.0)
    assert out["SMP"]["market_change_pct"] == pytest.approx(-10.0)
    assert out["SCM"]["algar"] == pytest.approx(0.0) and out["SMP"]["algar"] == pytest.approx(0.0)


def test_single_group_has_zero_spread(spark):
    facts = [(f"2016-{m:02d}", "SMP", "ALGAR", 50 + m) for m in range(1, 7)]
    rows = fact_rows(make_mart(spark, facts), require_service=False)
    spreads = [r["algar"] for r in analytics.relative_performance(rows, GROUPS).collect()]
    assert len(spreads) == 5 and all(s == pytest.approx(0.0, abs=1e-9) for s in spreads)


def test_case_twins_in_listed_groups_are_rejected(spark):
    rows = fact_rows(make_mart(spark, ONE_SERVICE), require_service=False)
    with pytest.raises(ValueError):
        analytics.relative_performance(rows, (("OI", "a"), ("oi", "b")))


def test_top_per_key_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    data = [(m, f"g{i:03d}", float(rnd.randint(0, 20))) for m in range(4) for i in range(rnd.randint(0, 60))]
    df = spark.createDataFrame(data, "month int, group_name string, spread_pct double")
    from pyspark.sql import functions as F

    top = analytics.top_per_key(
        df, ("month",), [F.col("spread_pct").desc(), F.col("group_name").asc()], 5, buckets=7, bucket_by="group_name"
    )
    got = sorted((r["month"], r["position"], r["group_name"]) for r in top.collect())
    want = []
    for m in range(4):
        rows = sorted([d for d in data if d[0] == m], key=lambda d: (-d[2], d[1]))[:5]
        want += [(m, i + 1, d[1]) for i, d in enumerate(rows)]
    assert got == sorted(want)
