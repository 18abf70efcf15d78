"""Wide-report reshaping, on small made-up yearly tables."""

from __future__ import annotations

from panelmart.operators import reshape


def test_drop_empty_columns_and_rows(spark):
    df = spark.createDataFrame(
        [("A", None, "1", None), (None, None, None, None), ("B", None, None, None)],
        "`CONGLOMERADO` string, `x.y` string, `jan/15` string, `Unnamed: 3` string",
    )
    out = reshape.drop_empty_rows(reshape.drop_empty_columns(df))
    assert out.columns == ["CONGLOMERADO", "jan/15"]
    assert sorted(tuple(r) for r in out.collect()) == [("A", "1"), ("B", None)]


def test_wide_to_long_aligns_years_and_keeps_nulls(spark):
    y2015 = spark.createDataFrame(
        [("ALGAR", "m", 80.0, None), ("OI", "m", None, 70.5)],
        "CONGLOMERADO string, INDICADOR string, `jan/15` double, `fev/15` double",
    )
    y2016 = spark.createDataFrame(
        [("ALGAR", "m", "-", None)],
        "CONGLOMERADO string, INDICADOR string, `jan/16` string, `Obs.` string",
    )
    long = reshape.wide_to_long({"STFC2015.ods": y2015, "STFC2016.ods": y2016}, tag_length=3)
    rows = [(r["service"], r["group_name"], r["label"], r["raw_value"]) for r in long.collect()]
    # every row meets every month column of the union; nulls are kept
    assert ("STF", "ALGAR", "jan/15", "80.0") in rows and ("STF", "OI", "fev/15", "70.5") in rows
    assert ("STF", "ALGAR", "jan/16", "-") in rows and ("STF", "ALGAR", "jan/15", None) in rows
    assert len(rows) == 3 * 3
    assert {r[1] for r in rows} == {"ALGAR", "OI"}


def test_service_tag_from_leading_letters(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert reshape.tag_service(df, "STFC2015.ods").first()["service"] == "STFC"
    assert reshape.tag_service(df, "STFC2015.ods", tag_length=3).first()["service"] == "STF"
