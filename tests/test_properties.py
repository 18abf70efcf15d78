"""Property tests: Spark expressions against plain-Python statements of the same rules,
and results that must not depend on row order or partitioning."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmart.constants import MONTH_ABBREVIATIONS
from panelmart.functions import month_of_label, normalize_month_label, parse_number, stored_value, strip_unicode
from panelmart.functions.text import UNICODE_WHITESPACE
from panelmart.operators import exports
from tests.conftest import assert_same_rows, spark_rows, table_folder

WS = set(UNICODE_WHITESPACE)


def py_strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WS:
        i += 1
    while j > i and s[j - 1] in WS:
        j -= 1
    return s[i:j]


def py_normalize(label: str) -> str:
    cleaned = py_strip(label.lower().replace(".", ""))
    parts = cleaned.split("/")
    if len(parts) == 2 and py_strip(parts[0]) in MONTH_ABBREVIATIONS:
        return f"20{py_strip(parts[1])}-{MONTH_ABBREVIATIONS.index(py_strip(parts[0])) + 1:02d}"
    return label


def py_month(label: str):
    """First day of the month as 'YYYY-MM-DD' text (year 0 has no Python date)."""
    n = py_normalize(label)
    m = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", n)
    return f"{m.group(1)}-{m.group(2)}-01" if m else None


def py_number(text: str):
    t = py_strip(text)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def py_stored(x):
    if x is None:
        return None
    try:
        d = Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < 1000000 else None


label_parts = st.sampled_from(
    list(MONTH_ABBREVIATIONS) + ["JAN", "Fev.", "feb", "set ", " out", "xx", "", "2015", "13"]
)
years = st.sampled_from(["15", " 16", "2015", "95", "15.1", "", "1x", "19 "])
spaces = st.sampled_from(["", " ", "\t", "\xa0", "  ", "　"])
labels = st.one_of(
    st.builds(lambda a, b, c, d, e: f"{a}{b}{c}/{d}{e}", spaces, label_parts, spaces, years, spaces),
    st.builds(lambda y, m: f"{y}-{m}", st.sampled_from(["2015", "0000", "201"]), st.sampled_from(["01", "12", "13", "1"])),
    st.text(alphabet="jJaAnN/.-0123456789 \t\xa0", max_size=10),
)
numbers = st.one_of(
    st.builds(
        lambda s, a, b, e, p, q: f"{p}{s}{a}{b}{e}{q}",
        st.sampled_from(["", "+", "-"]),
        st.sampled_from(["0", "85", "7", "", "999999", "1000000"]),
        st.sampled_from(["", ".", ".3", ".12345", ".99995", ".00005"]),
        st.sampled_from(["", "e2", "E-3", "e", "e+1"]),
        spaces,
        spaces,
    ),
    st.text(alphabet="0123456789.,%-+eEnaNi \t", max_size=8),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(labels, min_size=1, max_size=40))
def test_month_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "label string")
    month_text = F.date_format(month_of_label("label"), "yyyy-MM-dd")
    got = df.select("label", normalize_month_label("label"), month_text).collect()
    for label, normalized, month in got:
        assert normalized == py_normalize(label), label
        assert month == py_month(label), label


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=40))
def test_value_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = df.select("raw", parse_number("raw"), stored_value(parse_number("raw")), strip_unicode("raw")).collect()
    for raw, value, stored, stripped in got:
        assert stripped == py_strip(raw)
        want = py_number(raw)
        assert value == want, raw
        assert stored == py_stored(want), raw


def test_measurements_do_not_depend_on_order_or_partitioning(spark):
    rows = spark.read.parquet(f"{table_folder('sf0.001')}/indicator_rows.parquet")
    base = spark_rows(exports.exports_to_measurements(rows))
    shuffled = rows.orderBy("raw_value", "row_id").repartition(7)
    assert_same_rows(spark_rows(exports.exports_to_measurements(shuffled)), base)
    one = rows.coalesce(1)
    assert_same_rows(spark_rows(exports.exports_to_measurements(one)), base)


rank_values = st.lists(
    st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=60
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rank_values)
def test_rank_matches_brute_force(spark, pairs):
    from panelmart.operators.ranking import rank_desc

    rows = [(p, f"g{i}", v) for i, (p, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "part int, name string, value int").repartition(3)
    got = {r["name"]: r["rank"] for r in rank_desc(df, ("part",)).collect()}
    strict = {r["name"]: r["rank"] for r in rank_desc(df, ("part",), nulls_first=False).collect()}
    for p, name, v in rows:
        same = [w for q, _, w in rows if q == p]
        before = sum(1 for w in same if (w is None and v is not None) or (w is not None and v is not None and w > v))
        assert got[name] == 1 + before
        greater = sum(1 for w in same if w is not None and v is not None and w > v)
        assert strict[name] == 1 + greater


names = st.lists(
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=6), min_size=1, max_size=80,
    unique=True,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names)
def test_dense_keys_follow_code_point_order(spark, values):
    from panelmart.operators.star import dense_keys

    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(4)
    got = {r["name"]: r["id"] for r in dense_keys(df, ["name"], "id", partitions=5).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
