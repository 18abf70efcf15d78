"""Scalar rules: white space, month headers, value texts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelmart.functions import month_of_label, normalize_month_label, parse_number, stored_value, strip_unicode
from panelmart.functions.text import leading_letters

# (label, normalised text, month) — worked examples of the header rule
LABELS = [
    ("jan/15", "2015-01", dt.date(2015, 1, 1)),
    (" Fev. / 15 ", "2015-02", dt.date(2015, 2, 1)),
    ("DEZ/19", "2019-12", dt.date(2019, 12, 1)),
    ("2015-04", "2015-04", dt.date(2015, 4, 1)),
    ("jan/95", "2095-01", dt.date(2095, 1, 1)),
    ("jan/2015", "202015-01", None),
    ("jan/15.1", "20151-01", None),
    ("feb/15", "feb/15", None),
    ("01/01/15", "01/01/15", None),
    ("Obs.", "Obs.", None),
    ("Unnamed: 14", "Unnamed: 14", None),
    ("2015-13", "2015-13", None),
    ("set/ 16\t", "2016-09", dt.date(2016, 9, 1)),
    ("jan/15/x", "jan/15/x", None),
]

# (text, number, stored) — value texts and what they denote
VALUES = [
    ("85.3", 85.3, Decimal("85.3000")),
    (" 85.3 ", 85.3, Decimal("85.3000")),
    ("1e2", 100.0, Decimal("100.0000")),
    ("0", 0.0, Decimal("0.0000")),
    ("+0", 0.0, Decimal("0.0000")),
    ("7.", 7.0, Decimal("7.0000")),
    (".5", 0.5, Decimal("0.5000")),
    ("85.12345", 85.12345, Decimal("85.1235")),
    ("-0.00005", -0.00005, Decimal("-0.0001")),
    (" 92.1 ", 92.1, Decimal("92.1000")),
    ("1000000", 1000000.0, None),
    ("999999.99995", 999999.99995, None),
    ("85,3", None, None),
    ("95%", None, None),
    ("-", None, None),
    ("NaN", None, None),
    ("inf", None, None),
    ("1d", None, None),
    ("0x1p3", None, None),
    ("", None, None),
    ("n/d", None, None),
    ("valor revisado pela operadora", None, None),
]


def test_month_labels(spark):
    df = spark.createDataFrame([(l,) for l, _, _ in LABELS], "label string")
    rows = df.select("label", normalize_month_label("label"), month_of_label("label")).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    for label, normalized, month in LABELS:
        assert got[label] == (normalized, month), label


def test_value_texts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in VALUES], "raw string")
    rows = df.select("raw", parse_number("raw").alias("v"), stored_value(parse_number("raw")).alias("s")).collect()
    got = {r["raw"]: (r["v"], r["s"]) for r in rows}
    for text, number, stored in VALUES:
        v, s = got[text]
        assert (v == pytest.approx(number)) if number is not None else v is None, text
        assert s == stored, text


def test_strip_keeps_inner_space_and_accents(spark):
    texts = ["  Percentual Atendido em 5 Dias Úteis ", "\tOI\n", "A  B", "　x "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_unicode("t")).collect()]
    assert got == ["Percentual Atendido em 5 Dias Úteis", "OI", "A  B", "x"]


def test_leading_letters(spark):
    df = spark.createDataFrame([("MOV2015_planilha0001.ods",), ("BANDA2013.ods",), ("2013.ods",)], "f string")
    assert [r[0] for r in df.select(leading_letters("f")).collect()] == ["MOV", "BANDA", ""]
