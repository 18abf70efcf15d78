"""Wide CSV reports with differing columns, on small made-up files."""

from __future__ import annotations

import datetime as dt

from panelmart.operators.cells import metric_measurements
from panelmart.sources.wide_reports import read_wide_reports

REPORTS = {
    "MOV2015.csv": 'CONGLOMERADO,INDICADOR,jan/15,fev/15,,Obs.\n"A, B"," m ",80.5,,,note\n,,,,,\nC,m,-,1e2,7,\n',
    "FIXA2016.csv": 'INDICADOR,CONGLOMERADO,2016-01,jan/16\nm,"",3,4\nm,,5,6\nk,D,"7\n",8\n',
    "LONG2016.csv": "CONGLOMERADO,INDICADOR\nA,m,1\n",
    "CUT2016.csv": 'CONGLOMERADO,INDICADOR,jan/16\nA,m,1\nB,m,"2',
    "EMPTY2016.csv": "",
    "LATIN2016.csv": "CONGLOMERADO,INDICADOR,jan/16\nÇ,m,1\n".encode("latin-1"),
    "HEAD2016.csv": "CONGLOMERADO,INDICADOR,jan/16\n",
}


def cells(spark, reports, **options):
    rows = [(n, bytearray(c.encode() if isinstance(c, str) else c)) for n, c in reports.items()]
    return read_wide_reports(spark.createDataFrame(rows, "source_file string, content binary"), **options)


def test_reports_with_differing_columns_load_together(spark):
    found = {tuple(r) for r in metric_measurements(cells(spark, REPORTS, chunk_rows=2)).collect()}
    jan, feb = dt.date(2015, 1, 1), dt.date(2015, 2, 1)
    assert found == {
        ("MOV2015.csv", "m", jan, "MOV", "A, B", 80.5), ("MOV2015.csv", "m", feb, "MOV", "C", 100.0),
        ("FIXA2016.csv", "m", dt.date(2016, 1, 1), "FIXA", "", 3.0), ("FIXA2016.csv", "m", dt.date(2016, 1, 1), "FIXA", "", 4.0),
        ("FIXA2016.csv", "k", dt.date(2016, 1, 1), "FIXA", "D", 7.0), ("FIXA2016.csv", "k", dt.date(2016, 1, 1), "FIXA", "D", 8.0),
    }


def test_unreadable_reports_are_named_and_give_no_cells(spark):
    rows = cells(spark, REPORTS).collect()
    failed = {r["source_file"] for r in rows if r["error"] is not None}
    assert failed == {"LONG2016.csv", "CUT2016.csv", "EMPTY2016.csv", "LATIN2016.csv"}
    assert not any(r["text"] for r in rows if r["source_file"] in failed)


def test_the_plan_does_not_grow_with_the_reports(spark):
    def steps(reports):
        return cells(spark, reports)._jdf.queryExecution().executedPlan().toString().count("\n")

    many = {f"MOV{i}.csv": REPORTS["MOV2015.csv"].replace("/15", f"/{i}") for i in range(10, 60)}
    assert steps(many) == steps(REPORTS)
