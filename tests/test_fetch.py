"""Manifest expansion and the fault-tolerant fetch, with local files and a stub client."""

from __future__ import annotations

import tempfile
from pathlib import Path

from panelmart.sources import fetch


def sources(spark, base_url: str):
    rows = [
        ("MOV", "Móvel", base_url, 2015, 2016, True),
        ("FIXA", None, base_url, 2016, 2016, True),
        ("OLD", None, base_url, 2013, 2014, False),
        ("BAD", None, base_url, 2019, 2018, True),
    ]
    return spark.createDataFrame(
        rows, "service string, service_name string, base_url string, first_year int, last_year int, active boolean"
    )


def test_manifest(spark):
    got = sorted(tuple(r) for r in fetch.source_manifest(sources(spark, "https://h/x/")).collect())
    assert got == [
        ("FIXA", 2016, "FIXA2016.ods", "https://h/x/FIXA2016.ods"),
        ("MOV", 2015, "MOV2015.ods", "https://h/x/MOV2015.ods"),
        ("MOV", 2016, "MOV2016.ods", "https://h/x/MOV2016.ods"),
    ]


def test_fetch_local_files_and_missing_ones(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "MOV2015.ods").write_bytes(b"workbook bytes")
    manifest = fetch.source_manifest(sources(spark, folder.as_uri() + "/"))
    landing = str(folder / "landing")
    rows = {r["file_name"]: r for r in fetch.land_files(manifest, landing).collect()}
    assert rows["MOV2015.ods"]["http_status"] == 200 and bytes(rows["MOV2015.ods"]["content"]) == b"workbook bytes"
    assert rows["MOV2015.ods"]["n_bytes"] == 14
    for missing in ("MOV2016.ods", "FIXA2016.ods"):
        assert rows[missing]["content"] is None and rows[missing]["error"]


def test_fetch_survives_http_errors(spark):
    def stub(url, timeout):
        # a made-up server: one missing file, one server error, one timeout
        if url.endswith("MOV2015.ods"):
            return 404, None, "404 Not Found"
        if url.endswith("MOV2016.ods"):
            return 500, None, "500 Internal Server Error"
        return None, None, "TimeoutError: timed out"

    manifest = fetch.source_manifest(sources(spark, "https://h/x/"))
    rows = {r["file_name"]: r for r in fetch.fetch_files(manifest, fetcher=stub).collect()}
    assert (rows["MOV2015.ods"]["http_status"], rows["MOV2016.ods"]["http_status"]) == (404, 500)
    assert rows["FIXA2016.ods"]["http_status"] is None and "timed out" in rows["FIXA2016.ods"]["error"]


def test_refresh_from_sources_over_local_files(spark):
    from panelmart.constants import TARGET_METRIC
    from panelmart.plans import loading
    from panelmart.sources import mart_store
    from tests.ods_writer import preamble, workbook

    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    header = ["CONGLOMERADO", "INDICADOR", "jan/15", "fev/15"]
    (folder / "MOV2015.ods").write_bytes(workbook([preamble() + [header, ["A", TARGET_METRIC, 80, 90]]]))
    (folder / "MOV2016.ods").write_bytes(b"truncated")
    report, status = loading.refresh_from_sources(
        sources(spark, folder.as_uri() + "/"), str(folder / "mart"), str(folder / "landing"), "mart_fetched"
    )
    counts = {r["table_name"]: r["n_rows"] for r in report.collect()}
    assert counts == {"dim_service": 1, "dim_group": 1, "dim_month": 2, "fact": 2}
    assert status.where("http_status = 200").count() == 2
    tables = mart_store.read_current(spark, str(folder / "mart"))
    assert sorted(float(r["value"]) for r in tables["fact"].collect()) == [80.0, 90.0]
    assert [r["rank"] for r in spark.table("mart_fetched.ranking").collect()] == [1, 1]


def test_a_stopped_fetch_is_resumed(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def server(stage: str, broken: tuple[str, ...]):
        # a made-up server that notes each request as a file
        def fetch_one(url, timeout):
            name = url.rsplit("/", 1)[1]
            (Path(calls) / f"{stage}-{name}").touch()
            if name in broken:
                return None, None, "ConnectionError: stopped"
            return (404, None, "404 Not Found") if name == "MOV2015.ods" else (200, b"data", None)

        return fetch_one

    manifest = fetch.source_manifest(sources(spark, "https://h/x/"))
    first = fetch.land_files(manifest, landing, server("first", ("FIXA2016.ods",)), files_per_write=1)
    assert first.where("content IS NOT NULL").count() == manifest.count() - 2
    second = fetch.land_files(manifest, landing, server("second", ()))
    assert [p.name for p in Path(calls).glob("second-*")] == ["second-FIXA2016.ods"]
    assert second.count() == manifest.count()
    assert second.where("content IS NULL").select("file_name").collect() == [("MOV2015.ods",)]
