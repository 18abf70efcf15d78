"""A landing folder over a source whose files appear, change, fail and stay."""

from __future__ import annotations

import os
import tempfile
import urllib.error
import urllib.request
from email.message import Message
from pathlib import Path

import pytest

from panelmart.constants import TARGET_METRIC
from panelmart.plans import loading
from panelmart.sources import updates
from panelmart.sources.fetch import Answer, request_file
from tests.ods_writer import preamble, workbook


def listing(spark, folder: Path, names):
    rows = [((folder / n).as_uri(), f"file:/l/{n}") for n in names]
    return spark.createDataFrame(rows, "url string, path string").selectExpr("*", "timestamp'2020-01-01' AS modification_time")


def sheet(value: float) -> bytes:
    header = ["CONGLOMERADO", "INDICADOR", "jan/15"]
    return workbook([preamble() + [header, ["A", TARGET_METRIC, value]]])


def put(folder: Path, name: str, content: bytes, seconds: int) -> None:
    (folder / name).write_bytes(content)
    os.utime(folder / name, (seconds, seconds))


def test_later_runs_load_new_and_corrected_files_only(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    source, landing, root = folder / "source", str(folder / "landing"), str(folder / "mart")
    source.mkdir()
    files = listing(spark, source, ["MOV2015.ods", "FIXA2015.ods", "TVA2015.ods", "BANDA2015.ods"])

    def run(name):
        loading.scheduled_refresh(files, root, landing, name, "mart_kept_current")
        rows = updates._read(spark, landing).where(f"run = '{name}'").collect()
        brought = {r["path"][8:-8] for r in rows if r["n_bytes"] is not None}
        facts = spark.table("mart_kept_current.fact").join(spark.table("mart_kept_current.dim_service"), "service_id")
        values = {r["service"]: float(r["value"]) for r in facts.collect()}
        return brought, values, {r["path"][8:-8]: r["http_status"] for r in rows}

    same = sheet(3.0)
    for name, content in (("MOV2015.ods", sheet(1.0)), ("FIXA2015.ods", sheet(2.0)), ("BANDA2015.ods", same)):
        put(source, name, content, 1000)
    assert run("1")[:2] == ({"MOV", "FIXA", "BANDA"}, {"MOV": 1, "FIXA": 2, "BANDA": 3})
    put(source, "FIXA2015.ods", sheet(20.0), 2000)  # corrected
    put(source, "BANDA2015.ods", same, 2000)  # written again as it was
    put(source, "TVA2015.ods", sheet(4.0), 2000)  # missing before
    brought, facts, status = run("2")
    assert (brought, facts) == ({"FIXA", "TVA"}, {"MOV": 1, "FIXA": 20, "BANDA": 3, "TVA": 4})
    assert (status["MOV"], status["BANDA"]) == (304, 200)
    (source / "MOV2015.ods").rename(folder / "gone")  # no longer served
    assert run("3")[:2] == (set(), {"MOV": 1, "FIXA": 20, "BANDA": 3, "TVA": 4})
    counts = {r["url"].rsplit("/", 1)[1]: tuple(r)[1:] for r in updates.transfers(spark, landing).collect()}
    assert counts["FIXA2015.ods"] == ("1", "2", 2) and counts["TVA2015.ods"] == ("2", "2", 1)


def test_passing_failures_are_tried_again_and_others_are_not(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def client(url, timeout, etag, last_modified):
        # a made-up server: busy at first, one file missing, one always failing
        name = url.rsplit("/", 1)[1]
        calls = folder / f"{name}-calls"
        calls.write_text((calls.read_text() if calls.exists() else "") + "x")
        if name == "gone.ods":
            return Answer(404, None, "404 Not Found")
        if name == "busy.ods" and len(calls.read_text()) > 2:
            return Answer(200, b"data", None, '"v1"')
        return Answer(503, None, "503 Busy")

    files = listing(spark, folder, ["busy.ods", "gone.ods", "down.ods"])
    rows = updates.update_landing(files, str(folder / "landing"), "1", client, pauses=(0, 0, 0), files_per_write=2)
    assert {r["path"][8:]: (r["http_status"], r["etag"]) for r in rows.collect()} == {
        "busy.ods": (200, '"v1"'), "gone.ods": (404, None), "down.ods": (503, None)}
    assert [len((folder / f"{n}.ods-calls").read_text()) for n in ("busy", "gone", "down")] == [3, 1, 4]
    # the same run again asks only for what has no good answer
    updates.update_landing(files, str(folder / "landing"), "1", client, pauses=()).collect()
    assert [len((folder / f"{n}.ods-calls").read_text()) for n in ("busy", "gone", "down")] == [3, 2, 5]
    assert [bytes(r["content"]) for r in updates.landed_files(spark, str(folder / "landing")).collect()] == [b"data"]


@pytest.mark.parametrize("known, status", [(('"v1"', None), 304), (('"v0"', "Mon"), 500)])
def test_requests_carry_the_validators(monkeypatch, known, status):
    def answer(request, timeout):
        sent = request.get_header("If-none-match"), request.get_header("If-modified-since")
        assert sent == known
        raise urllib.error.HTTPError(request.full_url, status, "made up", Message(), None)

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    assert request_file("http://h/x.ods", 1.0, *known).status == status
