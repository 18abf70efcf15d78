"""Decoding workbooks on the executors, and measurements straight from them.

Every workbook here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from panelmart.constants import TARGET_METRIC
from panelmart.plans import workbooks as jobs
from panelmart.sources import workbooks
from panelmart.sources.ods import Cell, WorkbookError, decode_sheet, iter_sheet_cells
from tests.ods_writer import preamble, workbook

TARGET = TARGET_METRIC
HEADER = ["CONGLOMERADO", "INDICADOR", "jan/15", "Fev./15", ("date", "2015-03-01"), "abr/15"]

MESSY = workbook([
    preamble()
    + [
        HEADER,
        ["ALGAR", TARGET, 80, 88, 90, None],
        ["ALGAR", "outra métrica", 1, 2, 3, None],
        [None, None, None, None, None, None],
        ["OI", TARGET + " ", 0, "-", "70.5", None],
        [None, TARGET, 10, 20, 30, None],
    ],
    [["Notas"]],
])


def listing(spark, files: dict[str, bytes], mtime=None):
    rows = [
        (f"file:/landing/{name}", mtime or dt.datetime(2020, 1, 1), len(content), bytearray(content))
        for name, content in files.items()
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_decode_expands_runs_and_reads_values():
    content = workbook([
        preamble()
        + [
            ["CONGLOMERADO", "INDICADOR", ("date", "2015-01-01"), "fev/15"],
            ["A", "m", ("pct", 0.85), ("raw", '<table:table-cell table:number-columns-repeated="3" '
                                               'office:value-type="float" office:value="7"/>')],
            ("repeat", 2, ["B", "m", 1.5]),
            ["C", ("raw", '<table:table-cell office:value-type="string"><text:p>x<text:s text:c="2"/>y'
                          '<office:annotation><text:p>note</text:p></office:annotation></text:p>'
                          '<text:p>z</text:p></table:table-cell>'),
             ("raw", "<table:covered-table-cell/>")],
        ]
    ])
    rows, header = decode_sheet(content, 8)
    assert header[2] == ("date", None, dt.date(2015, 1, 1)) and header[3][1] == "fev/15"
    got = {(r, c): (k, t, n) for r, c, k, t, n, _ in rows}
    assert got[(9, 2)] == ("percentage", None, 0.85)
    assert [got[(9, c)] for c in (3, 4, 5)] == [("float", None, 7.0)] * 3
    assert got[(10, 2)] == got[(11, 2)] == ("float", None, 1.5)
    assert got[(12, 1)] == ("string", "x  y\nz", None)
    assert (12, 2) not in got
    assert max(r for r, *_ in rows) == 12


def test_read_workbooks_isolates_bad_files(spark):
    files = {
        "STFC2015.ods": MESSY,
        "MOV2015_truncated.ods": MESSY[: len(MESSY) // 2],
        "MOV2016_empty.ods": b"",
        "MOV2017_text.ods": b"not a workbook",
        "_tmp_MOV2015.ods": MESSY,
        ".hidden.ods": MESSY,
        "LEIAME.txt": b"read me",
    }
    cells = workbooks.read_workbooks(listing(spark, files)).collect()
    by_file: dict[str, list] = {}
    for c in cells:
        by_file.setdefault(c["source_file"], []).append(c)
    assert set(by_file) == {"STFC2015.ods", "MOV2015_truncated.ods", "MOV2016_empty.ods", "MOV2017_text.ods"}
    for bad in ("MOV2015_truncated.ods", "MOV2016_empty.ods", "MOV2017_text.ods"):
        assert len(by_file[bad]) == 1 and by_file[bad][0]["error"] and by_file[bad][0]["row_idx"] is None
    good = by_file["STFC2015.ods"]
    assert all(c["error"] is None for c in good)
    assert {c["row_idx"] for c in good} == {9, 10, 12, 13}
    march = [c for c in good if c["col_idx"] == 4]
    assert all(c["label_date"] == dt.date(2015, 3, 1) and c["label_text"] is None for c in march)
    rejects = workbooks.workbook_rejects(listing(spark, files)).collect()
    assert {r["source_file"] for r in rejects} == {"MOV2015_truncated.ods", "MOV2016_empty.ods", "MOV2017_text.ods"}


def test_messy_workbook_measurements(spark):
    got = jobs.workbook_measurements(listing(spark, {"STFC2015.ods": MESSY})).collect()
    values = {(r["group_name"], r["month"]): r["value"] for r in got}
    assert values == {
        ("ALGAR", dt.date(2015, 1, 1)): 80.0,
        ("ALGAR", dt.date(2015, 2, 1)): 88.0,
        ("ALGAR", dt.date(2015, 3, 1)): 90.0,
        ("OI", dt.date(2015, 1, 1)): 0.0,
        ("OI", dt.date(2015, 3, 1)): 70.5,
    }
    assert {r["service"] for r in got} == {"STFC"}


def test_newest_file_wins_and_copies_count_once(spark):
    old = workbook([preamble() + [HEADER, ["ALGAR", TARGET, 1, 2, 3, 4]]])
    new = workbook([preamble() + [HEADER, ["ALGAR", TARGET, 10, None, 30, None]]])
    rows = [
        ("file:/l/MOV2015_a.ods", dt.datetime(2020, 1, 1), len(old), bytearray(old)),
        ("file:/l/MOV2015_b.ods", dt.datetime(2020, 2, 1), len(new), bytearray(new)),
        ("file:/l/MOV2015_c.ods", dt.datetime(2020, 1, 1), len(old), bytearray(old)),
    ]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    got = {(r["month"].month): (r["value"], r["source_file"]) for r in jobs.workbook_measurements(files).collect()}
    assert got == {1: (10.0, "MOV2015_b.ods"), 2: (2.0, "MOV2015_c.ods"), 3: (30.0, "MOV2015_b.ods"),
                   4: (4.0, "MOV2015_c.ods")}
    dups = {r["path"]: (r["copy_group"], r["copies"]) for r in jobs.duplicate_workbooks(files).collect()}
    assert dups == {"file:/l/MOV2015_a.ods": ("file:/l/MOV2015_a.ods", 2),
                    "file:/l/MOV2015_c.ods": ("file:/l/MOV2015_a.ods", 2)}


def test_inventory(spark):
    files = {"STFC2015.ods": MESSY, "MOV2016_empty.ods": b"", "_tmp_x.ods": MESSY}
    inv = {r["path"].rsplit("/", 1)[1]: r for r in jobs.workbook_inventory(listing(spark, files)).collect()}
    good = inv["STFC2015.ods"]
    assert (good["selected"], good["decodable"], good["data_rows"], good["target_rows"], good["month_columns"]) == (
        True, True, 4, 3, 4)
    assert (inv["MOV2016_empty.ods"]["decodable"], inv["MOV2016_empty.ods"]["data_rows"]) == (False, None)
    assert (inv["_tmp_x.ods"]["selected"], inv["_tmp_x.ods"]["decodable"]) == (False, None)


@pytest.mark.parametrize("data", ["sf0.001"])
def test_landed_workbooks_decode(spark, data):
    from tests.conftest import table_folder

    cells = jobs.read_workbooks_job(spark, table_folder(data))
    assert cells.where("error is null").count() > 0


def test_large_workbook_is_emitted_in_chunks_and_bad_tail_fails_whole():
    from panelmart.sources.ods import WorkbookError, iter_decoded_chunks

    rows = [["G", TARGET, float(i), float(i + 1)] for i in range(50)]
    content = workbook([preamble() + [HEADER[:4]] + rows])
    chunks = list(iter_decoded_chunks(content, 8, chunk_rows=30))
    assert len(chunks) == 7 and sum(len(c) for c, _ in chunks) == 200
    assert all(h[0][1] == "CONGLOMERADO" for _, h in chunks)
    import io
    import zipfile

    xml = zipfile.ZipFile(io.BytesIO(content)).read("content.xml")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:  # made-up damage: the sheet's XML is cut off near its end
        z.writestr("content.xml", xml[: int(len(xml) * 0.9)])
    with pytest.raises(WorkbookError):
        list(iter_decoded_chunks(buf.getvalue(), 8, chunk_rows=30))


def test_read_reports_from_a_landing_folder(spark):
    import tempfile
    from pathlib import Path

    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "STFC2015.ods").write_bytes(MESSY)
    (folder / "MOV2015.ods").write_bytes(b"not a workbook")
    (folder / "_tmp_MOV2015.ods").write_bytes(MESSY)
    (folder / "notes.txt").write_bytes(b"text")
    cells = workbooks.read_reports(spark, str(folder)).collect()
    assert {c["source_file"] for c in cells} == {"STFC2015.ods", "MOV2015.ods"}
    assert [c["error"] is not None for c in cells if c["source_file"] == "MOV2015.ods"] == [True]
    measured = jobs.workbook_measurements(workbooks.list_landed(spark, str(folder))).count()
    assert measured == 5


def test_bad_labels_can_stop_the_transform(spark):
    from panelmart.operators import cells as cell_ops

    with_notes = workbook([preamble() + [HEADER + ["Obs."], ["ALGAR", TARGET, 80, 88, 90, None, "nota"]]])
    cells = workbooks.read_workbooks(listing(spark, {"STFC2015.ods": with_notes}))
    assert cell_ops.cells_to_measurements(cells).count() == 3
    assert [r["reason"] for r in cell_ops.cell_rejects(cells).collect()] == ["not_a_month"]
    with pytest.raises(cell_ops.BadLabelError, match="Obs."):
        cell_ops.cells_to_measurements(cells, on_bad_label="raise")


def run_of_values(columns: int) -> bytes:
    run = f'<table:table-cell table:number-columns-repeated="{columns}" office:value-type="float" office:value="1"/>'
    return workbook([preamble() + [HEADER, ["A", "m", ("raw", run)]]])


def test_long_runs_are_read_whole():
    for columns in (16_382, 20_000):  # office suites write 16,384 columns at most
        rows, _ = decode_sheet(run_of_values(columns), 8)
        assert len(rows) == columns + 2 and rows[-1][1] == columns + 1
    long = workbook([preamble() + [HEADER, ("repeat", 1_048_576, ["A"])]])
    last = None
    for last in iter_sheet_cells(long):
        pass
    assert last == Cell(1_048_576 + 8, 0, "string", "A", None, None)


def test_rows_after_a_very_long_empty_run_keep_their_place():
    for empty in (1_000_000, 1_500_000):
        rows, _ = decode_sheet(workbook([preamble() + [HEADER, ("repeat", empty, [None]), ["A", "m", 1]]]), 8)
        assert [r[0] for r in rows] == [empty + 9] * 3


def test_damage_behind_the_first_sheet_is_an_error():
    broken = workbook([preamble() + [HEADER, ["A", "m", 1]], [[("raw", "<table:table-cell>")]]])
    with pytest.raises(WorkbookError, match="ParseError"):
        decode_sheet(broken, 8)


def test_an_unreadable_date_is_a_cell_without_a_date():
    rows, _ = decode_sheet(workbook([preamble() + [HEADER, ["A", ("date", "2015-13-99"), 1]]]), 8)
    assert [r[2:] for r in rows] == [("string", "A", None, None), ("date", None, None, None), ("float", None, 1.0, None)]
