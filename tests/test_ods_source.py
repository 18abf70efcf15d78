"""Reading a folder of spreadsheets with ``spark.read.format("ods")``. The sheets are made up."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from panelmart.sources import ods_source
from tests.ods_writer import preamble, workbook


def test_folder_is_read_as_one_table(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    header = ["CONGLOMERADO", "INDICADOR", "jan/15"]
    (folder / "MOV2015.ods").write_bytes(workbook([preamble() + [header, ["A", "m", 1.5]]]))
    (folder / "TVA2015.ods").write_bytes(workbook([[header, ["B", None, 2]]]))
    (folder / "BAD2015.ods").write_bytes(b"truncated")
    for ignored in ("_tmp_x.ods", ".hidden.ods", "notes.txt"):
        (folder / ignored).write_bytes(b"")
    ods_source.register(spark)
    cells = spark.read.format("ods").load(folder.as_uri())
    assert cells.rdd.getNumPartitions() == 3
    rows = cells.orderBy("source_file", "col_idx").collect()
    assert [(r["source_file"], r["label_text"], r["text"], r["number"]) for r in rows if r["error"] is None] == [
        ("MOV2015.ods", "CONGLOMERADO", "A", None), ("MOV2015.ods", "INDICADOR", "m", None), ("MOV2015.ods", "jan/15", None, 1.5)]
    assert [r["source_file"] for r in rows if r["error"] is not None] == ["BAD2015.ods"]
    one = spark.read.format("ods").option("headerRow", 0).load(f"{folder}/TVA2015.ods").collect()
    assert sorted((r["label_text"], r["text"], r["number"]) for r in one) == [("CONGLOMERADO", "B", None), ("jan/15", None, 2.0)]
    with pytest.raises(Exception, match="FileNotFound"):
        spark.read.format("ods").load(f"{folder}/none").collect()
