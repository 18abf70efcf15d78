"""Where outputs go and how large rows are kept.

The sessions for folders are stand-ins that only hold settings and the folder that Spark was started in."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from panelmart.session import cut_lineage, warehouse_dir

DEFAULT = f"file:{os.getcwd()}/spark-warehouse"


def session(master, warehouse, started_in):
    settings = {"spark.sql.warehouse.dir": warehouse, "spark.checkpoint.dir": "hdfs://shared/kept/"}
    conf = SimpleNamespace(get=lambda key, default=None: settings.get(key, default))
    file = lambda name: SimpleNamespace(getCanonicalPath=lambda: str(Path(started_in, name)))
    jvm = SimpleNamespace(java=SimpleNamespace(io=SimpleNamespace(File=file)))
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master, _jvm=jvm))


@pytest.mark.parametrize(
    ("master", "warehouse", "expected"),
    [
        ("spark://host:7077", DEFAULT, "hdfs://shared/kept/panelmart_warehouse"),
        ("local-cluster[2,1,1024]", DEFAULT, "hdfs://shared/kept/panelmart_warehouse"),
        ("spark://host:7077", "hdfs://shared/tables/", "hdfs://shared/tables"),
        ("local[4]", DEFAULT, DEFAULT),
    ],
)
def test_outputs_go_to_a_folder_that_all_machines_share(master, warehouse, expected):
    assert warehouse_dir(session(master, warehouse, os.getcwd())) == expected


@pytest.mark.parametrize("started_in", ["/", "/srv/app"])
def test_the_default_warehouse_is_known_wherever_spark_was_started(started_in):
    default = "file:" + str(Path(started_in, "spark-warehouse"))
    assert warehouse_dir(session("spark://host:7077", default, started_in)) == "hdfs://shared/kept/panelmart_warehouse"
    assert warehouse_dir(session("spark://host:7077", "file:/mnt/all/spark-warehouse", started_in)) == "file:/mnt/all/spark-warehouse"


def test_large_rows_of_one_file_can_be_read_by_several_tasks(spark):
    rows = [(i, os.urandom(200_000)) for i in range(6)]
    kept = cut_lineage(spark.createDataFrame(rows, "id int, data binary").coalesce(1), row_group_bytes=100_000)
    (file,) = kept.inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups == 6
    assert sorted((r["id"], bytes(r["data"])) for r in kept.collect()) == rows
