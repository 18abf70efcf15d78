"""Writing and reading a loaded mart: four Parquet tables replaced together.

A load writes every table to a new folder ``<root>/<table>/load=<id>``. Then it
appends a one-row pointer to ``<root>/_current``: the only step that changes
what anyone reads. Load ids sort by time, and the mart is the load named by the
greatest pointer. The names in the catalog are views that look the pointer up
in each query, so all four switch at once, in every session, and a load that
stops at any step leaves the previous mart whole. A rerun on the same input
writes the same rows. Earlier loads' folders are left in place for the
operator's retention policy to remove.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelmart.session import read_if_present


TABLES = ("dim_service", "dim_group", "dim_month", "fact")

TABLE_COMMENTS = {
    "dim_service": "Report families (services) of the indicator",
    "dim_group": "Economic groups reporting the indicator",
    "dim_month": "Calendar months with at least one measurement",
    "fact": "One indicator value per month, service and group",
}

# table -> (column, SQL type, comment)
COLUMNS = {
    "dim_service": (
        ("service_id", "BIGINT", "Surrogate key in service order"),
        ("service", "STRING", "Service code, at most 50 characters"),
    ),
    "dim_group": (
        ("group_id", "BIGINT", "Surrogate key in name order"),
        ("group_name", "STRING", "Group name as published, at most 100 characters"),
    ),
    "dim_month": (
        ("month_id", "BIGINT", "Surrogate key in month order"),
        ("month", "DATE", "First day of the month"),
        ("year", "INT", "Calendar year"),
        ("month_num", "INT", "Month number, 1 to 12"),
    ),
    "fact": (
        ("fact_id", "BIGINT", "Surrogate key in (month, service, group) order"),
        ("month_id", "BIGINT", "Key of dim_month"),
        ("service_id", "BIGINT", "Key of dim_service"),
        ("group_id", "BIGINT", "Key of dim_group"),
        ("value", "DECIMAL(10,4)", "Indicator value, four decimals"),
    ),
}

#: View property that holds the folder of the mart.
_ROOT = "panelmart.root"


def new_load_id() -> str:
    """A load id that sorts by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def name_tables(spark: SparkSession, root: str, database: str) -> None:
    """Create the database and, where absent, its four names with their comments.

    They show whichever load of ``root`` is committed when they are read, so
    they are created once and never changed. ``root`` needs a committed load.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for t in TABLES:
        described = ", ".join(f"{c} COMMENT '{m}'" for c, _, m in COLUMNS[t])
        columns = ", ".join(f"CAST({c} AS {kind}) AS {c}" for c, kind, _ in COLUMNS[t])
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{t} ({described}) COMMENT '{TABLE_COMMENTS[t]}' "
            f"TBLPROPERTIES ('{_ROOT}' = '{root}') AS SELECT {columns} FROM parquet.`{root}/{t}` "
            f"WHERE load = (SELECT max(load_id) FROM json.`{root}/_current`)"
        )


def _check_root(spark: SparkSession, root: str, database: str) -> None:
    """Refuse a database that shows another mart: its names could only be moved one by one."""
    for t in TABLES:
        if spark.catalog.tableExists(f"{database}.{t}"):
            shown = spark.sql(f"SHOW TBLPROPERTIES {database}.{t} ('{_ROOT}')").first()["value"]
            if shown != root:
                raise ValueError(f"{database}.{t} is no name for the mart in {root}; choose another database")


def current_load(spark: SparkSession, root: str) -> str | None:
    """Id of the committed load under ``root``, or None before the first load."""
    pointers = read_if_present(lambda: spark.read.schema("load_id string").json(f"{root}/_current"))
    return None if pointers is None else pointers.agg(F.max("load_id")).first()[0]


def read_current(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The four tables of the committed load, or None."""
    load = current_load(spark, root)
    if load is None:
        return None
    return {t: spark.read.parquet(f"{root}/{t}/load={load}") for t in TABLES}


def replace_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    database: str | None = None,
) -> DataFrame:
    """Write the four tables as a new load, then switch the mart to it.

    With a ``database`` the tables can be read by name there. Returns the load
    report: table_name, n_rows (counted while writing).
    """
    if database:
        _check_root(spark, root, database)
    load = new_load_id()
    counts = []
    for t in TABLES:
        written = Observation()
        rows = tables[t].select(*[c for c, _, _ in COLUMNS[t]]).observe(written, F.count(F.lit(1)).alias("n_rows"))
        rows.write.mode("errorifexists").parquet(f"{root}/{t}/load={load}")
        counts.append((t, written.get["n_rows"]))
    spark.createDataFrame([(load,)], "load_id string").coalesce(1).write.mode("append").json(f"{root}/_current")
    if database:
        name_tables(spark, root, database)
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def jdbc_read(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    table_names: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """The four tables read back from a relational database over JDBC.

    Only the declared columns are selected, so the database returns just
    those; reports then join them as they join the Parquet mart.
    """
    names = table_names or {t: t for t in TABLES}
    return {
        t: spark.read.jdbc(url, names[t], properties=dict(properties or {})).select(
            *[c for c, _, _ in COLUMNS[t]]
        )
        for t in TABLES
    }


def as_mart(tables: dict[str, DataFrame]):
    """The loaded tables as a ``Mart`` for the report operators."""
    from panelmart.sources.tables import Mart

    return Mart(
        months=tables["dim_month"],
        services=tables["dim_service"],
        groups=tables["dim_group"],
        facts=tables["fact"],
    )


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "table_name string, n_rows bigint")


def jdbc_replace(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    table_names: dict[str, str] | None = None,
    partitions: int = 8,
    mode: str = "overwrite",
) -> None:
    """Replace (or, with ``mode='append'``, extend) the four tables over JDBC.

    In overwrite mode the tables are truncated (with cascade, where the
    database supports it) and refilled, dimensions before the fact, keeping
    their definitions, keys and constraints; the keys written are the
    computed dense keys, so numbering restarts at 1 on every full refresh.
    Each table is written from ``partitions`` parallel connections.
    """
    props = dict(properties or {})
    names = table_names or {t: t for t in TABLES}
    for t in TABLES:
        (
            tables[t]
            .select(*[c for c, _, _ in COLUMNS[t]])
            .coalesce(partitions)
            .write.mode(mode)
            .option("truncate", "true")
            .option("cascadeTruncate", "true")
            .jdbc(url, names[t], properties=props)
        )


