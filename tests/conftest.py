"""Shared fixtures: one local Spark session, the dataset folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("track_points", "flight_list", "landed_objects", "object_contents", "stage_outputs")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="skytrace-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("skytrace-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.python.sql.dataFrameDebugging.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="skytrace-run-")


def duck_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, rounded: bool = True):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", float(f"{v:.8g}") if rounded else v)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, timedelta):
        return ("4td", v.total_seconds())
    if isinstance(v, (list, tuple)):
        return ("5seq", tuple(_norm(x, rounded) for x in v))
    if isinstance(v, dict):
        return ("5seq", tuple(_norm(x, rounded) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("5seq", tuple(_norm(x, rounded) for x in v))
    if isinstance(v, (datetime, date)):
        return ("7dt", v.isoformat())
    return ("8s", str(v))


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples; floats keep 8 significant digits, so summation order does not matter."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, sf_dir: str):
    """The Spark result and the DuckDB statement agree as multisets of rows, column by column."""
    cols, expected = duck_rows(sql, sf_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = _paired(spark_df.collect())
    want = _paired(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)


def _paired(rows) -> list[tuple]:
    """Rows at full precision, in the order of their rounded form (so equal rows line up)."""
    keyed = [(tuple(_norm(v) for v in r), tuple(_norm(v, rounded=False) for v in r)) for r in rows]
    return [full for _, full in sorted(keyed, key=lambda kv: kv[0])]


def _same(a, b) -> bool:
    """Equal values; floats within a relative 1e-9, which absorbs summation order only."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b
