"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-test-ckpt-"))
    yield session


def duck(scale: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per parquet table of the scale."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir(scale)
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_equal(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    """Order-insensitive comparison with doubles rounded."""
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, (float, int)) and abs(p - q) <= 10 ** -(digits - 2) * max(1, abs(q)))
                or p == q
                for p, q in zip(x, y)
            )
            if not close:
                return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""
