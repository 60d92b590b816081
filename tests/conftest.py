"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

# Input tables the reference SQL reads, registered as DuckDB views.
TABLES = (
    "districts", "bank_accounts", "loans", "bank_trans", "payment_orders",
    "subscribers", "line_usage", "receipt_lines", "client", "disp", "card", "events",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="clientscope-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clientscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12e}")
    if getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The frame and the DuckDB query return the same rows and column names."""
    con = duck(folder)
    rel = con.sql(sql)
    expected = rows_of(rel.fetchall())
    actual = rows_of(tuple(r) for r in spark_df.collect())
    assert list(spark_df.columns) == list(rel.columns)
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (a, e)
            else:
                assert x == y, (a, e)
