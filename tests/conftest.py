"""Shared fixtures: one local Spark session, the raw-table folders, and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = (
    "customers", "sellers", "products", "category_translation",
    "purchase_orders", "order_items", "order_payments", "order_reviews",
    "events",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def raw_dir(name: str) -> str:
    """Folder of one raw export: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(raw: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``raw`` as a view under its own name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(raw: str, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in duck(raw).execute(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False):
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
