"""Shared fixtures: one local Spark session, data folders and a DuckDB connection per folder."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
import tempfile

import duckdb
import pytest

from wardline.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wardline-tests-")
    session = build_session(
        app="wardline-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.wardline.output.dir": os.path.join(scratch, "out")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


_connections: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of the folder registered as a view under its name."""
    if folder not in _connections:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        _connections[folder] = con
    return _connections[folder]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def rows_of(df) -> list[tuple]:
    return as_multiset(tuple(r) for r in df.collect())


def assert_same_rows(df, con, sql):
    """The Spark result equals the DuckDB statement's result as a multiset, columns included."""
    result = con.sql(sql)
    assert df.columns == result.columns
    assert rows_of(df) == as_multiset(result.fetchall())


DAY = datetime.date
