"""Shared fixtures: a local Spark session, the table folders and DuckDB views.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` exports comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest

from switchyard import load_tables
from switchyard.schemas import TABLES
from switchyard.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="switchyard-test-")
    session = build_session(
        "local[8]",
        "switchyard-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="switchyard-out-")


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def tables_sf001(spark):
    return load_tables(spark, folder("sf0.01"))


@pytest.fixture(scope="session")
def tables_odd(spark):
    path = folder("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return load_tables(spark, path)


def duck(path: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.fixture()
def duck_sf001():
    return duck(folder("sf0.01"))


@pytest.fixture()
def duck_odd():
    path = folder("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return duck(path)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of_spark(df, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_rows, duck_rows):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, (a, b)
