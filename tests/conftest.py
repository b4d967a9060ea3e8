"""Shared fixtures: a local Spark session and the table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from rillflow.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm_value(v):
    if isinstance(v, np.ndarray):
        return v.tolist()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and v != v:
        return None
    return v


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_norm_value(v) for v in df[c].astype(object)] for c in df.columns})
    out = out.astype(object).where(pd.notna(out), None)
    key = out.map(lambda v: "" if v is None else repr(v))
    order = key.sort_values(list(key.columns)).index
    return out.loc[order].reset_index(drop=True)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (c, i, x, y)
            elif isinstance(y, float) and isinstance(x, (float, int)):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
