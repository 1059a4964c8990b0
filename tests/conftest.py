"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB view set."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from gridpulse.session import build_session

PROJECT_TABLES = ["taxi_trip_rows", "driver_ping_messages", "ride_request_messages", "snapshot_lines", "snapshot_commits"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("gridpulse-tests", master="local[8]", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck_views(sf_small)


def duck_views(folder: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def normalize(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    """Rows as sortable text: numbers rounded to 6 places, timestamps as naive UTC."""
    df = df[cols].copy()
    for c in cols:
        s = df[c]
        if str(s.dtype).startswith("datetime"):
            s = pd.to_datetime(s)
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s
        elif s.dtype.kind in "iuf" or str(s.dtype) in ("Int64", "Int32", "Float64"):
            df[c] = pd.to_numeric(s).astype("float64").round(6)
    return df.astype(str).sort_values(cols).reset_index(drop=True)


def assert_same_rows(spark_df, con, sql: str) -> int:
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    cols = list(got.columns)
    assert list(exp.columns) == cols
    a, b = normalize(got, cols), normalize(exp, cols)
    if not a.equals(b):
        m = a.merge(b, how="outer", indicator=True)
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; differing:\n{m[m._merge != 'both'].head(20)}")
    return len(got)
