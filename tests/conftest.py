"""Shared fixtures: a local session, the test tables and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from sightline.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="sightline-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sightline-tests-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="sightline-run-", dir="/tmp")


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    if data_dir not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for f in sorted(os.listdir(data_dir)):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data_dir, f)}'")
        _CONNECTIONS[data_dir] = con
    return _CONNECTIONS[data_dir]


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, (dict, list)):
        return repr(v)
    if isinstance(v, float):
        if pd.isna(v):
            return None
        return f"{v:.9g}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    return str(v)


def rows_of(df) -> pd.DataFrame:
    """A Spark DataFrame as comparable, sorted strings (run timestamps dropped)."""
    cols = [c for c in df.columns if c != "generated_time"]
    pdf = pd.DataFrame([[_value(r[c]) for c in cols] for r in df.select(*cols).collect()], columns=cols)
    return pdf.sort_values(cols).reset_index(drop=True) if len(pdf) else pdf


def sql_rows(data_dir: str, sql: str) -> pd.DataFrame:
    pdf = duck(data_dir).execute(sql).df()
    cols = list(pdf.columns)
    pdf = pd.DataFrame([[_value(v) for v in row] for row in pdf.astype(object).itertuples(index=False)], columns=cols)
    return pdf.sort_values(cols).reset_index(drop=True) if len(pdf) else pdf


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(data_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if len(got):
        diff = got.merge(want, how="outer", indicator=True)
        bad = diff[diff["_merge"] != "both"]
        assert bad.empty, bad.head(10).to_string()
