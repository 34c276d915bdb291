"""Shared fixtures: one local Spark session, the table folders, and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from tessera.session import build_session

TABLES = ["corpus_files", "index_chunks", "questions", "chat_turns", "motor_contracts",
          "contract_updates", "feature_meta", "tree_nodes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session("local[8]", app_name="tessera-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                        "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def _key_part(x):
    if isinstance(x, float):
        return f"{x:.6e}"
    if isinstance(x, tuple):
        return str(tuple(_key_part(v) for v in x))
    return str(x)


def _sort_key(row):
    return tuple((x is None, _key_part(x)) for x in row)


def assert_frames_match(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9):
    """Same columns, same number of rows, and the same rows in any order (doubles within ``rel``)."""
    left = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    cols = list(left.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a = sorted(_rows(left, cols), key=_sort_key)
    b = sorted(_rows(duck_df, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"\nspark: {ra}\nsql:   {rb}"


def check_against_sql(spark_df, folder: str, sql: str, rel: float = 1e-9):
    con = duck(folder)
    expected = con.execute(sql).df()
    assert_frames_match(spark_df, expected, rel)
