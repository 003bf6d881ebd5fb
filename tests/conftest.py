"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["placements", "live_placements", "regions", "palette", "canvas_phases"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    from canvasflow.session import local_session

    session = local_session("canvasflow-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small():
    """The 0.01 scale folder (about 45 thousand placement lines)."""
    return scale_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return scale_folder("sf0.001")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, expected_rows, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected_rows]
    else:
        g, e = normalized(got), normalized(expected_rows)
        assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
        assert g == e
