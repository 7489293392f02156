"""Shared fixtures: one local Spark session, the test tables and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["films", "actors", "film_actors", "film_category", "users", "dest_films",
          "dest_actors", "dest_film_actors", "source_changes",
          "film_requests", "actor_requests", "link_requests", "daily_stats", "orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("marquee-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-ckpt-"))
    yield session


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", round(float(v), 9))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list:
    return sorted((repr(_norm(tuple(r))) for r in rows))


def assert_same_rows(got, expected, ordered: bool = False):
    g = [tuple(r) for r in got]
    e = [tuple(r) for r in expected]
    if ordered:
        assert [repr(_norm(r)) for r in g] == [repr(_norm(r)) for r in e]
    else:
        ng, ne = normalized(g), normalized(e)
        if ng != ne:
            only_g = sorted(set(ng) - set(ne))[:5]
            only_e = sorted(set(ne) - set(ng))[:5]
            raise AssertionError(f"{len(g)} vs {len(e)} rows; only got {only_g}; only expected {only_e}")
