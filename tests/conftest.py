"""Shared fixtures: a local Spark session, the extract folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

FEEDS = ("ledger_feed", "account_log", "app_analytics")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding the sf* extracts")
    return root


@pytest.fixture(scope="session")
def spark():
    from tallyspark.session import build_session

    session = build_session(
        "local[8]",
        app_name="tallyspark-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A new, empty folder for one test's output."""
    return tempfile.mkdtemp(prefix="tallyspark-test-")


def extract_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str):
    """A DuckDB connection with the feed tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    return con
