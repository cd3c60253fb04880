"""Shared fixtures: one local Spark session with its own scratch folders, the test-data
folder from ``TEST_DATA_DIR``, and DuckDB connections over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from creditmart.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (``sf0.001``, ``sf0.01``, ``sf0.1``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app="creditmart-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of ``source_dir`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raw_loans", "loan_status_feed", "state_regions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con
