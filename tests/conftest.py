"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from gazette.session import build_session

# Signing key of the bundled test tables' tokens.
TABLES_KEY = "tk-4f1c-demo-signing"
SERVICE_TABLES = ["accounts", "articles", "reactions", "raw_requests", "id_counters"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gazette-test-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.gazette.token.key": TABLES_KEY,
        # Small buckets so ordered operators run across many buckets even on tiny tables.
        "spark.gazette.seqBucketRows": "37",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the service tables registered as views."""
    con = duckdb.connect()
    for name in SERVICE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
