"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from flightdeck.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("flights", "planes", "carriers", "airports", "flight_lines", "fleet_flights")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="flightdeck-test-checkpoints-")
    session = build_session(
        "local[4]", "flightdeck-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints,
                    "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="flightdeck-test-warehouse-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of `data_dir` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded, for order-insensitive comparison."""
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, expected_rows) -> None:
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(expected_rows)
    assert len(got) == len(want)
    assert got == want
