"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("revlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="revlens-checkpoints-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("TEST_DATA_DIR must name the folder that holds the sf0.001, sf0.01 and sf0.1 tables")
    return folder.rstrip("/")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="revlens-test-")


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


REVENUE_SCHEMA = "date timestamp_ntz, product string, region string, quantity double, revenue double"
NAN = float("nan")


@pytest.fixture()
def spring_rows(spark):
    """Five made-up order lines: three products, two regions, two months."""
    rows = [(ts("2024-03-03"), "Kettle", "East", 3.0, 60.0), (ts("2024-03-31 23:59:59"), "Stool", "West", 1.0, 45.5),
            (ts("2024-04-11"), "Kettle", "East", 2.0, 40.0), (ts("2024-04-20"), "Rug", "West", 4.5, 210.0),
            (ts("2024-04-29"), "Stool", "West", 2.0, 91.0)]
    return spark.createDataFrame(rows, REVENUE_SCHEMA)


@pytest.fixture()
def edge_rows(spark):
    """Nulls, NaN, a gap, an end-of-month second and revenue ties."""
    rows = [(ts("2025-01-10"), "A", "North", 1.5, 100.0), (ts("2025-01-31 23:59:59"), "B", "South", 2.0, 100.0),
            (ts("2025-04-05"), None, "North", 1.0, 50.0), (ts("2025-05-01"), "C", None, None, 75.0),
            (None, "D", "South", 1.0, 25.0), (ts("2025-06-15"), "E", "West", 3.0, NAN)]
    return spark.createDataFrame(rows, REVENUE_SCHEMA)
