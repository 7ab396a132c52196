"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from linkrank.session import new_folder
from linkrank.sources.tables import SCHEMAS

T = dt.datetime(2026, 11, 1)
LATER = dt.datetime(2026, 11, 2)
TABLES = {
    "web_hosts": [(1, "A.example", "DE", T), (2, "b.example", None, T), (3, "a.example", "FR", T)],
    "web_pages": [
        (10, "http://a.example/old", 1, T, T, 500), (10, "http://a.example/", 1, T, LATER, 200),
        (11, "http://a.example/x", 3, T, LATER, 404), (12, "http://b.example/", 2, T, None, None),
        (13, "http://c.example/", None, T, T, 200)],
    "page_links": [(1, 10, 11, None, T, T), (1, 10, 11, None, T, T), (2, 10, 12, None, T, T),
                   (3, 11, 10, None, T, T), (4, 12, None, None, T, T), (5, 13, 14, None, LATER, T)],
    "prior_ranks": [
        ("even", 1, 10, 7.0, T), ("even", 2, 10, 4.0, T), ("even", 2, 10, 4.0, T), ("even", 2, 11, 3.0, T),
        ("even", 2, 12, 1.0, T), ("even", 2, 13, 1.0, T), ("even", 2, 99, 9.0, T),
        ("turned", 3, 10, 1.0, T), ("turned", 3, 11, 2.0, T), ("turned", 3, 12, 3.0, T),
        ("single", 1, 10, 5.0, T)],
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("linkrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's checkpoint folder."""
    return new_folder(spark, "test")


@pytest.fixture(scope="session")
def crawl(spark) -> str:
    """A folder with a small crawl, made up for the tests."""
    folder = new_folder(spark, "crawl")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
