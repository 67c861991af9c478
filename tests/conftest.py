"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pagetide.session import RECOMMENDED_SETTINGS, default_settings
from tests.awkward_data import generate_edge_case_tables
from tests.builders import LARGE_DATA_SETTINGS, SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local SparkSession in UTC+05:30 to catch results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pagetide-tests")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which contains one week of recorded traffic."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small data directory with nulls, ties, duplicates, hot keys and malformed messages."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["as_small", "as_if_large"])
def at_any_size(spark, request) -> Iterator[None]:
    """Run a test twice: with the query plans for small data, and with those for large, skewed data."""
    with default_settings(spark, request.param):
        yield
