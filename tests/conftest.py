"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.building import LandingDirectory, write_tables
from windrow.streaming.run import StreamRun


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour offset and DST to expose time-zone-dependent results.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the data directory containing twelve hours of sample traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory of small tables that consist mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def drain(tmp_path) -> StreamRun:
    """Return a stream runner that uses a fresh checkpoint and stops once all input is processed."""
    return StreamRun(f"{tmp_path}/checkpoint", drain=True)


@pytest.fixture
def landing(spark, tmp_path):
    """Return a factory that creates a landing directory for the named table."""
    return lambda table: LandingDirectory(spark, tmp_path / f"landing-{table}", table)
