"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from moorline.session import build_session, session_options
from moorline.sinks.workspace import Workspace
from moorline.sources.tables import FleetTables
from tests.builders import LARGE_DATA_CONF, write_tables
from tests.messy_fleet import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST to expose expressions that depend on the session time zone.
    options = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("moorline-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the sample fleet dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small fleet dataset covering most data quality issues and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def fleet(spark: SparkSession, tmp_path: Path) -> Callable[..., FleetTables]:
    """Return a factory that builds input tables from lists of rows; omitted tables are empty."""
    counter = count()
    return lambda **rows: FleetTables(
        spark, write_tables(tmp_path / f"in{next(counter)}", **rows)
    )


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, LARGE_DATA_CONF):
        yield
