"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from pitchworks.session import build_session, configured
from pitchworks.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTableGenerator, write_tables
from tests.helpers import LOW_SKEW_THRESHOLD_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession. Its time zone observes daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the source table directories for the sample, edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def hot_keys(spark):
    with configured(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        yield
