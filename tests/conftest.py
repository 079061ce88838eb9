"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from hangarworks.session import (
    BROADCAST_LIMIT_SETTING,
    MIN_SLICE_ROWS_SETTING,
    build_session,
    temporary_settings,
)
from hangarworks.sources.warehouse import Warehouse
from tests.fleets import write_edge_case_fleet


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_fleet(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable broadcasts and split groups into slices."""
    with temporary_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0", MIN_SLICE_ROWS_SETTING: "10"}
    ):
        yield
