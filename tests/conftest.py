"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from homefeed.session import build_session
from tests.support import override_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    local_conf = {
        # Allow two attempts per task, so failed tasks are retried as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("homefeed tests", local_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


_SKEW_CONFIGS = {
    "ordinary": {},
    "hot": {"maxGroupRows": 7},
    "hot-unbroadcast": {"maxGroupRows": 7, "maxBroadcastBytes": 0},
}


@pytest.fixture(params=_SKEW_CONFIGS)
def any_route(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run the test with default limits, then force skew handling with and without broadcasts."""
    with override_settings(spark, **_SKEW_CONFIGS[request.param]):
        yield


@pytest.fixture(params=[{}, {"maxGroupRows": 1}], ids=["sorted", "counted"])
def any_table_size(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    """Run the test on the single-task path, then force the large-table path with a one-row limit."""
    with override_settings(spark, **request.param):
        yield


@pytest.fixture
def hot_route(spark: SparkSession) -> Iterator[None]:
    with override_settings(spark, **_SKEW_CONFIGS["hot"]):
        yield
