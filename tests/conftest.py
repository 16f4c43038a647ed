"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starcast.operators import skew
from starcast.session import local_mode_settings, start_session
from starcast.sources.store import Store
from tests.awkward import make_edge_case_tables
from tests.support import spark_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        # A zone far from UTC exposes any dependence on the session's time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session({**local_mode_settings(4, "3g"), **settings})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins to simulate very large tables."""
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_plan(request, monkeypatch) -> None:
    """Run with broadcast and shuffle joins. The latter checks all rows for hot keys, so small tables are salted too."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(skew, "PROBE_SHARE", 1.0)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
