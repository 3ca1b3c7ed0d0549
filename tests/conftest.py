import os

import pytest

from buswake.session import build_session
from buswake.sources.feeds import Feeds
from buswake.sources.store import Store
from tests.awkward import write_edge_case_capture
from tests.support import write_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving to expose time-zone-dependent behaviour."""
    session = build_session(
        "buswake-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerJobStart",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def tiny_slices():
    """Lower the minimum slice size so that even tests on small tables cross slice boundaries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("buswake.operators.slicing.MIN_SLICE_ROWS", 1)
        yield


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_capture(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, str(tmp_path / "feeds"))
