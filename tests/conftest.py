"""Fixtures for the shared Spark session, test data paths and forced series slicing."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barloom.plans.slicing import SLICE_ROWS_SETTING
from barloom.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The tests run many distinct tiny plans, which don't benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("barloom-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Lower the slicing threshold so that any series of more than 40 rows is sliced."""
    spark.conf.set(SLICE_ROWS_SETTING, "40")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def either_layout(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without series slicing."""
    if request.param == "sliced":
        request.getfixturevalue("sliced")
