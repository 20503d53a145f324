import os
from pathlib import Path

import pytest

from feedmill.session import LOCAL_DISK_SETTINGS, build_session
from tests.awkward import write_edge_case_tables
from tests.settings import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "feedmill tests",
        {
            **LOCAL_DISK_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The test data is too small for the JVM's optimising JIT compiler to pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to a dataset with about 1,500 tweets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to a dataset with about 15,000 tweets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with edge cases added and rows shuffled."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small, data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    for key, value in LARGE_DATA_SETTINGS.items():
        configure(key, value)


@pytest.fixture
def far_from_utc(configure):
    for key, value in NON_UTC_SETTINGS.items():
        configure(key, value)
