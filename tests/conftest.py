from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import feeds
from timepoint.settings import build_session

pytest.register_assert_rewrite("tests.comparing")

# Tests run many tiny jobs, too short to amortize the cost of the JVM's optimizing JIT compiler or concurrent GC.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("timepoint-tests", options)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def town() -> str:
    """Return the directory of a feed with about 7,000 stop times."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def city() -> str:
    """Return the directory of a feed with about 70,000 stop times."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_town(town: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return feeds.write_dirty_feed(town, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def village(tmp_path_factory: pytest.TempPathFactory) -> str:
    return feeds.write_tables(tmp_path_factory.mktemp("village"), **feeds.SAMPLE_FEED)


@pytest.fixture(scope="session")
def nowhere(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the directory of a feed whose tables are all empty."""
    return feeds.write_tables(tmp_path_factory.mktemp("empty"))
