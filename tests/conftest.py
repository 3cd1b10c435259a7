import os
from pathlib import Path

import pytest

from fondsmith import build_session
from tests.archives import write_archive
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Many tiny jobs gain nothing from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark config for one test, restoring the original values afterwards."""
    original_conf = {}

    def set_option(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf):
    """Disable partition coalescing and auto-broadcast so small data is shuffled like large data."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_archive() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def large_sample_archive() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def messy_archive(spark, tmp_path_factory) -> Path:
    return write_archive(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory) -> Path:
    return write_archive(tmp_path_factory.mktemp("empty"))
