"""Shared fixtures for the Spark session and source data folders."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from springshed.session import build_session
from springshed.sources.scratch import scratch_scope
from tests.rough import write_dirty_tables
from tests.support import get_data_folder, settings, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny queries, which are faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            # A DST time zone exposes jobs that apply the session time zone to stored timestamps.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    with scratch_scope():
        yield session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so tiny tables span all partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough(
    spark: SparkSession, small: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_dirty_tables(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
