"""Helpers for creating a Spark session, building small DataFrames and running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

DEFAULT_SETTINGS = {
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for each column expression makes plans far slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep state for every key seen, which does not fit in executor memory.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("springshed")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(null_struct.alias("row")).select("row.*")


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as metrics collected by a job."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([*rows], to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently; wait for all, then raise the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
