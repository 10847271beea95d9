"""Bucketed, sorted tables that can be joined on the bucket key without a shuffle.

Each bucket is read by a single task, and adaptive query execution cannot split it. Rows with hot
keys would skew the buckets, so they are stored in unbucketed files in the same directory and joined
normally. Other readers can treat the directory as an ordinary Parquet table.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.sources.files import Location

_LAYOUT_FILE = "_buckets.json"

# Spark encodes the bucket ID in the file name, after an underscore.
_BUCKET_FILE_GLOB = "part-*_*"
_UNBUCKETED_FILE_GLOB = "part-*-c[0-9][0-9][0-9].*"


class BucketSpec(NamedTuple):
    """Bucketing on an integer ``key``. Nulls and the hot keys in ``heavy`` are left unbucketed."""

    key: str
    n_buckets: int
    heavy: tuple[int, ...]

    def is_bucketed(self) -> Column:
        return F.isnotnull(self.key) & ~F.col(self.key).isin(*self.heavy)


class BucketedTable(NamedTuple):
    layout: BucketSpec
    buckets: DataFrame
    overflow: DataFrame


def write_bucketed(df: DataFrame, folder: Location, spec: BucketSpec) -> None:
    """Write one sorted file per bucket, then append the remaining rows unbucketed."""
    repartitioned_df = df.filter(spec.is_bucketed()).repartition(
        spec.n_buckets, spec.key
    )
    with _temp_table_name(folder.spark) as table_name:
        writer = repartitioned_df.write.bucketBy(spec.n_buckets, spec.key).sortBy(
            spec.key
        )
        writer.saveAsTable(table_name, "parquet", path=folder.qualified_path())
    df.filter(~spec.is_bucketed()).write.mode("append").parquet(folder.path)
    (folder / _LAYOUT_FILE).create(json.dumps(spec))


def read_bucketed(folder: Location, schema: str) -> BucketedTable | None:
    """Read a bucketed table written by any session, or return None if ``folder`` has none."""
    if not (folder / _LAYOUT_FILE).exists():
        return None
    key, n_buckets, hot_keys = json.loads((folder / _LAYOUT_FILE).text())
    spark = folder.spark
    escaped_path = folder.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema}) USING parquet
            OPTIONS (path '{escaped_path}', pathGlobFilter '{_BUCKET_FILE_GLOB}')
            CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets:d} BUCKETS
        """)
        bucketed_df = spark.table(table_name)
    overflow_df = spark.read.schema(schema).parquet(
        folder.path, pathGlobFilter=_UNBUCKETED_FILE_GLOB
    )
    return BucketedTable(
        BucketSpec(key, n_buckets, tuple(hot_keys)), bucketed_df, overflow_df
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. Dropping the external table keeps its files.
    """
    table_name = f"springshed_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
