"""Run streaming queries with exactly-once micro-batch publishing, and read their output."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.session import DEFAULT_SETTINGS, STATE_STORE_SETTING, create_empty_df
from springshed.sources.layout import DATA_SKIPPING_OPTIONS, range_partition_and_sort
from springshed.sources.store import BATCH_RUN_PREFIX, Release, Store

FILES_PER_BATCH = 1000

# Tiered compaction fan-in: the number of batches (or lower-tier snapshots) merged into a snapshot.
# This keeps reads cheap while rewriting each row only a logarithmic number of times.
BATCHES_PER_SNAPSHOT = 16


def run_stream(
    stream_df: DataFrame,
    store: Store,
    dataset: str,
    write_batch: Callable[[DataFrame, Release], object],
    output_mode: str = "append",
) -> None:
    """Process all available data, publishing each micro-batch as one release of the dataset.

    On restart, Spark replays the last batch. If it was already published, it is written to the
    noop sink only to update the state store.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = (
            f"{'whole-' if output_mode == 'complete' else BATCH_RUN_PREFIX}{batch_id}"
        )
        if store.is_from_run(dataset, run_id):
            batch_df.write.format("noop").mode("append").save()
            return
        with store.publish(dataset, run_id) as release:
            write_batch(batch_df, release)

    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", (store.root / dataset / "_checkpoint").path)
            .trigger(availableNow=True)
            .foreachBatch(publish_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless one is configured."""
    is_unset = spark.conf.get(STATE_STORE_SETTING, None) is None
    if is_unset:
        spark.conf.set(STATE_STORE_SETTING, DEFAULT_SETTINGS[STATE_STORE_SETTING])
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(STATE_STORE_SETTING)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial
    aggregation combines them before the shuffle. A row is new if its minimum and maximum batch
    timestamps are equal.

    Materialize each batch before joining it: stateful queries run without adaptive query execution,
    so Spark can neither split skewed keys nor detect that a batch is small enough to broadcast.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class StreamTable:
    """An incremental table written by a stream, where write cost depends only on the batch.

    Without ``merge``, the table is append-only. With it, rows that share a key are merged on read;
    the function must be commutative and associative. With ``sorted_by``, each part is sorted by
    that column so that key lookups benefit from data skipping.
    """

    dataset: str
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None

    def add(self, store: Store, release: Release, batch_df: DataFrame) -> DataFrame:
        """Write a batch to its release and return the stored rows."""
        written_df = self._write(release, self.name, batch_df)
        span = 1
        while release.number % (span * BATCHES_PER_SNAPSHOT) == 0:
            span *= BATCHES_PER_SNAPSHOT
        if span > 1 and (self.merge or self.sorted_by):
            previous_df = self._parts(store, store.releases(self.dataset)[1 - span :])
            self._write(
                release, f"{self._snapshot}{span}", previous_df.unionByName(written_df)
            )
        return written_df

    def read(self, store: Store) -> DataFrame:
        """Read the table as of the last published batch."""
        parts_df = self._parts(store, store.releases(self.dataset))
        return self.merge(parts_df) if self.merge else parts_df

    def result(self, store: Store, merged_copy: bool) -> DataFrame:
        """Read the table, first publishing it as ``<dataset>_merged`` if ``merged_copy`` is set."""
        if not merged_copy:
            return self.read(store)
        with store.publish(f"{self.dataset}_merged") as release:
            return release.write(f"{self.dataset}_merged", self.read(store))

    @property
    def _snapshot(self) -> str:
        return f"{self.name}_last_"

    def _write(self, release: Release, table: str, df: DataFrame) -> DataFrame:
        df = self.merge(df) if self.merge else df
        if self.sorted_by:
            return release.write(
                table,
                range_partition_and_sort(df, [self.sorted_by]),
                DATA_SKIPPING_OPTIONS,
            )
        return release.write(table, df)

    def _parts(self, store: Store, releases: Sequence[Release]) -> DataFrame:
        """Read the releases' rows, working back from the latest and using the largest snapshots."""
        paths, remaining = [], len(releases)
        while remaining > 0:
            release = releases[remaining - 1]
            snapshot = next(
                (t for t in release.tables() if t.startswith(self._snapshot)), None
            )
            paths.append((release.folder / (snapshot or self.name)).path)
            remaining -= int(snapshot.removeprefix(self._snapshot)) if snapshot else 1
        if not paths:
            return create_empty_df(store.spark, self.schema)
        return store.spark.read.schema(self.schema).parquet(*paths)
