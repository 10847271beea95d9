"""Local snapshot of the permit system's tables, so they are transferred over the network only once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators.joins import union_all
from springshed.operators.statistics import find_heavy_hitters
from springshed.plans.layers.well_permits import well_permits_refresh
from springshed.session import map_concurrently, create_small_df
from springshed.sources.buckets import BucketSpec, write_bucketed
from springshed.sources.reader import (
    SNAPSHOT_RUN_ID,
    CombinedSource,
    SnapshotSource,
    Source,
    SourceLike,
    open_source,
)
from springshed.sources.schemas import PERMIT_SYSTEM_TABLES
from springshed.sources.store import Release, Store

# Bucket key -> (tables bucketed by that key, tables that may be skewed on it).
BUCKETED_TABLES = {
    "cur_id": (
        ("projects", "proj_stations", "cmplnc_items"),
        ("proj_stations", "cmplnc_items"),
    ),
    "stn_id": (("stations",), ("proj_stations",)),
}

# The smallest fraction of a table's rows that the frequent-items sketch can detect.
_MIN_HEAVY_KEY_SHARE = 2e-4


def source_snapshot_extract(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    run_id: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Copy the permit system's tables unchanged into a snapshot and return per-table statistics.

    The source may be a folder or a JDBC URL, and the target can then be used as a source itself. It
    becomes readable only when every table is complete; a restart copies just the unfinished tables,
    unless the source has changed in the meantime. Key statistics are computed from the snapshot,
    on each table's first column.

    With ``buckets``, the well permit layer's source tables are written to that many buckets by
    project or station. This costs one shuffle up front and avoids it in every refresh and audit
    that reads the snapshot. Use about one bucket per 256 MB of the largest table.
    """
    source, store = open_source(spark, source), Store(spark, target)
    source.check(PERMIT_SYSTEM_TABLES)
    layouts = _plan_bucket_layouts(source, buckets) if buckets else {}
    writers = {
        name: partial(_copy_table, source, name, layouts.get(name))
        for name in PERMIT_SYSTEM_TABLES
    }
    input_fingerprint = str([source.state(PERMIT_SYSTEM_TABLES), layouts])
    store.publish_all(SNAPSHOT_RUN_ID, writers, input_fingerprint, run_id)
    snapshot = SnapshotSource(spark, store.root.path)
    return union_all(
        _key_figures(name, snapshot.stored(name)) for name in PERMIT_SYSTEM_TABLES
    )


def well_permits_from_snapshot(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    buckets: int = 0,
) -> DataFrame:
    """Take a bucketed snapshot, then rebuild and publish the well permit layer from it.

    The snapshot is written to the target's ``permit_system`` folder, where later jobs can reuse it.
    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    snapshot_path = (store.root / "permit_system").path
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source_snapshot_extract(spark, source, snapshot_path, buckets=buckets)
    snapshot = CombinedSource(SnapshotSource(spark, snapshot_path), source)
    return well_permits_refresh(spark, snapshot, store.root.path)


def source_read_ranges(
    spark: SparkSession, source: SourceLike, *, connections: int = 16
) -> DataFrame:
    """Show how each permit system table would be partitioned for parallel JDBC reads.

    For a database source, the counts are pushed down and no table rows are transferred. For a folder
    or a snapshot, this previews whether the load would be balanced across ``connections``.
    """
    source = open_source(spark, source)
    source.check(PERMIT_SYSTEM_TABLES)
    table_ranges = map_concurrently(
        spark, partial(source.ranges, count=connections), PERMIT_SYSTEM_TABLES
    )
    rows = (
        {"table_name": name, "range_no": range_no, **read_range._asdict()}
        for name, ranges in zip(PERMIT_SYSTEM_TABLES, table_ranges)
        for range_no, read_range in enumerate(ranges, start=1)
    )
    schema = "table_name string, range_no int, condition string, row_count bigint"
    return create_small_df(spark, schema, rows)


def _plan_bucket_layouts(source: Source, buckets: int) -> dict[str, BucketSpec]:
    """Build the bucket spec for each bucketed table, including its heavy (skewed) keys.

    A key is heavy if it has more rows than the table's average bucket, so only a few can qualify.
    """
    skew_candidates = [
        (key, name) for key, (_, names) in BUCKETED_TABLES.items() for name in names
    ]

    def find_heavy_keys(candidate: tuple[str, str]) -> set[tuple[str, int]]:
        key, name = candidate
        heavy_hitters = find_heavy_hitters(
            source.stored(name), key, max(1 / buckets, _MIN_HEAVY_KEY_SHARE)
        )
        return {(key, row.value) for row in heavy_hitters.collect()}

    heavy_keys = sorted(
        set().union(*map_concurrently(source.spark, find_heavy_keys, skew_candidates))
    )
    return {
        name: BucketSpec(
            key, buckets, tuple(value for column, value in heavy_keys if column == key)
        )
        for key, (names, _) in BUCKETED_TABLES.items()
        for name in names
    }


def _copy_table(
    source: Source, name: str, layout: BucketSpec | None, release: Release
) -> None:
    if layout:
        write_bucketed(source.stored(name), release.folder / name, layout)
    else:
        release.write(name, source.stored(name))


def _key_figures(name: str, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(key)).alias("null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )
