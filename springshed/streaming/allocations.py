"""Streaming aggregation of water allocations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.schemas import SCHEMAS
from springshed.sources.store import Release, Store
from springshed.streaming.runner import FILES_PER_BATCH, StreamTable, run_stream

DATASET = "stream_site_allocation_totals"


def site_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates by site and year."""
    return totals.groupBy("site_id", "alloc_yr").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total_gpd").alias("total_gpd"),
        F.max("max_gpd").alias("max_gpd"),
    )


TOTALS = StreamTable(
    DATASET,
    "totals",
    "site_id bigint, alloc_yr int, row_count bigint, total_gpd double, max_gpd double",
    merge=site_totals,
)
QUARANTINE = StreamTable(
    DATASET, "quarantine", f"{SCHEMAS['allocations']}, reason string"
)


def stream_site_allocation_totals(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    merged_copy: bool = False,
) -> DataFrame:
    """Maintain running totals of allocated water per site and year.

    Invalid rows go to a quarantine table, which is published atomically with the totals.
    """
    store = Store(spark, target)
    rejection_rules = {
        "no site": F.isnull("site_id"),
        "no year": F.isnull("alloc_yr"),
        "no amount": F.isnull("alloc_qty"),
        "negative amount": F.col("alloc_qty") < 0,
    }

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        QUARANTINE.add(store, release, batch_df.filter("reason IS NOT NULL"))
        partial_totals = batch_df.filter("reason IS NULL").selectExpr(
            "site_id",
            "alloc_yr",
            "1L AS row_count",
            "alloc_qty AS total_gpd",
            "alloc_qty AS max_gpd",
        )
        TOTALS.add(store, release, partial_totals)

    allocations = open_source(spark, source).stream("allocations", files_per_batch)
    run_stream(
        allocations.withColumn("reason", first_matching_label(rejection_rules)),
        store,
        DATASET,
        process_batch,
    )
    return TOTALS.result(store, merged_copy)
