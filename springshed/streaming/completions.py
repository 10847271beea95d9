"""Streaming jobs for well completion reports, which may be late, amended or duplicated.

Reports can arrive years late and must still count, so no watermark is set and late data is never
dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.store import Release, Store
from springshed.streaming.runner import (
    FILES_PER_BATCH,
    StreamTable,
    deduplicate_stream,
    run_stream,
)

# Sort key that determines a well's latest report, most significant column first.
RECENCY_COLUMNS = (
    "cmplt_dt",
    "cmplnc_item_id",
    "totl_well_dpth_qty",
    "csd_dpth_qty",
    "cur_id",
)


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each station. Nulls sort lowest."""
    latest = reports.groupBy("stn_id").agg(
        F.max(F.struct(*RECENCY_COLUMNS)).alias("report")
    )
    return latest.select("stn_id", "report.*").select(
        "stn_id",
        "cmplnc_item_id",
        "cur_id",
        "cmplt_dt",
        "totl_well_dpth_qty",
        "csd_dpth_qty",
    )


def monthly_totals(counts: DataFrame) -> DataFrame:
    """Merge partial aggregates by month and county."""
    return counts.groupBy("month_start", "cnty_id").agg(
        F.sum("completions").alias("completions"),
        F.min("first_completion").alias("first_completion"),
        F.max("last_completion").alias("last_completion"),
    )


LATEST_COMPLETIONS = StreamTable(
    "stream_latest_completion",
    "reports",
    """stn_id bigint, cmplnc_item_id bigint, cur_id bigint, cmplt_dt timestamp_ntz,
       totl_well_dpth_qty double, csd_dpth_qty double""",
    merge=latest_reports,
)
MONTHLY_COMPLETIONS = StreamTable(
    "stream_monthly_completions",
    "months",
    """month_start date, cnty_id bigint, completions bigint,
       first_completion timestamp_ntz, last_completion timestamp_ntz""",
    merge=monthly_totals,
)


def _stream_dated_reports(source: Source, files_per_batch: int) -> DataFrame:
    compliance_items = source.stream("cmplnc_items", files_per_batch)
    return compliance_items.filter("stn_id IS NOT NULL AND cmplt_dt IS NOT NULL")


def stream_latest_completion(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    merged_copy: bool = False,
) -> DataFrame:
    """Maintain each well's latest completion report. Late-arriving older reports have no effect."""
    source = open_source(spark, source)
    store = Store(spark, target)

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        LATEST_COMPLETIONS.add(store, release, batch_df)

    reports = _stream_dated_reports(source, files_per_batch).select(
        "stn_id", *RECENCY_COLUMNS
    )
    run_stream(reports, store, LATEST_COMPLETIONS.dataset, process_batch)
    return LATEST_COMPLETIONS.result(store, merged_copy)


def stream_monthly_completions(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    merged_copy: bool = False,
) -> DataFrame:
    """Count distinct completions by month and county, updating past months for late reports."""
    source = open_source(spark, source)
    store = Store(spark, target)
    reports = _stream_dated_reports(source, files_per_batch).select(
        "cmplnc_item_id", "stn_id", "cmplt_dt"
    )
    station_counties = source.table("stations").select("stn_id", "cnty_id")

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        batch_df = release.write("arrivals", batch_df)
        counts = batch_df.join(station_counties, "stn_id", "left").selectExpr(
            "trunc(date(cmplt_dt), 'month') AS month_start",
            "cnty_id",
            "1L AS completions",
            "cmplt_dt AS first_completion",
            "cmplt_dt AS last_completion",
        )
        MONTHLY_COMPLETIONS.add(store, release, counts)

    deduped_reports = deduplicate_stream(reports.filter("cmplnc_item_id IS NOT NULL"))
    run_stream(
        deduped_reports,
        store,
        MONTHLY_COMPLETIONS.dataset,
        process_batch,
        output_mode="update",
    )
    return MONTHLY_COMPLETIONS.result(store, merged_copy)
