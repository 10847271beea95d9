"""Streaming jobs for point features: inventory records, stations and permit sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label
from springshed.operators.ids import next_id
from springshed.plans import records
from springshed.plans.layers.publishing import read_layer, write_layer
from springshed.plans.layers.specs import WELL_INVENTORY
from springshed.plans.layers.well_inventory import build_inventory_rows
from springshed.session import create_empty_df
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Release, Store
from springshed.streaming.runner import (
    FILES_PER_BATCH,
    StreamTable,
    deduplicate_stream,
    run_stream,
)

INVENTORY_LAYER = StreamTable(
    "stream_well_inventory", WELL_INVENTORY.name, WELL_INVENTORY.schema
)

QUALITY_COUNTS_DATASET = "stream_coordinate_quality"
QUALITY_SCHEMA = "cnty_id bigint, outcome string, stations bigint"

BASIN_ALERTS = StreamTable(
    "stream_basin_alerts",
    "alerts",
    "site_id bigint, area_id bigint, cur_id bigint, project_number string, x double, y double",
)


def stream_well_inventory_layer(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new inventory rows to a stored layer, assigning ids above all existing ones."""
    store = Store(spark, target)

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        prior_releases = reversed(store.releases(INVENTORY_LAYER.dataset))
        next_ids = (
            next_id(read_layer(prior, WELL_INVENTORY), "objectid")
            for prior in prior_releases
        )
        first_id = next((candidate for candidate in next_ids if candidate > 1), 1)
        write_layer(release, WELL_INVENTORY, build_inventory_rows(batch_df), first_id)

    inventory = open_source(spark, source).stream("well_inv", files_per_batch)
    run_stream(inventory, store, INVENTORY_LAYER.dataset, process_batch)
    return INVENTORY_LAYER.read(store).select(
        "objectid",
        "inv_id",
        "well_name",
        "well_depth",
        "loc_method",
        "shape.x",
        "shape.y",
    )


def stream_coordinate_quality(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count incoming stations by county and coordinate quality to surface bad coordinates early."""
    source = open_source(spark, source)
    store = Store(spark, target)
    coords = records.current_coord_pair()
    quality_rules = {
        "located": coords.has_point(),
        "missing": ~coords.is_complete(),
        "salvageable": coords.is_salvageable(),
        "bad format": ~coords.has_known_format(),
    }
    counts = (
        records.with_labels(
            source, source.stream("stations", files_per_batch), format="crdnt_cd"
        )
        .groupBy(
            "cnty_id",
            first_matching_label(quality_rules, default="out of bounds").alias(
                "outcome"
            ),
        )
        .agg(F.count("*").alias("stations"))
    )

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        release.write(QUALITY_COUNTS_DATASET, batch_df)

    run_stream(
        counts, store, QUALITY_COUNTS_DATASET, process_batch, output_mode="complete"
    )
    if store.current(QUALITY_COUNTS_DATASET) is None:
        return create_empty_df(spark, QUALITY_SCHEMA)
    return store.read(QUALITY_COUNTS_DATASET, schema=QUALITY_SCHEMA)


def stream_basin_alerts(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per basin for each incoming site under review, ignoring duplicates."""
    source = open_source(spark, source)
    store = Store(spark, target)
    sites = records.get_located_sites(
        source, source.stream("proj_sites", files_per_batch)
    )
    basin_sites = records.build_area_index(source, "basin").join(sites)
    deduped_sites = deduplicate_stream(
        basin_sites.select("site_id", "area_id", "cur_id", "shape.x", "shape.y")
    )
    projects = records.filter_basin_reviewable(records.get_erp_projects(source))

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        alerts = release.write("arrivals", batch_df).join(projects, "cur_id")
        columns = [
            "site_id",
            "area_id",
            "cur_id",
            "full_app_no AS project_number",
            "x",
            "y",
        ]
        BASIN_ALERTS.add(store, release, alerts.selectExpr(*columns))

    run_stream(
        deduped_sites, store, BASIN_ALERTS.dataset, process_batch, output_mode="update"
    )
    return BASIN_ALERTS.read(store)
