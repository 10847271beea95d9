"""Storage layouts optimized for key lookups and bounding box queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.district import GRID_CELL_M
from springshed.operators.conform import Layer
from springshed.operators.grid import CELL_COLUMNS, with_cell
from springshed.operators.joins import join_skewed
from springshed.plans import records
from springshed.plans.layers.publishing import write_layer
from springshed.plans.layers.specs import WELL_INVENTORY
from springshed.plans.layers.well_inventory import build_inventory_rows
from springshed.sources.layout import (
    DATA_SKIPPING_OPTIONS,
    filter_by_bbox,
    z_order_index,
    range_partition_and_sort,
)
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Store

STATION_GRID_DATASET = "station_grid"


def well_lookup_layout(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    key: str = "inv_id",
) -> DataFrame:
    """Store the inventory sorted by ``inv_id`` or ``state_id``; return rows linked to stations."""
    source = open_source(spark, source)
    layer = _lookup_layer(key)
    with Store(spark, target).publish(layer.name) as release:
        inventory_df = write_layer(
            release, layer, build_inventory_rows(source.table("well_inv"))
        )
    referenced_ids_df = source.table("stations").select("inv_id").distinct()
    matched_df = join_skewed(inventory_df, referenced_ids_df, ["inv_id"], "left_semi")
    return matched_df.select("inv_id", "state_id", "well_name", "shape.x", "shape.y")


def look_up_inventory(
    spark: SparkSession, target: str, key: str, value: int | str
) -> DataFrame:
    """Return the records where ``key`` equals ``value`` in the :func:`well_lookup_layout` output."""
    layer = _lookup_layer(key)
    return (
        Store(spark, target)
        .read(layer.name, schema=layer.schema)
        .filter(F.col(key) == value)
    )


def _lookup_layer(key: str) -> Layer:
    return replace(
        WELL_INVENTORY, name=f"{WELL_INVENTORY.name}_by_{key}", lookup_keys=(key,)
    )


def spatial_grid_layout(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Store all stations in Z-order with their grid cell, so bounding box queries can skip data."""
    points_df = records.get_station_points(open_source(spark, source)).select(
        "stn_id", "shape"
    )
    gridded_df = with_cell(points_df, F.col("shape.x"), F.col("shape.y"))
    sorted_df = range_partition_and_sort(
        gridded_df.withColumn("place", z_order_index()), ["place"]
    ).drop("place")
    with Store(spark, target).publish(STATION_GRID_DATASET) as release:
        stored_df = release.write(
            STATION_GRID_DATASET, sorted_df, DATA_SKIPPING_OPTIONS
        )
    return stored_df.select("stn_id", "shape.x", "shape.y", *CELL_COLUMNS)


def find_stations_in_window(
    spark: SparkSession, target: str, bbox: tuple[float, float, float, float]
) -> DataFrame:
    """Return the :func:`spatial_grid_layout` stations within ``(min_x, min_y, max_x, max_y)``."""
    return filter_by_bbox(
        Store(spark, target).read(STATION_GRID_DATASET), bbox, GRID_CELL_M
    )
