"""GeoJSON export for map clients that support neither Parquet nor projected coordinates."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators import geojson
from springshed.operators.joins import union_all
from springshed.plans.audit.diagnostics import (
    MOVEMENT_LINES_DATASET,
    movement_lines_layer,
)
from springshed.plans.land import migration
from springshed.plans.layers.well_inventory import WELL_INVENTORY_REFRESH
from springshed.plans.spatial.basins import basin_view
from springshed.session import map_concurrently
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.store import Store

EXPORT_DATASET = "geojson"

# Number of array levels enclosing each position in a geometry's coordinates.
_NESTING_DEPTH = {geojson.POINT: 0, geojson.LINE: 1, geojson.POLYGONS: 3}


class ExportSpec(NamedTuple):
    """Export settings for a layer: its reader, row key columns, and record id and label columns."""

    rows: Callable[[Source, Store], DataFrame]
    key: Sequence[str]
    record_id: str
    label: str


def _make_dataset_reader(
    job: Callable, dataset: str
) -> Callable[[Source, Store], DataFrame]:
    def read_or_build(source: Source, store: Store) -> DataFrame:
        if store.current(dataset) is None:
            job(source.spark, source, store.root.path)
        return store.read(dataset)

    return read_or_build


STANDARD_EXPORTS = {
    "basin_sites": ExportSpec(
        basin_view, ["objectid", "area_id"], "site_id", "project_name"
    ),
    "well_inventory_refresh": ExportSpec(
        WELL_INVENTORY_REFRESH.published, ["objectid"], "inv_id", "well_name"
    ),
    "movement_lines_layer": ExportSpec(
        _make_dataset_reader(movement_lines_layer, MOVEMENT_LINES_DATASET),
        ["row_id"],
        "stn_id",
        "permit_number",
    ),
    "land_projects_migration": ExportSpec(
        _make_dataset_reader(migration.land_projects_migration, migration.LAYER_NAME),
        ["source_objectid"],
        "source_objectid",
        "name",
    ),
}


def map_layers_export(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish basin sites, the well inventory, movement lines and land projects as GeoJSON.

    Each layer is written to a folder of newline-delimited features. Layers missing from the target
    are built first. The returned feature summary is read back from the files, so it reflects what
    clients will receive.
    """
    source, store = open_source(spark, source), Store(spark, target)
    with store.publish(EXPORT_DATASET) as release:

        def export_and_summarize(name: str) -> DataFrame:
            spec = STANDARD_EXPORTS[name]
            path = (release.folder / name).path
            layer_df = spec.rows(source, store)
            export_layer(layer_df, spec.key, path)
            summary_df = _read_export(
                spark, path, spec, geojson.infer_geometry_type(layer_df)
            )
            return summary_df.select(F.lit(name).alias("layer"), "*")

        return union_all(
            map_concurrently(spark, export_and_summarize, STANDARD_EXPORTS)
        )


def export_layer(df: DataFrame, key: Sequence[str], path: str) -> None:
    """Write a layer with a ``shape`` column and unique ``key`` to a new folder as GeoJSON."""
    geojson.to_features(df, key).write.text(path)


def _read_export(
    spark: SparkSession, path: str, spec: ExportSpec, geometry_type: str
) -> DataFrame:
    coordinates_type = "array<double>"
    polygons = F.col("geometry.coordinates")
    for level in range(_NESTING_DEPTH[geojson.POLYGONS]):
        if level < _NESTING_DEPTH[geometry_type]:
            coordinates_type = f"array<{coordinates_type}>"
        else:
            polygons = F.array(polygons)
    schema = f"""geometry struct<type: string, coordinates: {coordinates_type}>,
                 properties struct<{spec.record_id}: bigint, {spec.label}: string>"""
    positions = F.flatten(F.flatten(polygons))
    longitudes = F.transform(positions, lambda position: position[0])
    latitudes = F.transform(positions, lambda position: position[1])
    n_outer_rings = F.when(
        F.col("geometry.type") == geojson.POLYGONS, F.array_size(polygons)
    )
    return spark.read.json(path, schema, mode="FAILFAST").select(
        F.col("properties")[spec.record_id].alias("record_id"),
        F.col("properties")[spec.label].alias("label"),
        F.col("geometry.type").alias("geometry_type"),
        n_outer_rings.alias("outer_rings"),
        (F.array_size(F.flatten(polygons)) - n_outer_rings).alias("holes"),
        F.array_min(longitudes).alias("west"),
        F.array_min(latitudes).alias("south"),
        F.array_max(longitudes).alias("east"),
        F.array_max(latitudes).alias("north"),
    )
