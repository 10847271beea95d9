"""Polygon coverage and station hotspot jobs on the standard map grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.district import GRID_CELL_M
from springshed.operators.graph import with_components
from springshed.operators.grid import (
    CELL_COLUMNS,
    cell_id,
    neighbouring_cell_pairs,
    with_cell,
)
from springshed.operators.joins import join_skewed
from springshed.operators.polygons import PolygonIndex
from springshed.plans import records
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.scratch import materialize


def polygon_grid_cover(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a spatial lookup table of the grid cells each basin and land project intersects."""
    return _build_basin_land_index(open_source(spark, source)).covered_cells()


def polygon_quadtree_cover(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a quadtree cover of each basin and land project, merging interior cells into blocks.

    A block at ``level`` n is 2**n cells wide, and ``cell_x`` and ``cell_y`` identify its south-west
    cell. The row count scales with a shape's perimeter rather than its area.
    """
    return _build_basin_land_index(open_source(spark, source)).covered_blocks()


def _build_basin_land_index(source: Source) -> PolygonIndex:
    basins = records.get_areas_by_kind(source, "basin").selectExpr(
        "'basin' AS layer", "area_id AS shape_id", "shape"
    )
    land_projects = source.table("land_projects").selectExpr(
        "'land' AS layer", "objectid AS shape_id", "shape"
    )
    shapes = basins.unionByName(land_projects)
    return PolygonIndex.build(shapes, ["layer", "shape_id"], GRID_CELL_M, level_step=1)


def station_hotspot_regions(
    spark: SparkSession, source: SourceLike, *, density: float = 2.0
) -> DataFrame:
    """Group adjacent dense grid cells into regions using connected components.

    A cell is dense if its station count is at least ``density`` times the mean of non-empty cells.
    """
    stations = records.get_located_stations(open_source(spark, source))
    gridded_stations = with_cell(stations, F.col("shape.x"), F.col("shape.y"))
    cell_counts = materialize(
        gridded_stations.groupBy(CELL_COLUMNS).agg(F.count("*").alias("stations"))
    )
    mean_count = cell_counts.agg(F.avg("stations")).first()[0] or 0.0
    dense_cells = cell_counts.filter(
        F.col("stations") >= density * mean_count
    ).withColumn("cell", cell_id())

    edges = neighbouring_cell_pairs(dense_cells, reach=1).selectExpr(
        "a.cell AS a", "b.cell AS b"
    )
    cells = with_components(dense_cells, "cell", edges)
    regions = cells.groupBy("component").agg(
        F.min_by("cell_x", "cell").alias("region_x"),
        F.min_by("cell_y", "cell").alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("stations").alias("region_stations"),
    )
    return join_skewed(cells, regions, ["component"]).drop("component", "cell")
