"""Measure, validate and overlay land project polygons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.functions.cleansing import all_matching_labels
from springshed.operators.clipping import compute_area_shares
from springshed.operators.overlay import (
    find_intersecting_pairs,
    find_self_intersections,
)
from springshed.operators.polygons import PolygonIndex
from springshed.plans import records
from springshed.sources.reader import SourceLike, open_source

# Conversion factors to square metres for the units used in project size estimates.
SQUARE_METRES_PER_UNIT = {
    "Acres": 4046.8564224,
    "Square Feet": 0.09290304,
    "Square Miles": 2589988.110336,
}


def land_project_measures(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each land project's area, perimeter, bounding box and estimated-to-actual ratio."""
    units = F.col("project_size_units")
    m2_per_unit = F.coalesce(
        *(F.when(units == name, m2) for name, m2 in SQUARE_METRES_PER_UNIT.items())
    )
    projects = open_source(spark, source).table("land_projects")
    projects = projects.select(
        "objectid",
        (F.col("estimated_proj_size") * m2_per_unit).alias("estimate_m2"),
        planar.drop_incomplete_vertices(F.col("shape")).alias("rings"),
    ).withColumns(
        {
            "box": planar.shape_bbox(F.col("rings")),
            "rings": F.transform("rings", planar.ring_edges),
        }
    )
    has_geometry = F.col("box.min_x").isNotNull()
    rings = F.col("rings")
    area = F.col("area_m2")
    perimeter = planar.array_sum(F.transform(F.flatten(rings), planar.edge_length))
    return projects.withColumn(
        "area_m2", F.when(has_geometry, _net_area(rings))
    ).select(
        "objectid",
        area,
        F.when(has_geometry, perimeter).alias("perimeter_m"),
        "box.*",
        F.when(area > 0, F.col("estimate_m2") / area).alias("estimate_ratio"),
    )


def _net_area(rings: Column) -> Column:
    """Compute polygon area, net of holes, from rings given as arrays of edges.

    A ring is a hole if its first vertex lies inside an odd number of other rings (even-odd rule).
    """

    def signed_area(ring: Column) -> Column:
        first_edge = F.get(ring, 0)
        is_hole = planar.has_odd_count(
            rings,
            lambda other: planar.is_strictly_inside(
                other, first_edge["x1"], first_edge["y1"]
            ),
        )
        return F.when((F.size(rings) > 1) & is_hole, -1).otherwise(
            1
        ) * planar.enclosed_area(ring)

    return planar.array_sum(F.transform(rings, signed_area))


def land_shape_defects(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find missing shapes and rings that are unclosed, have too few vertices or self-intersect."""
    projects = open_source(spark, source).table("land_projects")
    indexed_rings = F.posexplode_outer(
        planar.drop_incomplete_vertices(F.col("shape"))
    ).alias("index", "ring")
    rings = projects.select("objectid", indexed_rings).selectExpr(
        "objectid", "zeroifnull(index + 1) AS ring_no", "ring"
    )
    ring = F.col("ring")
    key_cols = ["objectid", "ring_no"]
    defect_rules = {
        "no shape": ring.isNull(),
        "not closed": F.get(ring, 0) != F.get(ring, F.size(ring) - 1),
        "too few vertices": F.array_size(F.array_distinct(ring)) < 3,
    }
    structural_defects = rings.select(
        *key_cols, F.explode(all_matching_labels(defect_rules)).alias("defect")
    )
    self_intersections = find_self_intersections(rings, key_cols).withColumn(
        "defect", F.lit("crosses itself")
    )
    return structural_defects.unionByName(self_intersections)


def stations_in_land_projects(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Spatially join each station to every land project whose polygon covers it."""
    source = open_source(spark, source)
    project_cols = ["objectid", "project_type"]
    index = PolygonIndex.build(
        source.table("land_projects"), project_cols, records.LAND_CELL_M
    )
    stations = records.get_located_stations(source).select("stn_id", "shape")
    return (
        index.stored()
        .join(stations)
        .select("stn_id", *project_cols, "shape.x", "shape.y")
    )


def land_project_overlaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find pairs of intersecting land projects and flag whether their schedules also overlap."""
    projects = open_source(spark, source).table("land_projects")
    pairs = find_intersecting_pairs(projects, "objectid", records.LAND_CELL_M)
    schedules = projects.select("objectid", "schedule_start", "schedule_end").dropna()
    for side in "ab":
        pairs = pairs.join(
            schedules.toDF(side, f"start_{side}", f"end_{side}"), side, "left"
        )
    return pairs.selectExpr(
        "a AS objectid_a",
        "b AS objectid_b",
        "start_a <= end_b AND start_b <= end_a AS same_time",
    )


def land_basin_overlay(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the share of each land project's area that lies in each river basin."""
    source = open_source(spark, source)
    basin_index = records.build_area_index(source, "basin")
    return compute_area_shares(source.table("land_projects"), "objectid", basin_index)
