"""Geodesic lines and basin crossings for moved well permits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from springshed.district import DISTRICT
from springshed.functions import planar
from springshed.functions.movement import SAME_POINT_TOLERANCE_M, has_moved
from springshed.operators.clipping import clip_lines
from springshed.operators.geodesics import (
    Position,
    with_distance_and_azimuth,
    with_destination,
)
from springshed.operators.joins import estimate_task_count
from springshed.operators.locate import with_point
from springshed.operators.projection import to_metres
from springshed.plans import records
from springshed.plans.audit.moves import find_moved_permits
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.scratch import materialize
from springshed.sources.store import Store

GEODESIC_LINES_DATASET = "well_permit_geodesics"
MAX_SEGMENT_LENGTH_M = 1000.0

_ENDPOINT_NAMES = ("old", "new")


def geodesic_move_lines(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    max_part_m: float = MAX_SEGMENT_LENGTH_M,
) -> DataFrame:
    """Publish a densified geodesic line for each moved well permit, and return its vertices.

    A straight line in the projection is not a geodesic, and grid north is not true north. The layer
    has one row per permit, with the geodesic's ``length_m``, its ``azimuth`` at the old point and a
    ``shape`` of equally spaced vertices, at most ``max_part_m`` apart, in metres and in degrees.
    """
    if not max_part_m > 0:
        raise ValueError("max_part_m must be positive")
    source = open_source(spark, source)
    source.check(["projects", "proj_stations", "stations", "code_dict"])
    with Store(spark, target).publish(GEODESIC_LINES_DATASET) as release:
        layer = release.write(
            GEODESIC_LINES_DATASET, build_geodesic_lines(source, max_part_m)
        )
    geodesic_columns = ("length_m", "azimuth")
    vertices = layer.select("*", F.posexplode("shape").alias("vertex_no", "vertex"))
    return vertices.select(
        "cur_id", "vertex_no", "permit_number", "vertex.*", *geodesic_columns
    )


def build_geodesic_lines(source: Source, max_part_m: float) -> DataFrame:
    """Build the geodesic layer rows, repartitioning permits before exploding them into vertices."""
    old_position, new_position = (
        Position(F.col(f"{endpoint}_longitude"), F.col(f"{endpoint}_latitude"))
        for endpoint in _ENDPOINT_NAMES
    )
    permits = records.get_active_permits(source).withColumnRenamed(
        "full_app_no", "permit_number"
    )
    for endpoint, pair in zip(
        _ENDPOINT_NAMES,
        (records.application_coord_pair(), records.current_coord_pair()),
    ):
        permits = with_point(
            permits,
            pair,
            endpoint,
            degrees=(f"{endpoint}_longitude", f"{endpoint}_latitude"),
        )
    moved_permits = permits.filter(has_moved(*map(F.col, _ENDPOINT_NAMES)))
    geodesics = with_distance_and_azimuth(
        moved_permits.select("cur_id", "permit_number", *old_position, *new_position),
        old_position,
        new_position,
    )
    geodesics = materialize(
        geodesics.withColumn("parts", F.ceil(F.col("length_m") / max_part_m))
    )

    num_partitions = estimate_task_count(
        source.spark, geodesics.agg(F.sum("parts")).first()[0] or 0
    )
    vertices = geodesics.repartition(num_partitions, "cur_id").selectExpr(
        "*", "explode(sequence(0, parts)) AS vertex_no"
    )
    offset_m = F.col("length_m") * F.col("vertex_no") / F.col("parts")
    vertices = with_destination(vertices, old_position, F.col("azimuth"), offset_m)
    vertices = to_metres(vertices, F.col("longitude"), F.col("latitude"))
    vertex = F.struct("x", "y", "longitude", "latitude").alias("vertex")
    shape = F.sort_array(F.collect_list(F.struct("vertex_no", vertex)))["vertex"]
    vertices_by_permit = vertices.groupBy(
        "cur_id", "permit_number", "length_m", "azimuth"
    )
    return vertices_by_permit.agg(shape.alias("shape")).withColumn(
        "srid", F.lit(DISTRICT.srid)
    )


def move_basin_crossings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Clip each moved well permit's line to the basins; return each segment's entry, exit and length.

    The line runs straight from the old point to the new point in projected coordinates. It can cross
    a basin even if both endpoints are outside, and a hole or concavity in the polygon splits it into
    separate segments.
    """
    source = open_source(spark, source)
    line_expr = (
        "named_struct('x1', old.x, 'y1', old.y, 'x2', new.x, 'y2', new.y) AS line"
    )
    lines = materialize(find_moved_permits(source).selectExpr("cur_id", line_expr))
    segments = clip_lines(lines, ["cur_id"], records.build_area_index(source, "basin"))
    segments = segments.withColumn("length_m", F.expr("exit_m - entry_m"))
    segment_no = F.row_number().over(
        Window.partitionBy("cur_id", "area_id").orderBy("entry_m")
    )
    endpoint_columns = [
        planar.interpolate_point(F.col("line"), F.col(f"{endpoint}_m"))[axis].alias(
            f"{endpoint}_{axis}"
        )
        for endpoint in ("entry", "exit")
        for axis in "xy"
    ]
    return segments.filter(F.col("length_m") >= SAME_POINT_TOLERANCE_M).select(
        "cur_id",
        "area_id",
        segment_no.alias("stretch_no"),
        "entry_m",
        "exit_m",
        "length_m",
        *endpoint_columns,
    )
