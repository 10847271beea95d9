"""Well permit movement reports. Each permit is counted once, even if it has multiple layer rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from springshed.functions.coordinates import Pair, coalesce_by_point
from springshed.functions.movement import (
    compass_sector,
    distance,
    has_moved,
    move_status,
)
from springshed.operators.locate import with_point
from springshed.operators.polygons import PolygonIndex
from springshed.operators.statistics import exact_medians, top_n_per_group
from springshed.plans import records
from springshed.sources.reader import Source, SourceLike, open_source


def find_moved_permits(source: Source) -> DataFrame:
    """Return active permits whose ``old`` and ``new`` points differ, with the ``distance_m`` moved."""
    old_point, new_point = F.col("old"), F.col("new")
    permits = records.get_permit_points(source).filter(has_moved(old_point, new_point))
    return permits.withColumn("distance_m", distance(old_point, new_point))


def diagnostic_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count permits by county and movement status; a null in either marks a subtotal."""
    source = open_source(spark, source)
    old_point, new_point = F.col("old"), F.col("new")
    permits = records.with_county(
        source, records.get_permit_points(source), "cnty_id", "county"
    )
    permit_statuses = permits.select(
        F.coalesce("county", F.lit("Unknown")).alias("county"),
        move_status(old_point, new_point).alias("move_status"),
        records.current_coord_pair().is_salvageable().alias("salvageable"),
        F.when(has_moved(old_point, new_point), distance(old_point, new_point)).alias(
            "distance_m"
        ),
    )
    return permit_statuses.cube("county", "move_status").agg(
        F.count("*").alias("permits"),
        F.count_if("salvageable").alias("salvageable"),
        F.avg("distance_m").alias("mean_distance_m"),
        F.max("distance_m").alias("max_distance_m"),
    )


def largest_moves_per_county(
    spark: SparkSession, source: SourceLike, *, count: int = 10
) -> DataFrame:
    """List the permits that moved farthest in each county, for manual review."""
    moves = find_moved_permits(open_source(spark, source)).selectExpr(
        "cnty_id", "cur_id", "full_app_no AS permit_number", "distance_m"
    )
    top_moves = top_n_per_group(
        moves, ["cnty_id"], [F.desc("distance_m"), "cur_id"], count
    )
    return top_moves.select(
        "cnty_id", "position", "cur_id", "permit_number", "distance_m"
    )


def move_direction_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile moves by format change and compass sector; a datum mismatch skews towards one sector."""
    moves = find_moved_permits(open_source(spark, source)).select(
        "old_format",
        F.col("format").alias("new_format"),
        compass_sector(F.col("old"), F.col("new")).alias("sector"),
        "distance_m",
    )
    format_columns = ["old_format", "new_format"]
    return exact_medians(moves, [*format_columns, "sector"], "distance_m").select(
        *format_columns,
        "sector",
        F.col("size").alias("permits"),
        (F.col("size") / F.sum("size").over(Window.partitionBy(format_columns))).alias(
            "share"
        ),
        F.col("median").alias("median_distance_m"),
    )


def moves_across_boundaries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the counties and basins that each permit entered or left when it moved."""
    source = open_source(spark, source)
    area_columns = ["area_id", "kind", "area_nm"]
    area_index = PolygonIndex.build(
        source.table("areas"), area_columns, records.AREA_CELL_M
    ).stored()
    endpoints = (
        records.get_permit_points(source)
        .filter(F.col("old") != F.col("new"))
        .selectExpr("cur_id", "stack(2, 1, new, -1, old) AS (direction, shape)")
    )
    net_changes = (
        area_index.join(endpoints)
        .groupBy("cur_id", *area_columns)
        .agg(F.sum("direction").alias("balance"))
    )
    return net_changes.filter("balance != 0").selectExpr(
        "cur_id", *area_columns, "IF(balance > 0, 'entered', 'left') AS change"
    )


def best_available_permit_point(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the best available point for each permit, along with its origin.

    Fallback order: the permit's own station, that station with an inferred format, its other station
    with the lowest ID that has a point, then the application. Only the selected pair is projected.
    """
    source = open_source(spark, source)
    station_pair = records.current_coord_pair()
    locatable_stations = records.read_with_coord_format(source, "stations").filter(
        station_pair.has_point()
    )
    station_columns = ("stn_id", "crdnt_cd", "long_no", "lat_no")
    lowest_id_stations = (
        source.table("proj_stations")
        .join(locatable_stations, "stn_id")
        .groupBy("cur_id")
        .agg(
            *(
                F.min_by(name, "stn_id").alias(f"other_{name}")
                for name in station_columns
            )
        )
    )
    fallbacks = records.with_labels(
        source, lowest_id_stations, other_format="other_crdnt_cd"
    )
    fallback_pair = Pair.of("other_long_no", "other_lat_no", "other_format")
    candidates_by_origin = {
        "station": (F.col("stn_id"), station_pair),
        "salvaged": (
            F.col("stn_id"),
            replace(station_pair, format=station_pair.inferred_format()),
        ),
        "other station": (F.col("other_stn_id"), fallback_pair),
        "application": (F.lit(None).cast("bigint"), records.application_coord_pair()),
    }
    candidates = [
        F.struct(
            F.lit(origin).alias("origin"), station_id.alias("stn_id"), *pair.fields()
        )
        for origin, (station_id, pair) in candidates_by_origin.items()
    ]
    best_pairs = (
        records.get_active_permits(source)
        .join(fallbacks, "cur_id", "left")
        .select("cur_id", coalesce_by_point(candidates).alias("best"))
    )
    return with_point(best_pairs, Pair.inside(F.col("best"))).selectExpr(
        "cur_id",
        "coalesce(best.origin, 'none') AS origin",
        "best.stn_id",
        "shape.x",
        "shape.y",
    )
