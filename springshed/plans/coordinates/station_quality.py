"""Per-station coordinate validation and repair."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import station_method
from springshed.functions.coordinates import (
    Pair,
    coalesce_by_point,
    pair_status,
    shape_status,
)
from springshed.functions.movement import move_bearing, move_distance, move_status
from springshed.operators.locate import with_point
from springshed.plans import records
from springshed.sources.reader import Source, SourceLike, open_source


def lost_station_coordinates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find stations with a known format code where an originally non-zero ordinate is now null."""
    source = open_source(spark, source)
    labels = source.lookup("code_dict").selectExpr("tp_id AS crdnt_cd", "tp_dsc")
    is_lost = (
        "(long_no IS NULL AND org_long_no != 0) OR (lat_no IS NULL AND org_lat_no != 0)"
    )
    stations = source.table("stations").filter(is_lost).join(labels, "crdnt_cd")
    return stations.select(
        "stn_id", "long_no", "org_long_no", "lat_no", "org_lat_no", "tp_dsc"
    )


def station_coordinate_status(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Validate the format and both ordinates of each station's current and original coordinates."""
    pairs = records.read_with_coord_format(
        open_source(spark, source), "stations"
    ).selectExpr(
        "stn_id",
        "stack(2, 'current', long_no, lat_no, 'original', org_long_no, org_lat_no) AS (pair, x, y)",
        "format",
    )
    pair = Pair.of("x", "y")
    statuses = pairs.withColumns(
        {
            "status_format": pair.format_status(),
            "status_longitude": pair.ordinate_status("x"),
            "status_latitude": pair.ordinate_status("y"),
        }
    )
    summary_cols = {
        "status_pair": pair_status(F.col("status_longitude"), F.col("status_latitude")),
        "status_shape": shape_status(pair.route()),
    }
    return statuses.withColumns(summary_cols).drop("x", "y")


def station_format_salvage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Infer the missing format of complete station coordinate pairs and build their points."""
    pair = records.current_coord_pair()
    candidates = (
        records.read_with_coord_format(open_source(spark, source), "stations")
        .filter(pair.format.isNull() & pair.is_complete())
        .withColumn("inferred_format", pair.inferred_format())
    )
    inferred_pair = replace(pair, format=F.col("inferred_format"))
    return with_point(
        candidates, inferred_pair, degrees=("longitude", "latitude")
    ).select(
        "stn_id",
        "inferred_format",
        shape_status(F.col("shape")).alias("status_shape"),
        "shape.x",
        "shape.y",
        "longitude",
        "latitude",
    )


def build_repair_candidates(pair: Pair) -> dict[str, Pair]:
    """Return a corrected pair for each common data entry error, most likely first."""
    return {
        "swap": replace(pair, x=pair.y, y=pair.x),
        "negate longitude": replace(pair, x=-pair.x),
        "negate latitude": replace(pair, y=-pair.y),
        "negate both": replace(pair, x=-pair.x, y=-pair.y),
        "longitude times 10": replace(pair, x=pair.x * 10),
        "latitude times 10": replace(pair, y=pair.y * 10),
        "longitude over 10": replace(pair, x=pair.x / 10),
        "latitude over 10": replace(pair, y=pair.y / 10),
        "other format": replace(pair, format=pair.fitting_format()),
    }


def coordinate_fault_repair(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Suggest the first single repair that gives each out-of-bounds station a valid point."""
    pair = records.current_coord_pair()
    out_of_bounds = records.read_with_coord_format(
        open_source(spark, source), "stations"
    ).filter(pair.has_known_format() & pair.is_complete() & ~pair.has_point())
    candidates = [
        F.struct(F.lit(name).alias("repair"), *repaired.fields())
        for name, repaired in build_repair_candidates(pair).items()
    ]
    best_repairs = out_of_bounds.select(
        "stn_id", coalesce_by_point(candidates).alias("best")
    )
    return with_point(best_repairs, Pair.inside(F.col("best"))).selectExpr(
        "stn_id", "coalesce(best.repair, 'none') AS repair", "shape.x", "shape.y"
    )


def original_and_current_points(source: Source) -> DataFrame:
    """Return all stations with their original point as ``old`` and current point as ``new``."""
    stations = with_point(
        records.read_with_coord_format(source, "stations"),
        records.original_coord_pair(),
        "old",
    )
    return with_point(stations, records.current_coord_pair(), "new")


def station_moves(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the distance and bearing from each station's original point to its current one."""
    old, new = F.col("old"), F.col("new")
    return original_and_current_points(open_source(spark, source)).select(
        "stn_id",
        move_status(old, new).alias("status"),
        move_distance(old, new).alias("distance_m"),
        move_bearing(old, new).alias("bearing"),
    )


def approx_move_quantiles(
    spark: SparkSession, source: SourceLike, *, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of station move distances per location method."""
    source = open_source(spark, source)
    stations = records.with_labels(
        source, original_and_current_points(source), method="mthd_dtrmn_cd"
    )
    moves = stations.select(
        station_method(F.col("method")).alias("location_method"),
        move_distance(F.col("old"), F.col("new")).alias("distance_m"),
    ).filter("distance_m > 0")
    quantiles = F.percentile_approx(
        "distance_m", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        moves.groupBy("location_method")
        .agg(F.count("*").alias("moved"), quantiles.alias("q"))
        .selectExpr(
            "location_method",
            "moved",
            "q[0] AS p50_m",
            "q[1] AS p90_m",
            "q[2] AS p99_m",
        )
    )
