"""Sample stations for field checks and cluster them into inspection zones."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.movement import SAME_POINT_TOLERANCE_M
from springshed.operators.joins import join_null_safe
from springshed.operators.statistics import top_n_per_group
from springshed.plans import records
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.scratch import materialize
from springshed.sources.store import Store

ZONE_CENTROIDS_DATASET = "inspection_zone_centres"

# Grid cells per side of each initial zone. K-means first runs on the mean points of these cells.
SUMMARY_CELLS = 32

# Convergence threshold: minimum relative reduction in the sum of squared distances per iteration.
MIN_IMPROVEMENT = 0.01

Centroid = tuple[float, float]


def field_check_sample(
    spark: SparkSession, source: SourceLike, *, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of stations, stratified by county and ``has_point``.

    Stations are ranked by a hash of their id, so the sample does not depend on row order.
    ``weight`` is the sampling weight: the number of stations each sampled row represents.
    """
    stratum_cols = ["cnty_id", "has_point"]
    stations = records.read_with_coord_format(
        open_source(spark, source), "stations"
    ).select(
        "stn_id", "cnty_id", records.current_coord_pair().has_point().alias("has_point")
    )
    id_hash = F.xxhash64(F.lit(seed), "stn_id")
    sampled = top_n_per_group(stations, stratum_cols, [id_hash, "stn_id"], per_stratum)
    stratum_sizes = stations.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return join_null_safe(sampled, stratum_sizes, stratum_cols).select(
        "stn_id", *stratum_cols, "stratum_size", weight.alias("weight")
    )


def inspection_zones(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    columns: int = 6,
    rows: int = 4,
) -> DataFrame:
    """Cluster all located stations into compact zones with k-means and publish the centroids.

    Zones are initialised from a ``columns`` by ``rows`` grid and are never less compact than it.
    """
    stations = records.get_located_stations(open_source(spark, source))
    points = materialize(stations.select("stn_id", "shape.x", "shape.y"))
    centroids = fit_centroids(points, columns, rows)
    with Store(spark, target).publish(ZONE_CENTROIDS_DATASET) as release:
        release.write(ZONE_CENTROIDS_DATASET, spark.tvf.inline(_zone_array(centroids)))
    return assign_zones(points, centroids)


def load_centroids(spark: SparkSession, target: str) -> list[Centroid]:
    """Load the centroids published by :func:`inspection_zones`, for assigning new stations."""
    rows = Store(spark, target).read(ZONE_CENTROIDS_DATASET).collect()
    return [(row.centre_x, row.centre_y) for row in sorted(rows)]


def assign_zones(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the ``zone`` and coordinates of the centroid nearest to each ``x``, ``y``."""
    squared_distances_sql = ", ".join(
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for x, y in centroids
    )
    nearest_zone = F.array_position("squares", F.array_min("squares")).cast("int")
    return (
        points.withColumn(
            "squares", F.expr(f"array({squared_distances_sql})").cast("array<double>")
        )
        .withColumn("nearest", F.get(_zone_array(centroids), nearest_zone - 1))
        .select(*points.columns, "nearest.*")
    )


def fit_centroids(points: DataFrame, columns: int, rows: int) -> list[Centroid]:
    """Fit ``columns * rows`` non-empty k-means clusters, or fewer if there are too few points.

    Most iterations run on the weighted means of a fixed number of grid cells. The full dataset
    usually needs only one more pass to confirm convergence.
    """
    min_x, max_x, min_y, max_y = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if min_x is None:
        return []

    def bucketize(axis: str, low: float, high: float, num_buckets: int) -> Column:
        bucket = F.floor((F.col(axis) - low) / ((high - low) or 1.0) * num_buckets)
        return F.least(bucket, F.lit(num_buckets - 1)).alias(f"cell_{axis}")

    cell_cols = (
        bucketize("x", min_x, max_x, columns * SUMMARY_CELLS),
        bucketize("y", min_y, max_y, rows * SUMMARY_CELLS),
    )
    points = points.withColumn("weight", F.lit(1))
    cells = materialize(points.groupBy(*cell_cols).agg(*_weighted_mean()))
    initial_zones = cells.groupBy(
        *(F.floor(F.col(f"cell_{axis}") / SUMMARY_CELLS) for axis in "xy")
    )
    centroids = [
        (zone.x, zone.y)
        for zone in sorted(initial_zones.agg(*_weighted_mean()).collect())
    ]
    for df in (cells, points):
        centroids = _refine_centroids(df, centroids, columns * rows)
    return centroids


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Run Lloyd's algorithm, splitting the highest-cost zones while there are fewer than ``k``."""
    squared_distance = F.expr("pow(x - centre_x, 2) + pow(y - centre_y, 2)")
    while True:
        zones = (
            assign_zones(points, centroids)
            .groupBy("zone")
            .agg(
                *_weighted_mean(),
                F.sum(squared_distance * F.col("weight")).alias("cost"),
                F.max_by("x", squared_distance).alias("far_x"),
                F.max_by("y", squared_distance).alias("far_y"),
                F.expr("min(x) < max(x) OR min(y) < max(y)").alias("divisible"),
            )
            .collect()
        )
        split_candidates = sorted(
            (zone for zone in zones if zone.divisible), key=lambda zone: -zone.cost
        )
        new_centroids = [
            (zone.far_x, zone.far_y) for zone in split_candidates[: k - len(zones)]
        ]
        improvement = sum(
            z.weight * math.dist((z.x, z.y), centroids[z.zone - 1]) ** 2 for z in zones
        )
        tolerance = sum(
            MIN_IMPROVEMENT * zone.cost + zone.weight * SAME_POINT_TOLERANCE_M**2
            for zone in zones
        )
        if (
            not new_centroids
            and improvement <= tolerance
            and len(zones) == len(centroids)
        ):
            return centroids
        centroids = [(zone.x, zone.y) for zone in sorted(zones)] + new_centroids


def _weighted_mean() -> list[Column]:
    """Return aggregates for the weighted mean ``x`` and ``y`` and the total ``weight``.

    Means are clamped to the group's range to guard against floating-point error.
    """
    total_weight = F.sum("weight")

    def clamped_mean(axis: str) -> Column:
        mean = F.sum(F.col(axis) * F.col("weight")) / total_weight
        return F.least(F.greatest(mean, F.min(axis)), F.max(axis)).alias(axis)

    return [clamped_mean("x"), clamped_mean("y"), total_weight.alias("weight")]


def _zone_array(centroids: list[Centroid]) -> Column:
    zones_sql = ", ".join(
        f"({zone}, {x!r}D, {y!r}D)" for zone, (x, y) in enumerate(centroids, start=1)
    )
    schema = "zone int, centre_x double, centre_y double"
    return F.expr(f"array({zones_sql})").cast(f"array<struct<{schema}>>")
