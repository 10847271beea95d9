"""Yearly allocation totals by use and by project."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from springshed.plans import records
from springshed.plans.allocations.averages import USE_CODE_COLUMNS, WITHDRAWAL_KEY
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Store

UNSPECIFIED = "Unspecified"

SKETCH_DATASET = "station_count_sketches"

# Each HyperLogLog sketch has 2 ** 14 buckets: at most 16 kB, with a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def water_use_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up yearly allocations over the four use levels; ``depth`` is the number of levels grouped.

    A plain rollup with a distinct count would shuffle every row five times. Instead, each of a
    station's uses is tagged with the first depth at which it differs from the previous use, and
    counts as a new station from that depth down. This makes the distinct counts additive, so they
    can be pre-aggregated and the rollup runs on few rows.
    """
    source = open_source(spark, source)
    levels = [f"level_{depth}" for depth in range(1, len(USE_CODE_COLUMNS) + 1)]
    station_totals = (
        source.table("allocations")
        .groupBy("stn_id", "alloc_yr", *USE_CODE_COLUMNS)
        .agg(F.sum("alloc_qty").alias("total_gpd"))
    )
    labelled = records.with_labels(
        source, station_totals, **dict(zip(levels, USE_CODE_COLUMNS))
    )

    window = Window.partitionBy("stn_id", "alloc_yr").orderBy(levels)
    first_diff_depth = F.when(F.lag(levels[0]).over(window).isNull(), 0)
    for depth, level in enumerate(levels, start=1):
        first_diff_depth = first_diff_depth.when(
            F.lag(level).over(window) != F.col(level), depth
        )
    leaf_totals = (
        labelled.fillna(UNSPECIFIED, levels)
        .withColumn("new_from", first_diff_depth)
        .groupBy("alloc_yr", *levels, "new_from")
        .agg(F.sum("total_gpd").alias("total_gpd"), F.count("stn_id").alias("stations"))
    )

    depth = F.col("depth")
    grouping_columns = [
        F.when(depth >= n, F.col(level)).alias(level)
        for n, level in enumerate(levels, 1)
    ]
    new_stations = F.when(F.col("new_from") <= depth, F.col("stations")).otherwise(0)
    return (
        leaf_totals.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
        )
        .groupBy("alloc_yr", depth, *grouping_columns)
        .agg(
            F.sum("total_gpd").alias("total_gpd"), F.sum(new_stations).alias("stations")
        )
    )


def over_allocated_projects(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the years in which a project's total station allocation exceeds its permit limit."""
    source = open_source(spark, source)
    limits = source.table("projects").selectExpr(
        "cur_id", "prmt_wtr_alloc_qty AS permitted_gpd"
    )
    project_stations = (
        source.table("proj_stations").select("cur_id", *WITHDRAWAL_KEY).distinct()
    )
    stations_with_limits = project_stations.join(
        limits.filter("permitted_gpd IS NOT NULL"), "cur_id"
    )
    totals = (
        source.table("allocations")
        .filter("alloc_yr IS NOT NULL AND alloc_qty IS NOT NULL")
        .groupBy(*WITHDRAWAL_KEY, "alloc_yr")
        .agg(F.sum("alloc_qty").alias("amount"))
        .join(stations_with_limits, list(WITHDRAWAL_KEY))
        .groupBy("cur_id", "alloc_yr", "permitted_gpd")
        .agg(
            F.sum("amount").alias("allocated_gpd"),
            F.count_distinct("stn_id").alias("stations"),
        )
    )
    return totals.filter("allocated_gpd > permitted_gpd").selectExpr(
        "cur_id",
        "alloc_yr",
        "allocated_gpd",
        "permitted_gpd",
        "allocated_gpd - permitted_gpd AS excess_gpd",
        "stations",
    )


def approx_station_counts(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Estimate distinct stations with allocations, by year and use; a null marks a subtotal.

    Publishes one mergeable HLL sketch per year and use, so :func:`estimate_station_counts` can
    query any year range without rescanning the allocations.
    """
    source = open_source(spark, source)
    allocations = source.table("allocations").filter(
        "stn_id IS NOT NULL AND alloc_yr IS NOT NULL"
    )
    sketch = F.hll_sketch_agg("stn_id", SKETCH_LG_CONFIG_K)
    sketches = (
        records.with_labels(source, allocations, water_use=USE_CODE_COLUMNS[0])
        .fillna(UNSPECIFIED, ["water_use"])
        .groupBy("alloc_yr", "water_use")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )
    with Store(spark, target).publish(SKETCH_DATASET) as release:
        published_sketches = release.write(SKETCH_DATASET, sketches)
    return _aggregate_estimates(published_sketches.cube("alloc_yr", "water_use"))


def estimate_station_counts(
    spark: SparkSession, target: str, start_year: int, end_year: int
) -> DataFrame:
    """Estimate distinct stations per use over an inclusive year range, using the published sketches."""
    sketches = (
        Store(spark, target)
        .read(SKETCH_DATASET)
        .filter(F.col("alloc_yr").between(start_year, end_year))
    )
    return _aggregate_estimates(sketches.rollup("water_use"))


def _aggregate_estimates(grouped: GroupedData) -> DataFrame:
    station_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return grouped.agg(
        F.sum("row_count").alias("row_count"), station_count.alias("stations")
    )
