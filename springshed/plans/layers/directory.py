"""Directory of wells in the published layers, aggregated by well tag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators.joins import join_skewed, union_all
from springshed.plans.layers.reg_stations import REG_STATION_REFRESH
from springshed.plans.layers.well_inventory import WELL_INVENTORY_REFRESH
from springshed.plans.layers.well_permits import WELL_PERMITS_REFRESH
from springshed.session import map_concurrently
from springshed.sources.layout import DATA_SKIPPING_OPTIONS, range_partition_and_sort
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Store

DIRECTORY_DATASET = "well_tag_directory"


def well_tag_directory(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish a per-tag summary of the station, permit and inventory layers, sorted by well tag.

    Multiple stations or a large bounding box indicate a shared or mislocated tag. Layers missing
    from the target are built first.
    """
    source, store = open_source(spark, source), Store(spark, target)
    specs = (REG_STATION_REFRESH, WELL_PERMITS_REFRESH, WELL_INVENTORY_REFRESH)
    layer_dfs = map_concurrently(
        spark, lambda spec: spec.published(source, store), specs
    )
    entries_df = build_directory_entries(*layer_dfs)
    with store.publish(DIRECTORY_DATASET) as release:
        return release.write(
            DIRECTORY_DATASET,
            range_partition_and_sort(entries_df, ["fluwid"]),
            DATA_SKIPPING_OPTIONS,
        )


def build_directory_entries(
    stations_df: DataFrame, permits_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Build one row per station or permit ``fluwid``, joining the inventory through stations."""
    bbox_exprs = [
        f"shape.{axis} AS {bound}_{axis}" for bound in ("min", "max") for axis in "xy"
    ]
    inventory_stats = inventory_df.selectExpr("inv_id", *bbox_exprs).groupBy("inv_id")
    inventory_stats = inventory_stats.agg(
        F.count("*").alias("inventory_rows"), *_min_max_aggregates()
    )
    tag_mapping_df = stations_df.select("fluwid", "inv_id").dropna().distinct()
    fact_dfs = (
        stations_df.selectExpr("fluwid", "station_id", "project_number", *bbox_exprs),
        permits_df.selectExpr(
            "fluwid",
            "string(stn_id) AS station_id",
            "permit_number",
            "completion_date",
            *bbox_exprs,
        ),
        join_skewed(tag_mapping_df, inventory_stats, ["inv_id"]),
    )
    by_tag = union_all(fact_dfs, fill=True).dropna(subset="fluwid").groupBy("fluwid")
    return by_tag.agg(
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("project_number").alias("project_numbers"),
        F.count_distinct("permit_number").alias("permit_numbers"),
        F.max("completion_date").alias("last_completion"),
        F.zeroifnull(F.sum("inventory_rows")).alias("inventory_rows"),
        *_min_max_aggregates(),
    )


def _min_max_aggregates() -> list[Column]:
    bbox_columns = [f"{bound}_{axis}" for bound in ("min", "max") for axis in "xy"]
    return [F.expr(f"{name[:3]}({name}) AS {name}") for name in bbox_columns]
