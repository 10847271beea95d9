"""Permit sites and water allocations by river basin.

Basins overlap, so a point is counted in every basin that contains it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import nullify_implausible_date
from springshed.functions.movement import snap_to_zero
from springshed.operators.polygons import join_nearby_outlines
from springshed.plans import records
from springshed.plans.layers.erp_sites import get_site_refresh
from springshed.plans.layers.specs import ERP_SITE
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.store import Store

_COMPLIANCE_FIELDS = ("review_date", "item_number", "item_type", "item_stage")


def basin_sites(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Return the published site rows within a basin and register the ``basin_sites`` temp view.

    Exemptions and forestry are excluded. The site layer is built first if the target has none.
    ``longitude`` and ``latitude`` are in metres, as consumers of the view expect. The view also
    includes ``shape`` for map clients.
    """
    view_df = basin_view(open_source(spark, source), Store(spark, target))
    view_df.createOrReplaceTempView("basin_sites")
    return view_df.drop("shape")


def basin_view(source: Source, store: Store) -> DataFrame:
    """Return the rows of :func:`basin_sites`, including the ``shape`` column."""
    sites = records.filter_basin_reviewable(
        get_site_refresh(store).published(source, store)
    )
    attributes = [
        name for name in ERP_SITE.attributes if name not in _COMPLIANCE_FIELDS
    ]
    sites_in_basins = records.build_area_index(source, "basin").join(sites)
    return sites_in_basins.selectExpr(
        "shape",
        "area_id",
        "objectid",
        *attributes,
        "shape.x AS longitude",
        "shape.y AS latitude"
    )


def basin_permit_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the sites and projects subject to basin review, by basin, rule and issue year."""
    source = open_source(spark, source)
    projects = records.filter_basin_reviewable(records.get_erp_projects(source)).select(
        "cur_id",
        "rule_code",
        F.year(nullify_implausible_date(F.col("timeline.dcsn_dt"))).alias("issue_year"),
    )
    sites = records.get_located_sites(source, source.table("proj_sites"))
    project_site_counts = (
        records.build_area_index(source, "basin")
        .join(sites)
        .groupBy("area_id", "cur_id")
        .agg(F.count_distinct("site_id").alias("sites"))
    )
    return (
        project_site_counts.join(projects, "cur_id")
        .groupBy("area_id", "rule_code", "issue_year")
        .agg(F.sum("sites").alias("sites"), F.count("*").alias("projects"))
    )


def basin_edge_sites(
    spark: SparkSession, source: SourceLike, *, within_m: float = 1000.0
) -> DataFrame:
    """Find ERP sites near a basin boundary, where a small coordinate error could change basins."""
    source = open_source(spark, source)
    sites = source.table("proj_sites").join(
        records.get_erp_projects(source), "cur_id", "left_semi"
    )
    nearby_sites = join_nearby_outlines(
        records.get_located_sites(source, sites).drop("cur_id"),
        records.get_areas_by_kind(source, "basin"),
        ["area_id"],
        within=within_m,
        size=max(within_m, records.AREA_CELL_M / 2),
    )
    flagged_sites = records.build_area_index(source, "basin").with_covered(nearby_sites)
    distance = snap_to_zero(F.col("distance")).alias("distance_m")
    return flagged_sites.select("site_id", "area_id", distance, "covered")


def basin_allocation_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum water allocations by basin, year and top-level use, at stations' original coordinates."""
    source = open_source(spark, source)
    stations = records.get_located_stations(
        source, records.original_coord_pair()
    ).select("stn_id", "shape")
    stations_in_basins = (
        records.build_area_index(source, "basin").join(stations).drop("shape")
    )
    station_totals = (
        records.with_labels(
            source, source.table("allocations"), water_use="use_lvl_1_tp_cd"
        )
        .groupBy("stn_id", "alloc_yr", "water_use")
        .agg(F.sum("alloc_qty").alias("total_gpd"))
    )
    return (
        station_totals.join(stations_in_basins, "stn_id")
        .groupBy("area_id", "alloc_yr", "water_use")
        .agg(F.sum("total_gpd").alias("total_gpd"), F.count("*").alias("stations"))
    )
