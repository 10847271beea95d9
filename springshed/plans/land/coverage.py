"""Land project coverage: footprints, overlaps and parts outside management areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators.clipping import erase_shapes
from springshed.operators.dissolve import dissolve, dissolve_by_coverage_depth
from springshed.operators.mosaic import build_mosaic
from springshed.operators.polygons import PolygonIndex
from springshed.plans.records import AREA_CELL_M
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Store

FOOTPRINT_DATASET = "land_footprint"
LATEST_DATASET = "land_latest"
OVERLAP_DATASET = "land_overlap"
UNMANAGED_DATASET = "land_unmanaged"

# Overlaps below this area in square metres are slivers caused by rounding along shared boundaries.
SLIVER_THRESHOLD_M2 = 1e-3


def land_footprints(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    by: Sequence[str] = ("tract",),
    sheet_m: float = 2000.0,
) -> DataFrame:
    """Dissolve land projects by tract, publish the footprints and return their area per map sheet.

    Projects overlap, so summing their areas overstates the land worked on. Dissolving avoids this
    double counting. Use ``by`` to group by project columns other than the tract.
    """
    projects = open_source(spark, source).table("land_projects")
    with Store(spark, target).publish(FOOTPRINT_DATASET) as release:
        footprints = release.write(
            FOOTPRINT_DATASET, dissolve(projects, "objectid", by, sheet_m)
        )
    return footprints.withColumn("area_m2", _area()).drop("shape")


def land_overlap_ground(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    by: Sequence[str] = (),
    up_to: int = 4,
    sheet_m: float = 2000.0,
) -> DataFrame:
    """Publish the areas covered by at least 2, 3, ..., ``up_to`` land projects, per map sheet.

    This shows where work was repeated or entered more than once. A thousand coincident projects
    form half a million overlapping pairs, but by default only three shapes here. With ``by`` (e.g.
    project type), overlaps are only counted among projects with equal values in those columns.
    """
    projects = open_source(spark, source).table("land_projects")
    coverage = dissolve_by_coverage_depth(
        projects, "objectid", by, sheet_m, up_to
    ).filter("at_least > 1")
    overlaps = coverage.withColumn("area_m2", _area()).filter(
        F.col("area_m2") >= SLIVER_THRESHOLD_M2
    )
    with Store(spark, target).publish(OVERLAP_DATASET) as release:
        layer = release.write(OVERLAP_DATASET, overlaps)
    return layer.drop("shape")


def land_latest_ground(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    sheet_m: float = 2000.0,
) -> DataFrame:
    """Publish a mosaic of the latest land project at each location and return the visible areas.

    The mosaic shows the most recent work at any location, and its areas can be summed by any
    attribute without double counting. Projects are ranked by start date, with nulls lowest and ties
    won by the highest id. The result includes every project, with 0 for those that are fully
    covered by others or have no area.
    """
    projects = open_source(spark, source).table("land_projects")
    start_day = F.unix_date(F.col("project_start_date").cast("date"))
    mosaic = build_mosaic(projects, "objectid", start_day, sheet_m).hint("merge")
    with Store(spark, target).publish(LATEST_DATASET) as release:
        layer = release.write(
            LATEST_DATASET, projects.drop("shape").join(mosaic, "objectid")
        )
    areas = layer.groupBy("objectid").agg(F.sum(_area()).alias("area")).hint("merge")
    joined = projects.join(areas, "objectid", "left")
    return joined.select(
        "objectid", "project_type", F.zeroifnull("area").alias("latest_m2")
    )


def land_outside_management(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish the parts of land projects outside all management areas and return their area.

    These parts indicate work on third-party land or an incorrect geometry. The layer keeps the
    project attributes. The result includes every project, with 0 for those with no such part.
    """
    source = open_source(spark, source)
    source.check(["land_projects", "wma_areas"])
    projects = source.table("land_projects")
    wma_index = PolygonIndex.build(
        source.table("wma_areas"), ["wma_id"], AREA_CELL_M
    ).stored()
    unmanaged_parts = erase_shapes(projects, ["objectid"], wma_index).hint("merge")
    with Store(spark, target).publish(UNMANAGED_DATASET) as release:
        layer = release.write(
            UNMANAGED_DATASET, projects.drop("shape").join(unmanaged_parts, "objectid")
        )
    areas = layer.select("objectid", _area().alias("area")).hint("merge")
    joined = projects.join(areas, "objectid", "left")
    return joined.select("objectid", "wma", F.zeroifnull("area").alias("outside_m2"))


def _area() -> Column:
    return planar.bind_once(planar.shape_edges(F.col("shape")), planar.signed_area)
