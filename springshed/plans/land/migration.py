"""Migrate land projects to the new data model and validate them against its attribute domains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label
from springshed.operators.clipping import compute_area_shares
from springshed.operators.conform import apply_field_map
from springshed.operators.integrity import (
    find_domain_violations,
    with_matching_subtypes,
)
from springshed.operators.joins import join_skewed
from springshed.operators.polygons import PolygonIndex
from springshed.plans.records import AREA_CELL_M
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.store import Store

LAYER_NAME = "land_project"
ASSIGNED_LAYER_NAME = "land_project_with_wma"

# Fields that are always copied, regardless of the field map.
PASSTHROUGH_FIELDS = [("objectid", "source_objectid"), ("shape", "shape")]

# Maps source field names to their names in the new model.
RENAMED_FIELDS = {
    "project_type": "type",
    "estimated_proj_size": "size_estimate",
    "project_size_units": "units",
    "project_start_date": "project_start",
    "project_end_date": "project_end",
    "protection_needed": "needs_protection",
}

# The domain of each constrained field, and the tract domain of each region.
FIELD_DOMAINS = {
    "project_type": "Project Type",
    "project_size_units": "Units",
    "site_type": "Project Site Type",
    "schedule_status": "Project Schedule",
    "protection_type": "Protection Type",
    "funding_agency": "Party Type",
}
TRACT_DOMAINS = {1: "Tract - West", 2: "Tract - Central", 3: "Tract - East"}

# Absolute tolerance for comparing a project's area shares with zero and with each other.
SHARE_TOLERANCE = 1e-6


def value_lists(code_dict: DataFrame) -> DataFrame:
    """Return the allowed ``domain_nm`` and ``value`` pairs for the layer's constrained fields."""
    domains = [*FIELD_DOMAINS.values(), *TRACT_DOMAINS.values()]
    codes = code_dict.filter(F.col("domain_nm").isin(domains))
    return codes.selectExpr("domain_nm", "tp_dsc AS value").dropna()


def migrate_projects(
    projects: DataFrame, field_map: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Select each project's id, mapped attributes and shape. Maps all attributes by default."""
    (id_mapping, shape_mapping), renames = PASSTHROUGH_FIELDS, RENAMED_FIELDS | dict(
        PASSTHROUGH_FIELDS
    )
    field_map = field_map or [
        (name, renames.get(name, name)) for name in projects.columns
    ]
    attribute_mappings = [
        pair for pair in map(tuple, field_map) if pair not in PASSTHROUGH_FIELDS
    ]
    return apply_field_map(projects, [id_mapping, *attribute_mappings, shape_mapping])


def domain_violations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find land project values that are not in their field's domain."""
    source = open_source(spark, source)
    domain_values = value_lists(source.lookup("code_dict"))
    return find_domain_violations(
        source.table("land_projects"), "objectid", FIELD_DOMAINS, domain_values
    )


def subtype_violations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find land projects with an unknown region or a tract not in it, and suggest a region."""
    source = open_source(spark, source)
    projects = source.table("land_projects")
    domain_values = value_lists(source.lookup("code_dict"))
    projects = with_matching_subtypes(projects, "tract", TRACT_DOMAINS, domain_values)
    region = F.col("region")
    valid_regions = F.col("subtypes")
    violation_rules = {
        "unknown region": region.isNull() | ~region.isin(*TRACT_DOMAINS),
        "tract not in region": F.col("tract").isNotNull()
        & ~F.array_contains(valid_regions, region),
    }
    return projects.select(
        "objectid",
        "region",
        "tract",
        first_matching_label(violation_rules).alias("violation"),
        F.when(F.size(valid_regions) == 1, F.get(valid_regions, 0)).alias(
            "suggested_region"
        ),
    ).dropna(subset=["violation"])


def land_projects_migration(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    field_map: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Migrate all land projects to the new model and return them with their vertex counts.

    Out-of-domain values are still copied. They are reported in violation tables published in the
    same release as the layer and its domain values, so a rerun replaces all of them together.
    """
    source = open_source(spark, source)
    source.check(["land_projects", "code_dict"])
    tables = {
        LAYER_NAME: migrate_projects(source.table("land_projects"), field_map),
        "value_lists": value_lists(source.table("code_dict")),
        "domain_violations": domain_violations(spark, source),
        "subtype_violations": subtype_violations(spark, source),
    }
    with Store(spark, target).publish(LAYER_NAME) as release:
        layer = release.write_all(tables)[LAYER_NAME]
    vertex_count = F.array_size(F.flatten(F.array_compact("shape")))
    return layer.withColumn("vertices", F.zeroifnull(vertex_count).cast("bigint")).drop(
        "shape"
    )


def assign_management_areas(projects: DataFrame, wma_areas: DataFrame) -> DataFrame:
    """Return each migrated project's ``wma``, ``basis``, best-matching ``wma_id`` and ``share``.

    A recorded ``wma`` is never overwritten. A missing one falls back to the named polygon with the
    largest overlap (ties go to the lowest ``wma_id``), then to the tract's most frequent value.
    """
    key, share = "source_objectid", F.col("share")
    wma_index = PolygonIndex.build(
        wma_areas.dropna(subset="wma_nm"), ["wma_id", "wma_nm"], AREA_CELL_M
    )
    candidates = compute_area_shares(projects, key, wma_index.stored()).filter(
        share > SHARE_TOLERANCE
    )
    best_matches = (
        candidates.withColumn("greatest", F.max(share).over(Window.partitionBy(key)))
        .filter(F.col("greatest") - share <= SHARE_TOLERANCE)
        .groupBy(key)
        .agg(F.min(F.struct("wma_id", "wma_nm", "share")).alias("best"))
    )
    wma_counts = (
        projects.dropna(subset=["tract", "wma"]).groupBy("tract", "wma").count()
    )
    wma_mode = F.min(F.struct(-F.col("count"), "wma"))["wma"].alias("tract_wma")
    recorded = projects.select(key, "tract", "wma")
    joined = join_skewed(
        recorded, wma_counts.groupBy("tract").agg(wma_mode), ["tract"], "left"
    )
    basis_cols = {"recorded": "wma", "outline": "best.wma_nm", "tract": "tract_wma"}
    basis = first_matching_label(
        {name: F.isnotnull(column) for name, column in basis_cols.items()}, "none"
    )
    wma = F.coalesce(*basis_cols.values()).alias("wma")
    return joined.join(best_matches, key, "left").select(
        key, wma, basis.alias("basis"), "best.wma_id", "best.share"
    )


def land_wma_assignment(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish the migrated land layer with imputed management areas and return the assignments.

    The imputed layer and its ``assignments`` form a separate dataset, so the migrated rows stay
    unchanged, a new migration does not clear the assignments, and imputed values are never treated
    as recorded. If the target has no migrated layer, projects are read from the source.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    key = "source_objectid"
    migrated = store.current(LAYER_NAME)
    projects = (
        migrated.read(LAYER_NAME)
        if migrated
        else migrate_projects(source.table("land_projects"))
    )
    assignments = assign_management_areas(projects, source.table("wma_areas"))
    with store.publish(ASSIGNED_LAYER_NAME) as release:
        assignments = release.write("assignments", assignments)
        imputed = projects.drop("wma").join(
            assignments.select(key, "wma").hint("merge"), key
        )
        release.write(ASSIGNED_LAYER_NAME, imputed.select(projects.columns))
    return assignments.withColumnRenamed(key, "objectid")
