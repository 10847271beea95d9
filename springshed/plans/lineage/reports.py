"""Migration reports built from the lineage catalog: mappings, gaps, coverage and impact."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label
from springshed.operators.graph import find_reachable_nodes
from springshed.operators.joins import left_join_skewed, join_skewed
from springshed.plans.lineage.catalog import TIERS, uppercase_names
from springshed.sources.reader import Source, SourceLike, open_source
from springshed.sources.scratch import materialize

_TABLE_KEY = ["tier", "owner_name", "table_name"]


def read_catalog_entries(source: Source, tiers: Sequence[str] = ()) -> DataFrame:
    """Read the catalog entries, pushing any ``tiers`` filter down to the scan."""
    tier_filter = F.col("tier").isin(*tiers) if tiers else None
    return uppercase_names(source.table("catalog_columns", tier_filter))


def get_tier_mappings(source: Source) -> DataFrame:
    """Return the distinct links from an entry in one tier to an entry in the next.

    Includes each endpoint's tier, names, description and comments, prefixed ``from_`` or ``to_``.
    """
    links = (
        source.table("catalog_links")
        .groupBy("from_id", "to_id")
        .agg(F.min("comments").alias("mapping_comments"))
    )
    for side, tiers in (("from", TIERS[:-1]), ("to", TIERS[1:])):
        entries = read_catalog_entries(source, tiers)
        prefixed = entries.toDF(
            *(f"{side}_{name.removesuffix('_name')}" for name in entries.columns)
        )
        links = join_skewed(links, prefixed, [f"{side}_id"])
    expected_tier = first_matching_label(
        {next_tier: F.col("from_tier") == tier for tier, next_tier in pairwise(TIERS)}
    )
    return links.filter(F.col("to_tier") == expected_tier)


def lineage_mapping(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the source-to-target column mappings between adjacent tiers.

    Also registers the temp views ``lineage_legacy_to_hosted`` and ``lineage_hosted_to_derived``.
    """
    sides = ("from", "to")
    mappings = get_tier_mappings(open_source(spark, source)).select(
        "from_id",
        "to_id",
        "from_tier",
        *(f"{side}_{name}" for side in sides for name in ("owner", "table", "column")),
        *(f"{side}_{name}" for side in sides for name in ("description", "comments")),
        "mapping_comments",
    )
    for tier, next_tier in pairwise(TIERS):
        hop_mappings = mappings.filter(F.col("from_tier") == tier)
        hop_mappings.createOrReplaceTempView(f"lineage_{tier}_to_{next_tier}")
    return mappings


def lineage_no_target(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the columns with no target in the next tier, whose data would not be migrated.

    Also registers the temp views ``lineage_legacy_no_target`` and ``lineage_hosted_no_target``.
    """
    return _find_mapping_gaps(
        open_source(spark, source), TIERS[:-1], "from_id", "no_target"
    )


def lineage_no_source(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the columns with no source in the previous tier.

    Also registers the temp views ``lineage_hosted_no_source`` and ``lineage_derived_no_source``.
    """
    return _find_mapping_gaps(
        open_source(spark, source), TIERS[1:], "to_id", "no_source"
    )


def _find_mapping_gaps(
    source: Source, tiers: Sequence[str], id_column: str, view_suffix: str
) -> DataFrame:
    mapped_ids = (
        get_tier_mappings(source).select(F.col(id_column).alias("id")).distinct()
    )
    entries = read_catalog_entries(source, tiers)
    gaps = entries.join(mapped_ids, "id", "left_anti")
    for tier in tiers:
        gaps.filter(F.col("tier") == tier).createOrReplaceTempView(
            f"lineage_{tier}_{view_suffix}"
        )
    return gaps


def lineage_end_to_end(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Trace each legacy column to its derived columns, showing where incomplete lineage stops."""
    source = open_source(spark, source)
    mappings = materialize(
        get_tier_mappings(source).select("from_tier", "from_id", "to_id", "to_column")
    )
    legacy = read_catalog_entries(source, TIERS[:1])
    legacy = legacy.selectExpr("id AS legacy_id", "column_name AS legacy_column")
    first_hop = mappings.filter("from_tier = 'legacy'").selectExpr(
        "from_id AS legacy_id", "to_id AS hosted_id"
    )
    second_hop = mappings.filter("from_tier = 'hosted'").selectExpr(
        "from_id AS hosted_id", "to_id AS derived_id", "to_column AS derived_column"
    )
    joined_hops = left_join_skewed(first_hop, second_hop, ["hosted_id"])
    unmapped = legacy.join(
        first_hop.select("legacy_id").distinct(), "legacy_id", "left_anti"
    )
    paths = joined_hops.join(legacy, "legacy_id").unionByName(
        unmapped, allowMissingColumns=True
    )
    status_conditions = {
        "stops at legacy": F.isnull("hosted_id"),
        "stops at hosted": F.isnull("derived_id"),
    }
    status = first_matching_label(status_conditions, default="complete").alias("status")
    return paths.select(
        "legacy_id",
        "hosted_id",
        "derived_id",
        status,
        "legacy_column",
        "derived_column",
    )


def lineage_table_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report how many columns of each catalogued table are mapped and documented."""
    source = open_source(spark, source)
    # Unpivot each mapping into two rows, one for its source table and one for its target table.
    endpoints = get_tier_mappings(source).selectExpr("""stack(2,
                 from_tier, from_owner, from_table, NULL, from_id, struct(to_owner, to_table),
                 to_tier, to_owner, to_table, to_id, NULL, NULL)
           AS (tier, owner_name, table_name, fed, feeding, target)""")
    entries = read_catalog_entries(source).selectExpr(
        *_TABLE_KEY, "description IS NULL AS undocumented"
    )
    return (
        entries.unionByName(endpoints, allowMissingColumns=True)
        .groupBy(_TABLE_KEY)
        .agg(
            F.count("undocumented").alias("entries"),
            F.count_distinct("fed").alias("with_source"),
            F.count_distinct("feeding").alias("with_target"),
            F.count_if("undocumented").alias("undocumented"),
            F.count_distinct("target").alias("target_tables"),
        )
    )


def lineage_impact(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List every column downstream of each legacy column, following links of any kind."""
    source = open_source(spark, source)
    entries = source.table("catalog_columns")
    entry_tiers = entries.selectExpr("id AS end", "tier AS affected_tier")
    edges = (
        source.table("catalog_links")
        .selectExpr("from_id AS start", "to_id AS end")
        .join(entries.selectExpr("id AS start", "tier <=> 'legacy' AS wanted"), "start")
    )
    reachable = find_reachable_nodes(
        join_skewed(edges, entry_tiers.select("end"), ["end"])
    )
    return reachable.join(entry_tiers, "end").selectExpr(
        "start AS source_id", "end AS affected_id", "affected_tier", "hops"
    )
