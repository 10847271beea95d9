"""Analyze how permits are linked through related-permit and water-use permit references."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label
from springshed.operators.graph import find_nearest_targets, with_components
from springshed.operators.joins import join_skewed
from springshed.sources.reader import SourceLike, open_source


def _referenced_project_ids() -> Column:
    """Return the array of ids that a project references, which may include null or unknown ids."""
    return F.array_append(
        F.coalesce("related.rltd_cur_id", F.array()), F.col("cup_cur_id")
    )


def permit_relations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List each project's distinct references to other permits, with both permit numbers.

    ``status`` distinguishes valid references from self-references and those to unknown projects.
    """
    projects = open_source(spark, source).table("projects")
    references = projects.selectExpr(
        "cur_id",
        "full_app_no AS permit_number",
        """stack(2, 'related', array_distinct(related.rltd_cur_id), 'water use', array(cup_cur_id))
           AS (relation, ids)""",
    ).withColumn("other_id", F.explode("ids"))
    project_lookup = projects.selectExpr(
        "cur_id AS other_id", "full_app_no AS other_number", "true AS known"
    )
    error_conditions = {
        "unknown project": F.isnull("known"),
        "itself": F.col("other_id") == F.col("cur_id"),
    }
    return (
        references.filter("other_id IS NOT NULL")
        .join(project_lookup, "other_id", "left")
        .withColumn("status", first_matching_label(error_conditions, default="ok"))
        .select(
            "cur_id", "permit_number", "relation", "other_id", "other_number", "status"
        )
    )


def permit_families(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group projects into families (weakly connected components), each keyed by its lowest id."""
    projects = open_source(spark, source).table("projects")
    references = projects.select(
        F.col("cur_id").alias("a"), F.explode(_referenced_project_ids()).alias("b")
    )
    edges = references.join(projects.selectExpr("cur_id AS b"), "b")
    members = with_components(projects.select("cur_id"), "cur_id", edges)
    families = members.groupBy("component").agg(
        F.min("cur_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return join_skewed(members, families, ["component"]).drop("component")


def water_use_permit_hops(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Follow each project's references to the nearest water-use permit, and count the hops."""
    projects = open_source(spark, source).table("projects")
    nodes = projects.select(
        F.col("cur_id").alias("node"),
        F.isnotnull("prmt_wtr_alloc_qty").alias("is_target"),
        _referenced_project_ids().alias("successors"),
    )
    nearest = find_nearest_targets(nodes).toDF("cur_id", "use_cur_id", "hops")
    return projects.select("cur_id").join(nearest, "cur_id", "left")
