"""Compare releases of a point layer to detect refreshes that lose or move points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label
from springshed.functions.movement import distance, has_moved
from springshed.sources.reader import SourceLike, blanks_as_null, open_source
from springshed.sources.scratch import materialize_lookup
from springshed.sources.store import Release


def refresh_point_losses(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the records that were dropped, lost their point or moved in each past layer release.

    Each release is compared with the previous one, matching on record id rather than row id.
    """
    key_columns = ["layer", "release_no", "record_id"]
    records_df = (
        open_source(spark, source).table("layer_releases").dropna(subset=key_columns)
    )
    next_release_no = F.lead("release_no").over(
        Window.partitionBy("layer").orderBy("release_no")
    )
    releases_df = (
        records_df.select("layer", "release_no")
        .distinct()
        .withColumn("following", next_release_no)
    )
    points_df = _record_points(records_df, key_columns)
    before_df = points_df.join(
        materialize_lookup(releases_df.dropna()), ["layer", "release_no"]
    ).selectExpr(
        "layer",
        "following AS release_no",
        "record_id",
        "release_no AS previous_release_no",
        "point",
    )
    return _classify_changes(before_df, points_df, key_columns)


def compare_releases(
    before: Release, after: Release, layer: str, key_columns: Sequence[str]
) -> DataFrame:
    """List a layer's dropped, lost and moved points between two releases, by ``key_columns``."""

    def read_points(release: Release) -> DataFrame:
        df = release.read(layer).select(*key_columns, "shape.x", "shape.y")
        return _record_points(
            blanks_as_null(df).dropna(subset=list(key_columns)), key_columns
        )

    return _classify_changes(read_points(before), read_points(after), key_columns)


def _record_points(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the minimum ``point`` for each record, or null if none of its rows has a point."""
    point = F.when(F.expr("x IS NOT NULL AND y IS NOT NULL"), F.struct("x", "y"))
    return df.groupBy(*key_columns).agg(F.min(point).alias("point"))


def _classify_changes(
    before_df: DataFrame, after_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    old_point = F.col("point")
    new_point = F.col("new")
    after_df = after_df.withColumnRenamed("point", "new").withColumn(
        "present", F.lit(True)
    )
    conditions = {
        "dropped": F.isnull("present"),
        "lost": new_point.isNull(),
        "moved": has_moved(old_point, new_point),
    }
    joined_df = before_df.filter(old_point.isNotNull()).join(
        after_df, list(key_columns), "left"
    )
    return joined_df.select(
        *before_df.drop("point").columns,
        first_matching_label(conditions).alias("change"),
        *(old_point[axis].alias(f"{axis}_old") for axis in "xy"),
        *(new_point[axis].alias(f"{axis}_new") for axis in "xy"),
        distance(old_point, new_point).alias("distance_m"),
    ).dropna(subset="change")
