"""Spatial self-join on bounding boxes that avoids all-pairs comparison in dense groups."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.functions.planar import boxes_intersect
from springshed.operators.joins import (
    in_tiles,
    join_skewed,
    estimate_task_count,
    tile_split_count,
    union_all,
)
from springshed.sources.scratch import materialize

# Regions with more boxes than the threshold are split into at most MAX_STRIPS strips per axis.
DENSE_GROUP_THRESHOLD = 32
MAX_STRIPS = 32


def partition_boxes(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Emit each row as an ``item`` of every ``region`` its ``box`` overlaps, with the region ``size``.

    Dense groups are recursively split into grid cells no smaller than their typical box, until each
    region has few boxes or they all overlap. Disjoint boxes therefore take roughly linear time, and
    any two intersecting boxes in a group share a region.
    """
    entries = items.select(
        F.struct(
            F.struct(*group_cols), F.array().cast("array<bigint>").alias("path")
        ).alias("region"),
        F.struct("*").alias("item"),
        F.lit(True).alias("begins_x"),
        F.lit(True).alias("begins_y"),
    )
    return union_all(_in_sparse_regions(entries))


def meeting_boxes(entries: DataFrame, key: str) -> DataFrame:
    """Return pairs ``a``, ``b`` of partitioned items whose boxes intersect, lower ``key`` first.

    To avoid duplicates, a pair is emitted only by the region that contains the south-west corner of
    its intersection.
    """
    entries = entries.withColumn("part", tile_split_count(F.col("size")))
    entries = entries.select(
        "region", "part", F.struct("item", "begins_x", "begins_y").alias("a")
    )
    n_tasks = estimate_task_count(
        entries.sparkSession, entries.count() * DENSE_GROUP_THRESHOLD
    )
    salted = in_tiles(entries, "region", {"part": [f"a.item.{key}"]}, n_tasks)
    replicated = in_tiles(entries, "region", {"part": []}, n_tasks).withColumnRenamed(
        "a", "b"
    )
    return (
        salted.join(replicated, ["region", "part"])
        .filter(f"a.item.{key} < b.item.{key}")
        .filter("(a.begins_x OR b.begins_x) AND (a.begins_y OR b.begins_y)")
        .filter(boxes_intersect(F.col("a.item.box"), F.col("b.item.box")))
        .selectExpr("a.item AS a", "b.item AS b")
    )


def _in_sparse_regions(entries: DataFrame) -> Iterator[DataFrame]:
    """Yield the entries of leaf regions with ``size`` > 1, one DataFrame per subdivision level."""
    while True:
        regions = entries.groupBy("region").agg(
            F.count("*").alias("size"), *map(_compute_strips, "xy")
        )
        should_split = (F.col("size") > DENSE_GROUP_THRESHOLD) & (
            F.col("x.count") * F.col("y.count") > 4
        )
        regions = regions.filter("size > 1").withColumn("splits", should_split)
        entries = materialize(join_skewed(entries, regions, ["region"]))
        yield entries.filter("NOT splits")
        entries = entries.filter("splits")
        if entries.isEmpty():
            return
        for axis in "xy":
            first, last = (
                _strip_index(axis, F.col(f"item.box.{bound}_{axis}"))
                for bound in ("min", "max")
            )
            entries = entries.withColumn("strip", F.explode(F.sequence(first, last)))
            path = F.array_append("region.path", F.col("strip"))
            region = F.col("region").withField("path", path)
            is_first_strip = F.col(f"begins_{axis}") & (F.col("strip") == first)
            entries = entries.withColumns(
                {"region": region, f"begins_{axis}": is_first_strip}
            )
        entries = entries.select("region", "item", "begins_x", "begins_y")


def _compute_strips(axis: str) -> Column:
    """Compute the ``start``, ``span`` and ``count`` of a region's strips along one axis.

    Strips run from the smallest box maximum to the largest box minimum, so that after a split no
    single strip contains every box.
    """
    box_min = F.col(f"item.box.min_{axis}")
    box_max = F.col(f"item.box.max_{axis}")
    start = F.min(box_max)
    span = F.max(box_min) - F.min(box_max)
    # Use the geometric mean so a few very large boxes do not skew the result.
    mean_extent = F.exp(F.avg(F.log(F.greatest(box_max - box_min, F.lit(1e-9)))))
    count = F.floor(
        F.least(F.greatest(span / mean_extent, F.lit(1)), F.lit(MAX_STRIPS))
    )
    return F.struct(
        start.alias("start"), span.alias("span"), count.alias("count")
    ).alias(axis)


def _strip_index(axis: str, coord: Column) -> Column:
    strips = F.col(axis)
    position = F.try_divide(coord - strips["start"], strips["span"]) * strips["count"]
    return F.floor(F.least(F.greatest(position, F.lit(0)), strips["count"] - 1))
