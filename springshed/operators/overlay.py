"""Find intersecting polygon pairs and self-intersecting rings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators.boxes import (
    DENSE_GROUP_THRESHOLD,
    partition_boxes,
    meeting_boxes,
)
from springshed.operators.contacts import find_pairs_by_sweep
from springshed.operators.grid import CELL_COLUMNS
from springshed.operators.polygons import PolygonIndex
from springshed.operators.sweep import has_crossing_edges
from springshed.sources.scratch import materialize

# Above this many overlapping bounding boxes, a sweep line is cheaper than pairwise comparison.
MAX_COMPARED = 128


def find_intersecting_pairs(shapes: DataFrame, key: str, size: float) -> DataFrame:
    """Return the key pairs ``a`` < ``b`` of shapes that intersect, including those that only touch.

    Two shapes intersect if and only if their boundaries intersect or one covers a vertex of the
    other. Both cases are detected in a shared grid cell, whose side ``size`` should be about that
    of a typical shape. Shapes that bounding boxes cannot separate, such as nested rings or diagonal
    strips, use a sweep line. Such a cluster falls back to pairwise comparison only if it has about
    as many boundary crossings as pairs.
    """
    index = PolygonIndex.build(shapes, [key], size)
    index = replace(index, cells=materialize(index.cells))
    boundary_cells = index.on_outline().select(CELL_COLUMNS).distinct()
    a, b = F.col("a"), F.col("b")

    def covers_any_vertex(outer: Column, inner: Column) -> Column:
        return F.exists(
            inner["edges"], lambda edge: index.covers(outer, edge["x1"], edge["y1"])
        )

    boundaries_intersect = F.exists(
        a["edges"],
        lambda edge: F.exists(
            b["edges"], lambda other: planar.edges_intersect(edge, other)
        ),
    )

    def compare_pairwise(entries: DataFrame) -> DataFrame:
        return (
            meeting_boxes(entries, key)
            .filter(
                covers_any_vertex(a, b) | covers_any_vertex(b, a) | boundaries_intersect
            )
            .select(a[key].alias("a"), b[key].alias("b"))
        )

    sparse, dense = _split_by_density(
        partition_boxes(index.at_cells(boundary_cells), CELL_COLUMNS)
    )
    if dense.isEmpty():
        return compare_pairwise(sparse).distinct()
    pairs, unresolved = find_pairs_by_sweep(dense, key, size)
    return compare_pairwise(sparse.unionByName(unresolved)).union(pairs).distinct()


def find_self_intersections(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the rows whose ``ring`` has two edges that cross.

    The edges of a short ring are compared within the row, and those of a long ring only where their
    bounding boxes intersect. Where many boxes overlap, as in a spiral, a sweep line is used instead.
    """
    edges = planar.ring_edges(F.col("ring"))
    is_long = F.size("ring") > DENSE_GROUP_THRESHOLD

    def has_crossing(edge_array: Column) -> Column:
        def crosses_earlier_edge(edge: Column, index: Column) -> Column:
            return F.exists(
                F.slice(edge_array, 1, index),
                lambda other: planar.edges_cross(edge, other),
            )

        return F.size(F.filter(edge_array, crosses_earlier_edge)) > 0

    short_ring_keys = rings.filter(
        ~is_long & planar.bind_once(edges, has_crossing)
    ).select(*keys)
    edges_df = rings.filter(is_long).select(
        *keys, F.posexplode(edges).alias("number", "edge")
    )
    edges_df = edges_df.withColumn("box", planar.edge_bbox(F.col("edge")))
    sparse, dense = _split_by_density(partition_boxes(edges_df, keys))
    pairs = meeting_boxes(sparse, "number").filter(
        planar.edges_cross(F.col("a.edge"), F.col("b.edge"))
    )
    # A region's edges all come from one ring, so they fit into one row.
    grouped = dense.select("region", "item.*").groupBy("region", *keys)
    swept = grouped.agg(F.collect_list("edge").alias("edges")).filter(
        has_crossing_edges(F.col("edges"))
    )
    return short_ring_keys.union(
        pairs.select("a.*").select(*keys).union(swept.select(*keys)).distinct()
    )


def _split_by_density(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into those of sparse regions (compared pairwise) and those of dense regions."""
    is_sparse = F.col("size") <= MAX_COMPARED
    return entries.filter(is_sparse), entries.filter(~is_sparse)
