"""Dissolve each group of shapes into its union, or into the areas where several shapes overlap.

A union can be arbitrarily large, so the output is tiled into square map sheets. Each sheet receives
only the edges that pass through it. Its shapes are then merged as a tree reduction: first in small
batches, then the batch results, and finally across tasks. Edges that become interior in one merge
are dropped before the next, so heavily overlapping shapes take linear time even when all their
outlines cross.

Overlaps are counted the same way. Each merge produces coverage tiers: the area covered at least
once, at least twice and so on. The tiers preserve the coverage depth at every point, up to the
maximum depth requested, so they can replace the original shapes in the next merge.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from springshed.functions import planar
from springshed.operators.joins import estimate_task_count
from springshed.operators.polygons import PolygonIndex, explode_blocks_to_cells
from springshed.operators.sweep import (
    Region,
    make_coverage_predicate,
    link_rings,
    decode_regions,
    sweep_slab,
)
from springshed.sources.schemas import SHAPE_TYPE
from springshed.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGE_BATCH_SIZE = 16

Rings = list[list[tuple]]


def dissolve(
    shapes: DataFrame, key: str, by: Sequence[str], sheet_m: float
) -> DataFrame:
    """Return the union of each group's shapes, as one ``shape`` per group and sheet.

    ``key`` identifies a shape and ``by`` lists the grouping columns, with nulls treated as equal.
    Sheets are ``sheet_m`` wide and indexed by ``sheet_x`` and ``sheet_y`` like grid cells. Inputs use
    the even-odd fill rule. Output rings are closed, with exteriors counterclockwise.

    Intersections are rounded to the nearest float after each merge. If a sheet needs several merges,
    a boundary shared by two shapes can therefore leave a gap about a nanometre wide.
    """
    return dissolve_by_coverage_depth(shapes, key, by, sheet_m, up_to=1).drop(
        "at_least"
    )


def dissolve_by_coverage_depth(
    shapes: DataFrame, key: str, by: Sequence[str], sheet_m: float, up_to: int
) -> DataFrame:
    """Like :func:`dissolve`, but return the area covered by ``at_least`` 1, 2, ..., ``up_to`` shapes.

    No pairs are generated, so cost scales with the number of shapes rather than overlaps. Shapes that
    only touch do not overlap, though rounding can leave a sliver along their shared boundary.
    """
    if up_to < 1:
        raise ValueError("up_to must be positive")
    cells = explode_blocks_to_cells(
        PolygonIndex.build(shapes, [key, *by], sheet_m).cells
    )
    sheet = F.struct(
        *by, F.col("cell_x").alias("sheet_x"), F.col("cell_y").alias("sheet_y")
    )
    sort_key = F.struct("box", key).alias("place")
    parts = materialize(cells.select(sheet.alias("sheet"), sort_key, "edges", "odd"))
    # Range partitioning keeps nearby shapes together and spreads a skewed sheet across tasks.
    partitioned = parts.repartitionByRange(
        estimate_task_count(shapes.sparkSession, 0), "sheet", "place"
    )
    partial_tiers = materialize(
        _merged(partitioned.sortWithinPartitions("sheet", "place"), sheet_m, up_to)
    )
    n_tasks = F.count_if(F.col("at_least") == 1).over(Window.partitionBy("sheet"))
    with_task_count = partial_tiers.withColumn("n_tasks", n_tasks)
    outline_cols = {"edges": planar.shape_edges(F.col("shape")), "odd": F.lit(False)}
    split_sheets = (
        with_task_count.where("n_tasks > 1")
        .sortWithinPartitions("sheet")
        .withColumns(outline_cols)
    )
    sheets = (
        with_task_count.where("n_tasks = 1")
        .drop("n_tasks")
        .union(_merged(split_sheets, sheet_m, up_to))
    )
    return sheets.select("sheet.*", "at_least", "shape")


def _merged(parts: DataFrame, sheet_m: float, up_to: int) -> DataFrame:
    """Merge consecutive index rows with the same ``sheet`` into coverage tiers."""
    schema = parts.selectExpr(
        "sheet", "1 AS at_least", f"CAST(NULL AS {SHAPE_TYPE}) AS shape"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def merge_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(
            zip(
                batch["sheet"].to_pylist(), decode_regions(batch["edges"], batch["odd"])
            )
            for batch in batches
        )
        for sheet, sheet_rows in groupby(rows, itemgetter(0)):
            box = [
                (sheet[name] + offset) * sheet_m
                for offset in (0, 1)
                for name in ("sheet_x", "sheet_y")
            ]
            tiers = merge_hierarchically(map(itemgetter(1), sheet_rows), box, up_to)
            for min_depth, rings in enumerate(tiers, start=1):
                yield {"sheet": sheet, "at_least": min_depth, "shape": rings}

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = merge_sheets(batches)
        while rows := list(islice(merged, 64)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return parts.select("sheet", "edges", "odd").mapInArrow(merge_partition, schema)


def merge_hierarchically(
    parts: Iterable[Region], box: Sequence[float], up_to: int = 1
) -> list[Rings]:
    """Tree-reduce parts into coverage tiers within a box, buffering only a few results per level."""
    batch_size = max(MERGE_BATCH_SIZE, 4 * up_to)
    levels: list[list[Region]] = [[]]
    for part in parts:
        levels[0].append(part)
        if levels[-1]:
            levels.append([])
        for level, next_level in pairwise(levels):
            if len(level) >= batch_size:
                for rings in _compute_coverage_tiers(level, box, up_to):
                    edges = [a + b for ring in rings for a, b in pairwise(ring)]
                    next_level.append(Region(edges, beyond=False))
                level.clear()
    return _compute_coverage_tiers(list(chain(*levels)), box, up_to)


def _compute_coverage_tiers(
    parts: Sequence[Region], box: Sequence[float], up_to: int
) -> list[Rings]:
    """Return the area covered by at least 1, 2, ... parts, stopping at the first empty tier."""
    west, south, east, north = box
    box_edges = [
        (east, south, east, north),
        (east, north, west, north),
        (west, north, west, south),
    ]

    def compute_tier(min_depth: int) -> Rings:
        boundary = sweep_slab(
            box_edges,
            parts,
            (west, south, north),
            make_coverage_predicate(min_depth),
            closed=True,
        )
        return [
            ring
            for ring in map(_drop_collinear_vertices, link_rings(boundary))
            if len(ring) > 3
        ]

    return list(
        takewhile(bool, map(compute_tier, range(1, min(up_to, len(parts)) + 1)))
    )


def _drop_collinear_vertices(ring: list[tuple]) -> list[tuple]:
    """Drop redundant vertices on horizontal and vertical runs.

    Dissolved interior edges leave such vertices on the sheet boundary.
    """
    corners = [
        (x, y)
        for prev_vertex, (x, y), next_vertex in zip([ring[-2], *ring], ring, ring[1:])
        if not (
            prev_vertex[0] == x == next_vertex[0]
            or prev_vertex[1] == y == next_vertex[1]
        )
    ]
    return corners + corners[:1]
