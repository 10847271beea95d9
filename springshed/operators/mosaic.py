"""Resolve polygon overlaps by priority, so that each location belongs to at most one shape.

As in a dissolve, shapes are clipped to map sheets and merged hierarchically: first in small
batches, then the batch results, and finally across tasks. Each merge keeps only the visible parts,
so occluded edges are excluded from later merges. Pieces are passed between merges and tasks as
exact fractions and rounded only for output, so the result does not depend on the partitioning.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from springshed.operators.joins import estimate_task_count
from springshed.operators.polygons import PolygonIndex, explode_blocks_to_cells
from springshed.operators.sweep import (
    Region,
    Segment,
    link_rings,
    decode_regions,
    sweep_layers,
)
from springshed.sources.schemas import SHAPE_TYPE
from springshed.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of shapes per first-level merge, and number of results per higher-level merge.
SHAPES_AT_ONCE = 16
MERGE_FAN_IN = 4

# A shape's (priority, key) rank and its remaining visible region.
Piece = tuple[tuple, Region]


def build_mosaic(
    shapes: DataFrame, key: str, priority: Column, sheet_size_m: float
) -> DataFrame:
    """Return the area of each shape that no higher ``priority`` covers, as a ``shape`` per sheet.

    ``key`` identifies a shape. Priorities are numeric; null and NaN rank lowest, and the greater
    key wins a tie. A fully covered shape produces no row. Sheets and rings follow the same
    conventions as a dissolve. The shapes of a dense sheet are spread across tasks, but a single
    task merges all their visible pieces, so ``sheet_size_m`` should be small enough for that.
    """
    z_order = F.coalesce(
        F.nanvl(priority.cast("double"), F.lit(None)), F.lit(float("-inf"))
    )
    ranked = shapes.select(
        F.struct(z_order.alias("height"), F.col(key).alias("key")), "shape"
    )
    cells = explode_blocks_to_cells(
        PolygonIndex.build(ranked.toDF("rank", "shape"), ["rank"], sheet_size_m).cells
    )
    sheet_expr = "struct(cell_x AS sheet_x, cell_y AS sheet_y) AS sheet"
    parts = materialize(cells.selectExpr(sheet_expr, "box", "rank", "edges", "odd"))
    sort_cols = ("sheet", "box", "rank")
    partitioned = parts.repartitionByRange(
        estimate_task_count(shapes.sparkSession, 0), *sort_cols
    )
    partials = materialize(
        _merged(
            partitioned.sortWithinPartitions(*sort_cols),
            sheet_size_m,
            _decode_indexed_regions,
        )
    )
    n_tasks = F.count_if("is_first").over(Window.partitionBy("sheet"))
    counted = partials.withColumn("n_tasks", n_tasks)
    split_sheets = (
        counted.where("n_tasks > 1").drop("shape").sortWithinPartitions("sheet")
    )
    pieces = (
        counted.where("n_tasks = 1")
        .drop("n_tasks")
        .union(_merged(split_sheets, sheet_size_m, _parse_exact_regions))
    )
    return pieces.where("size(shape) > 0").select(
        F.col("rank.key").alias(key), "sheet.*", "shape"
    )


def compute_visible_pieces(
    pieces: Iterable[Piece], box: Sequence[float]
) -> list[Piece]:
    """Return the visible parts of ``pieces`` in a box, buffering only a few results per level."""
    pieces, stack = iter(pieces), []
    while chunk := list(islice(pieces, SHAPES_AT_ONCE)):
        stack.append((0, _overlay_by_priority(chunk, box)))
        while len(top := stack[-MERGE_FAN_IN:]) == MERGE_FAN_IN:
            levels, merged = zip(*top)
            if levels[0] != levels[-1]:
                break
            stack[-MERGE_FAN_IN:] = [
                (levels[0] + 1, _overlay_by_priority(chain(*merged), box))
            ]
    remaining = [piece for _, merged in stack for piece in merged]
    return _overlay_by_priority(remaining, box) if len(stack) > 1 else remaining


def _overlay_by_priority(pieces: Iterable[Piece], box: Sequence[float]) -> list[Piece]:
    ranks, regions = zip(*sorted(pieces, key=itemgetter(0)))
    visible = zip(ranks, sweep_layers(regions, box))
    return [(rank, Region(edges, beyond=False)) for rank, edges in visible if edges]


def _merged(
    parts: DataFrame,
    sheet_size_m: float,
    decode: Callable[[pa.RecordBatch], Iterator[Region]],
) -> DataFrame:
    """Merge consecutive rows with the same ``sheet`` into their visible pieces.

    Each piece is returned both as ``exact`` fractions and as a rounded ``shape``.
    """
    output_exprs = (
        "true AS is_first",
        "'' AS exact",
        f"CAST(NULL AS {SHAPE_TYPE}) AS shape",
    )
    schema = parts.selectExpr("sheet", "rank", *output_exprs).schema
    arrow_schema = to_arrow_schema(schema)

    def merge_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        get_rank = itemgetter("height", "key")
        rows = chain.from_iterable(
            zip(
                batch["sheet"].to_pylist(),
                zip(map(get_rank, batch["rank"].to_pylist()), decode(batch)),
            )
            for batch in batches
        )
        for sheet, group in groupby(rows, itemgetter(0)):
            box = [
                (coord + offset) * sheet_size_m
                for offset in (0, 1)
                for coord in sheet.values()
            ]
            for index, (rank, piece) in enumerate(
                compute_visible_pieces(map(itemgetter(1), group), box)
            ):
                exact = " ".join(map(str, chain(*piece.edges)))
                rounded = (Segment(*map(float, edge), 0, 0) for edge in piece.edges)
                shape = link_rings(
                    segment for segment in rounded if segment[:2] != segment[2:4]
                )
                yield dict(
                    zip(arrow_schema.names, (sheet, rank, index == 0, exact, shape))
                )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = merge_sheets(batches)
        while rows := list(islice(merged, 256)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return parts.mapInArrow(merge_partition, schema)


def _decode_indexed_regions(batch: pa.RecordBatch) -> Iterator[Region]:
    return decode_regions(batch["edges"], batch["odd"])


def _parse_exact_regions(batch: pa.RecordBatch) -> Iterator[Region]:
    for exact in batch["exact"].to_pylist():
        values = tuple(map(Fraction, exact.split()))
        yield Region(
            [values[i : i + 4] for i in range(0, len(values), 4)], beyond=False
        )
