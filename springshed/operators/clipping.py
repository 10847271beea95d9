"""Clip and erase operations for polygons and lines against region boundaries.

Each shape is paired with the regions it overlaps, and each pair receives only the region edges near
the shape. Pairs with many edges are partitioned into horizontal slabs that are swept in separate
tasks. The sweep emits only segments of the input edges, never slab boundaries, so the output has no
seams. Runtime is near-linear in the number of edges and intersections.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators.grid import CELL_COLUMNS, explode_edge_cells
from springshed.operators.joins import join_skewed, estimate_task_count, union_all
from springshed.operators.polygons import PolygonIndex, extract_outlines
from springshed.operators.sweep import (
    REGION_ID_FIELD,
    difference_boundary,
    segments_to_shape,
    intersection_boundary,
)
from springshed.sources.scratch import materialize

# Target number of edges per slab. Pairs with more edges than this are split into slabs.
SLAB_EDGES = 1024

# Line segments shorter than this (in metres) are rounding noise between coincident intersections.
SLIVER_TOLERANCE_M = 1e-6

# A shape's window is its bounding box padded by this many metres, so no vertex lies on its boundary.
_MARGIN_M = 1.0


def clip_shapes(
    shapes: DataFrame,
    keys: Sequence[str],
    regions: PolygonIndex,
    slab_edges: int = SLAB_EDGES,
) -> DataFrame:
    """Intersect each ``shape`` with each region, returning both keys and the clipped ``shape``.

    Both inputs use the even-odd fill rule, so their rings need not be valid. Output rings are closed
    and non-crossing, with exteriors counterclockwise and holes clockwise. Pairs that only touch
    produce no row. ``is_whole`` is true when no region boundary is near the shape, so the result is
    the entire shape.

    A shape is swept once per region it intersects, so the index should hold the larger polygons.
    """
    shape_edges = _extract_edges_and_window(shapes, keys)
    pair = [*keys, *regions.keys]
    windows = shape_edges.drop("own")
    nearby_edges = regions.edges_near(windows, "window").select(*pair, "edge")
    enclosing = regions.join(
        windows.withColumn("corner", _window_origin()), "corner"
    ).select(*pair)
    grouped = union_all([nearby_edges, enclosing], fill=True).groupBy(*pair)
    pairs = materialize(grouped.agg(F.collect_set("edge").alias("border"))).hint(
        "merge"
    )
    return _trace_pieces(pairs.join(shape_edges, list(keys)), pair, regions, slab_edges)


def erase_shapes(
    shapes: DataFrame,
    keys: Sequence[str],
    regions: PolygonIndex,
    slab_edges: int = SLAB_EDGES,
) -> DataFrame:
    """Subtract all regions from each ``shape``, with the ring conventions of :func:`clip_shapes`.

    Each shape is swept once against all regions, so regions may overlap or share boundaries without
    leaving slivers. Region edges are only collected per slab, regardless of how many fall within one
    shape. Fully erased shapes produce no row.
    """
    shape_edges = _extract_edges_and_window(shapes, keys)
    region_id = F.xxhash64(*regions.keys).alias(REGION_ID_FIELD)
    nearby_edges = regions.edges_near(shape_edges.drop("own"), "window").select(
        *keys, "window", region_id, "edge.*"
    )
    edge_dfs = shape_edges.select(
        *keys, "window", F.inline("own")
    ), nearby_edges.distinct().drop("number")
    edges = materialize(union_all(edge_dfs, fill=True))
    height = _slab_height(F.count("*"), F.expr("sum(abs(y2 - y1))"), slab_edges)
    heights = edges.groupBy(*keys, "window").agg(height.alias("height")).drop("window")
    slabs = materialize(
        _group_edges_by_slab(join_skewed(edges, heights.hint("merge"), keys), keys)
    )

    corners = slabs.select(*keys, "slab", _window_origin().alias("corner"))
    enclosing = regions.join_enclosing(corners, "corner").groupBy(*keys, "slab")
    enclosing = enclosing.agg(F.collect_list(region_id).alias("around")).hint("merge")
    slabs = slabs.join(enclosing, [*keys, "slab"], "left")
    enclosing_ids = F.coalesce("around", F.array())
    x = F.col("window.min_x")
    y = F.col("window.min_y")
    crossed_ids = F.filter("border", lambda edge: planar.ray_crosses_edge(edge, x, y))[
        REGION_ID_FIELD
    ]
    external_crossings = F.concat(enclosing_ids, crossed_ids)
    segments = difference_boundary(
        F.col("own"), F.col("border"), F.col("window"), external_crossings
    )
    # A region that contains a slab's corner and has no edges in the slab erases it entirely.
    remaining_slabs = slabs.filter(
        F.size(F.array_except(enclosing_ids, F.col("border")[REGION_ID_FIELD])) == 0
    )
    return _assemble_shapes(
        _collect_segments(
            remaining_slabs.select(*keys, segments.alias("segments")), keys
        ),
        keys,
    )


def clean_shapes(
    shapes: DataFrame, keys: Sequence[str], slab_edges: int = SLAB_EDGES
) -> DataFrame:
    """Normalize each ``shape`` to the ring conventions of :func:`clip_shapes`, dropping empty ones."""
    shape_edges = _extract_edges_and_window(shapes, keys).withColumn(
        "border", F.slice("own", 1, 0)
    )
    return _trace_pieces(shape_edges, keys, None, slab_edges).drop("is_whole")


def compute_area_shares(
    shapes: DataFrame, key: str, regions: PolygonIndex
) -> DataFrame:
    """Compute the fraction (``share``) of each shape's area in each region it overlaps."""
    area = planar.bind_once(planar.shape_edges(F.col("shape")), planar.signed_area)
    clipped = materialize(
        clip_shapes(shapes, [key], regions).withColumn("area", area).drop("shape")
    )
    partial_overlaps = clipped.filter("NOT is_whole AND area > 0").hint("merge")
    full_shapes = clean_shapes(shapes.join(partial_overlaps, key, "left_semi"), [key])
    share = F.least(F.try_divide("area", "total"), F.lit(1.0))
    share_dfs = (
        partial_overlaps.join(
            full_shapes.select(key, area.alias("total")), key
        ).withColumn("share", share),
        clipped.filter("is_whole").withColumn("share", F.lit(1.0)),
    )
    return union_all(df.select(key, *regions.keys, "share") for df in share_dfs)


def _extract_edges_and_window(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the edges (``own``) and padded bounding box (``window``) of each non-empty shape."""
    mins = (F.col(f"box.min_{axis}") - _MARGIN_M for axis in "xy")
    maxs = (F.col(f"box.max_{axis}") + _MARGIN_M for axis in "xy")
    outline = F.struct(
        F.col("edges").alias("own"), planar.make_box(*mins, *maxs).alias("window")
    )
    # Drop empty shapes with a generator, since a filter would recompute the edges.
    non_empty_outline = F.inline(F.when(F.size("edges") > 0, F.array(outline)))
    return extract_outlines(shapes, keys).select(*keys, non_empty_outline)


def _window_origin() -> Column:
    return F.expr("named_struct('x', window.min_x, 'y', window.min_y)")


def _trace_pieces(
    pairs: DataFrame, pair: Sequence[str], regions: PolygonIndex | None, slab_edges: int
) -> DataFrame:
    """Build each row's clipped shape from its ``own`` edges, ``window`` and region ``border``."""
    pairs, pair = pairs.withColumn("is_whole", F.size("border") == 0), [
        *pair,
        "is_whole",
    ]
    fits_one_slab = F.size("own") + F.size("border") <= slab_edges
    multi_slab = _swept(
        _split_into_slabs(pairs.filter(~fits_one_slab), pair, slab_edges), pair, regions
    )
    single_slab = _swept(pairs.filter(fits_one_slab), pair, regions)
    return union_all(
        _assemble_shapes(df, pair)
        for df in (single_slab, _collect_segments(multi_slab, pair))
    )


def _collect_segments(slabs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate ``segments`` across slabs per key. No group is larger than its output shape."""
    return slabs.groupBy(*keys).agg(
        F.flatten(F.collect_list("segments")).alias("segments")
    )


def _assemble_shapes(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each row's ``segments`` into a ``shape``, dropping rows that enclose no area."""
    rings_df = segments_df.select(
        *keys, segments_to_shape(F.col("segments")).alias("rings")
    )
    return rings_df.selectExpr(
        *keys, "explode(IF(size(rings) > 0, array(rings), NULL)) AS shape"
    )


def _split_into_slabs(
    pairs: DataFrame, pair: Sequence[str], slab_edges: int
) -> DataFrame:
    """Split each pair into one row per horizontal slab of its window."""
    endpoint_fields = "'x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2"
    tagged_edges = [
        F.expr(
            f"transform({edge_col}, e -> named_struct({endpoint_fields}, '{REGION_ID_FIELD}', bigint({region_id})))"
        )
        for edge_col, region_id in (("own", "NULL"), ("border", "0"))
    ]
    total_dy = planar.array_sum(
        F.transform("edges", lambda edge: F.abs(edge["y2"] - edge["y1"]))
    )
    height = _slab_height(F.size("edges"), total_dy, slab_edges)
    with_height = pairs.withColumn("edges", F.concat(*tagged_edges)).withColumn(
        "height", height
    )
    return _group_edges_by_slab(
        with_height.select(*pair, "window", "height", F.inline("edges")), pair
    )


def _slab_height(n_edges: Column, total_dy: Column, slab_edges: int) -> Column:
    """Compute the slab height for a ``window``, as a power of two so that dividing by it is exact.

    Slabs are at least as tall as the mean edge, so on average an edge spans at most two slabs.
    """
    min_height = (
        F.greatest(F.expr("window.max_y - window.min_y") * slab_edges, total_dy)
        / n_edges
    )
    return F.pow(2.0, F.ceil(F.log2(min_height)))


def _group_edges_by_slab(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group edges into slabs of the given ``height``. Each slab includes its north boundary.

    Edges without a region id are collected into ``own``, and the rest into ``border``.
    """
    south = F.col("window.min_y")
    north = F.col("window.max_y")
    height = F.col("height")
    y_range = F.greatest(F.least("y1", "y2"), south), F.least(
        F.greatest("y1", "y2"), north
    )
    endpoint_cols = ("x1", "y1", "x2", "y2")
    slab = F.col("slab")
    window = F.col("window").withField("min_y", F.greatest(south, (slab - 1) * height))
    return (
        edges.withColumn(
            "slab", F.explode(F.sequence(*(F.ceil(y / height) for y in y_range)))
        )
        .repartition(estimate_task_count(edges.sparkSession, 0), *keys, "slab")
        .groupBy(*keys, "slab", "window", "height")
        .agg(
            F.collect_list(
                F.when(F.isnull(REGION_ID_FIELD), F.struct(*endpoint_cols))
            ).alias("own"),
            F.collect_list(
                F.when(
                    F.isnotnull(REGION_ID_FIELD),
                    F.struct(*endpoint_cols, REGION_ID_FIELD),
                )
            ).alias("border"),
        )
        .withColumn("window", window.withField("max_y", F.least(north, slab * height)))
    )


def _swept(
    slabs: DataFrame, pair: Sequence[str], regions: PolygonIndex | None
) -> DataFrame:
    """Sweep each slab into ``segments``, using the index for the parity of edges outside the slab."""
    external_parity = F.lit(True)
    if regions is not None:
        x, y = F.col("corner.x"), F.col("corner.y")
        slabs = regions.with_own_cell(
            slabs.withColumn("corner", _window_origin()), "corner"
        )
        local_parity = planar.has_odd_count(
            F.col("border"), lambda edge: planar.ray_crosses_edge(edge, x, y)
        )
        external_parity = regions.encloses(F.col("cell"), x, y) != local_parity
    segments = intersection_boundary(
        F.col("own"), F.col("border"), F.col("window"), external_parity
    )
    return slabs.select(*pair, segments.alias("segments"))


def clip_lines(
    lines: DataFrame, keys: Sequence[str], regions: PolygonIndex
) -> DataFrame:
    """Return the maximal intervals of each ``line`` (a single straight edge) covered by a region.

    Each row has both keys, the ``line``, and ``entry_m`` and ``exit_m`` in metres from its start.
    Running along a ring counts as covered; touching one at a single point does not.

    A line is tested only against edges in the grid cells it crosses. It is split at every
    intersection and each segment's midpoint is looked up in the index, so an error at one
    intersection cannot propagate.
    """
    line, pair = F.col("line"), [*keys, *regions.keys]
    lines = lines.select(*keys, line)
    length = planar.edge_length(line)
    crossed_cells = explode_edge_cells(lines, line, regions.size).join(
        regions.on_outline(), CELL_COLUMNS
    )
    candidates = crossed_cells.select(*pair, line, F.explode("edges").alias("edge"))
    intersections = candidates.filter(planar.edges_intersect(line, F.col("edge")))
    intersections = intersections.select(
        *pair, line, *_intersection_range(line, F.col("edge"))
    )
    starts = regions.join(
        lines.withColumn("start", planar.interpolate_point(line, F.lit(0.0))), "start"
    )
    # Emit +1 where an intersection starts and -1 where it ends, to track overlaps with a ring.
    events = union_all([intersections, starts.drop("start")], fill=True).selectExpr(
        *pair,
        "line",
        "stack(3, 0D, 0, zeroifnull(first), 1, zeroifnull(last), -1) AS (at, opens)",
    )
    window_spec = Window.partitionBy(*pair).orderBy("entry_m")
    segments = (
        events.repartition(*keys)
        .groupBy(
            *pair, line, F.least(F.greatest("at", F.lit(0.0)), length).alias("entry_m")
        )
        .agg(F.sum("opens").alias("opens"))
        .withColumn("exit_m", F.coalesce(F.lead("entry_m").over(window_spec), length))
        .withColumn("on_ring", F.sum("opens").over(window_spec) > 0)
        .filter(F.col("exit_m") - F.col("entry_m") > SLIVER_TOLERANCE_M)
        .withColumn(
            "middle", planar.interpolate_point(line, F.expr("(entry_m + exit_m) / 2"))
        )
    )
    is_covered = F.col("on_ring") | F.col("covered")
    # Gaps and islands: covered segments with the same number of preceding gaps form one interval.
    return (
        regions.with_covered(segments, "middle")
        .withColumn("gaps", F.count_if(~is_covered).over(window_spec))
        .filter(is_covered)
        .groupBy(*pair, line, "gaps")
        .agg(F.min("entry_m").alias("entry_m"), F.max("exit_m").alias("exit_m"))
        .drop("gaps")
    )


def _intersection_range(line: Column, edge: Column) -> tuple[Column, Column]:
    """Return the ``first`` and ``last`` distance along a line at which it intersects an edge.

    Assumes that the two intersect.
    """
    run = line["x2"] - line["x1"]
    rise = line["y2"] - line["y1"]
    length = planar.edge_length(line)
    endpoints = [
        (edge[f"x{end}"] - line["x1"], edge[f"y{end}"] - line["y1"]) for end in "12"
    ]
    start, end = ((dx * run + dy * rise) / F.nullifzero(length) for dx, dy in endpoints)
    start_offset, end_offset = (run * dy - rise * dx for dx, dy in endpoints)
    crossing = start + (end - start) * F.try_divide(
        start_offset, start_offset - end_offset
    )
    return (
        F.coalesce(crossing, F.least(start, end)).alias("first"),
        F.coalesce(crossing, F.greatest(start, end)).alias("last"),
    )
