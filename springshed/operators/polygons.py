"""Exact spatial joins against polygons, implemented as equi-joins on grid cells.

A shape covers a point that lies on one of its rings or is inside it by the even-odd rule. The index
splits every shape into cells. A cell stores only the edges that pass through it, plus one parity
bit that summarizes the remaining edges, so a point-in-polygon test costs the same for a triangle as
for a basin with 3,000 vertices.

Cells without edges are merged into quadtree blocks, so a shape's row count grows with its perimeter
rather than its area. A block at ``level`` n is 2**n cells wide and is identified by its south-west
cell. A point is looked up once per level that the index uses.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators.grid import CELL_COLUMNS, explode_edge_cells, with_cell
from springshed.sources.scratch import materialize_lookup

# By default only every third level is used, which trades a few more index rows for fewer lookups.
LEVEL_STEP = 3

_BLOCK_COLUMNS = ["level", "block_x", "block_y"]


def extract_outlines(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``edges`` and the bounding ``box`` of each row's ``shape``."""
    rings = F.col("rings")
    return shapes.select(
        *keys, planar.drop_incomplete_vertices(F.col("shape")).alias("rings")
    ).select(
        *keys,
        planar.shape_edges(rings).alias("edges"),
        planar.shape_bbox(rings).alias("box"),
    )


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial index of shapes split into grid cells.

    ``cells`` has one row per shape and cell or block that the shape may cover. Each row holds the
    ``keys``, the shape's bounding ``box``, the ``level``, the cell coordinates, the ``edges`` that
    may pass through the cell (each with its ``number`` in the shape), and the parity bit ``odd``.
    That bit is true if an odd number of the remaining edges cross the line through the cell's south
    side, east of the cell. Levels are multiples of ``level_step``.
    """

    cells: DataFrame
    keys: tuple[str, ...]
    size: float
    level_step: int = LEVEL_STEP

    @classmethod
    def build(
        cls,
        shapes: DataFrame,
        keys: Sequence[str],
        size: float,
        level_step: int = LEVEL_STEP,
    ) -> "PolygonIndex":
        """Index the ``shape`` column. ``keys`` identify a shape and are included in join results."""
        east_to_west_window = Window.partitionBy(*keys, "cell_y").orderBy(
            F.desc("cell_x")
        )
        is_odd = (F.sum("count").over(east_to_west_window) - F.col("count")) % 2 == 1
        # Every group below comes from a single shape, which bounds its size.
        leaves = _quadtree_leaves(
            shapes.select(*keys, "shape").repartition(*keys), keys, size
        )
        covered = leaves.withColumn("odd", is_odd).filter("odd OR size(edges) > 0")
        level_expr = f"level - level % {level_step}"
        corner_exprs = (
            f"explode(sequence({c}, {c} + shiftleft(1L, level) - 1, shiftleft(1L, {level_expr}))) AS {b}"
            for c, b in zip(CELL_COLUMNS, _BLOCK_COLUMNS[1:])
        )
        cells = covered.selectExpr(
            *keys, "box", f"{level_expr} AS used", *corner_exprs, "edges", "odd"
        )
        renames = dict(zip(["used", *_BLOCK_COLUMNS[1:]], ["level", *CELL_COLUMNS]))
        return cls(cells.withColumnsRenamed(renames), tuple(keys), size, level_step)

    def stored(self) -> "PolygonIndex":
        """Materialize the index as a table, so that joins broadcast it only if it is small."""
        return replace(self, cells=materialize_lookup(self.cells))

    def on_outline(self) -> DataFrame:
        """Return the cells that contain edges."""
        return self.cells.filter(F.size("edges") > 0).drop("level")

    def at_cells(self, df: DataFrame) -> DataFrame:
        """Join rows that have cell coordinates to the index rows for that cell, at any level."""
        probes = _explode_block_levels(df, self._levels)
        return probes.join(self._blocks(), _BLOCK_COLUMNS).drop(*_BLOCK_COLUMNS)

    def join(self, df: DataFrame, point_col: str = "shape") -> DataFrame:
        """Join each row to the keys of the shapes that cover its point.

        ``df`` must not share any column names with ``cells``.
        """
        return self._join_where(df, point_col, self._covers)

    def join_enclosing(self, df: DataFrame, point_col: str) -> DataFrame:
        """Like :meth:`join`, but assign a point on a ring to one side, as :meth:`encloses` does."""
        return self._join_where(df, point_col, self._is_odd)

    def with_own_cell(self, df: DataFrame, point_col: str) -> DataFrame:
        """For rows with a shape's keys, add that shape's ``cell`` at the row's point, or null."""
        probes = with_cell(df, F.col(point_col)["x"], F.col(point_col)["y"], self.size)
        for level in self._levels:
            blocks = self._blocks().filter(F.col("level") == level)
            payload = F.struct("box", "edges", "odd").alias(f"level_{level}")
            join_keys = [*self.keys, *_BLOCK_COLUMNS]
            probes = _explode_block_levels(probes, [level]).join(
                blocks.select(*join_keys, payload), join_keys, "left"
            )
        cell = F.coalesce(*(f"level_{level}" for level in self._levels))
        for name in CELL_COLUMNS:
            cell = cell.withField(name, F.col(name))
        return probes.select(*df.columns, cell.alias("cell"))

    def with_covered(self, df: DataFrame, point_col: str = "shape") -> DataFrame:
        """For rows with a shape's keys, flag whether the row's point is ``covered`` by that shape."""
        is_covered = self.covers(
            F.col("cell"), F.col(point_col)["x"], F.col(point_col)["y"]
        )
        with_cell_df = self.with_own_cell(df, point_col)
        return with_cell_df.withColumn("covered", is_covered.eqNullSafe(True)).drop(
            "cell"
        )

    def edges_near(self, df: DataFrame, box_col: str) -> DataFrame:
        """Join each row to every ``edge`` that intersects its box, along with the shape's keys.

        The result may include a few nearby false positives, and an edge is repeated once per cell.
        Each box is looked up in at most 81 blocks, at a level chosen for its size. Outline cells
        are replicated under their enclosing block at each of those levels.
        """
        extent, cell_bounds = self._extent, {}
        for axis in "xy":
            box_bounds = F.col(f"{box_col}.min_{axis}"), F.col(f"{box_col}.max_{axis}")
            low, high = (F.floor(bound / self.size) for bound in box_bounds)
            cell_bounds[f"first_{axis}"] = F.greatest(
                low, F.lit(extent[f"first_{axis}"])
            )
            cell_bounds[f"last_{axis}"] = F.least(high, F.lit(extent[f"last_{axis}"]))
        span_expr = "greatest(last_x - first_x, last_y - first_y, 1)"
        probes = df.withColumns(cell_bounds).filter(
            "first_x <= last_x AND first_y <= last_y"
        )
        level_expr = f"int((length(bin({span_expr})) - 1) DIV {LEVEL_STEP} * {LEVEL_STEP}) AS level"
        block_exprs = (
            f"explode(sequence(first_{axis} >> level, last_{axis} >> level)) AS block_{axis}"
            for axis in "xy"
        )
        max_span = max(
            extent.last_x - extent.first_x, extent.last_y - extent.first_y, 1
        )
        outline_cells = _explode_block_levels(
            self.on_outline(), range(0, max_span.bit_length(), LEVEL_STEP)
        )
        return (
            probes.selectExpr("*", level_expr)
            .selectExpr("*", *block_exprs)
            .join(outline_cells, _BLOCK_COLUMNS)
            .filter(
                "cell_x BETWEEN first_x AND last_x AND cell_y BETWEEN first_y AND last_y"
            )
            .select(*df.columns, *self.keys, F.explode("edges").alias("edge"))
            .filter(
                planar.boxes_intersect(planar.edge_bbox(F.col("edge")), F.col(box_col))
            )
        )

    def covered_blocks(self) -> DataFrame:
        """Return the closed cells and blocks each shape intersects, with an ``on_outline`` flag."""
        west = F.col("cell_x") * self.size
        south = F.col("cell_y") * self.size
        cell_box = planar.make_box(west, south, west + self.size, south + self.size)
        intersects_edge = F.exists(
            "edges", lambda edge: planar.edge_intersects_box(edge, cell_box)
        )
        on_outline = F.when(intersects_edge, True).when(
            self._covers(west, south), False
        )
        # Exploding the flag drops non-intersecting cells without evaluating it a second time.
        outline_flag = F.explode(F.array_compact(F.array(on_outline))).alias(
            "on_outline"
        )
        return self.cells.select(*self.keys, "level", *CELL_COLUMNS, outline_flag)

    def covered_cells(self) -> DataFrame:
        """Like :meth:`covered_blocks`, but with every block exploded into its cells."""
        return explode_blocks_to_cells(self.covered_blocks())

    def covers(self, index_row: Column, x: Column, y: Column) -> Column:
        """Check whether a point lies in both the cell and the shape of an index row struct."""
        cell_x = F.floor(x / self.size)
        cell_y = F.floor(y / self.size)
        in_cell = (index_row["cell_x"] == cell_x) & (index_row["cell_y"] == cell_y)
        return in_cell & self._covers(x, y, index_row.getField)

    def encloses(self, index_row: Column, x: Column, y: Column) -> Column:
        """Check whether an odd number of a shape's edges pass east of a point in the row's cell.

        Returns false for a null row, which represents a cell outside the shape.
        """
        return self._is_odd(x, y, index_row.getField).eqNullSafe(True)

    @cached_property
    def _extent(self) -> Row:
        """The highest level in use (``top``), and the first and last cell along each axis."""
        aggs = {"top": F.max("level")}
        for axis, cell_col in zip("xy", CELL_COLUMNS):
            aggs |= {f"first_{axis}": F.min(cell_col), f"last_{axis}": F.max(cell_col)}
        return self.cells.agg(
            *(F.zeroifnull(v).alias(name) for name, v in aggs.items())
        ).first()

    @property
    def _levels(self) -> range:
        return range(0, self._extent.top + 1, self.level_step)

    def _join_where(
        self,
        df: DataFrame,
        point_col: str,
        predicate: Callable[[Column, Column], Column],
    ) -> DataFrame:
        x = F.col(point_col)["x"]
        y = F.col(point_col)["y"]
        matches = self.at_cells(with_cell(df, x, y, self.size)).filter(predicate(x, y))
        return matches.drop(*CELL_COLUMNS, "box", "edges", "odd")

    def _blocks(self) -> DataFrame:
        return self.cells.selectExpr("*", *_block_index_exprs()).drop(*CELL_COLUMNS)

    def _covers(
        self, x: Column, y: Column, get_field: Callable[[str], Column] = F.col
    ) -> Column:
        """Check whether the shape of an index row covers a point in that row's cell."""
        edges = get_field("edges")
        on_ring = F.exists(edges, lambda edge: planar.is_on_edge(edge, x, y))
        inside = (F.size(edges) == 0) | self._is_odd(x, y, get_field)
        return planar.box_contains(get_field("box"), x, y) & (inside | on_ring)

    def _is_odd(
        self, x: Column, y: Column, get_field: Callable[[str], Column] = F.col
    ) -> Column:
        """Check whether an odd number of edges pass east of a point in an index row's cell.

        The cell's own edges are tested directly by ray casting. For the remaining edges, ``odd``
        gives the parity along the cell's south line. Between that line and the point, the parity
        changes only where one of those edges shares a vertex with an edge of the cell.
        """
        south = get_field("cell_y") * self.size

        def is_swept_by_ray(vertex_x: Column, vertex_y: Column) -> Column:
            return (vertex_x > x) & ((vertex_y > south) != (vertex_y > y))

        def flips_parity(edge: Column) -> Column:
            one_end_swept = is_swept_by_ray(edge["x1"], edge["y1"]) != is_swept_by_ray(
                edge["x2"], edge["y2"]
            )
            return planar.ray_crosses_edge(edge, x, y) != one_end_swept

        return get_field("odd") != planar.has_odd_count(
            get_field("edges"), flips_parity
        )


def explode_blocks_to_cells(blocks: DataFrame) -> DataFrame:
    """Explode each index row into one row per cell of its block."""
    for name in CELL_COLUMNS:
        explode_expr = f"explode(sequence({name}, {name} + shiftleft(1L, level) - 1))"
        blocks = blocks.withColumn(name, F.expr(explode_expr))
    return blocks.drop("level")


def _quadtree_leaves(shapes: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Return the cells on each outline and the largest edge-free blocks next to them.

    Those blocks are the empty quadrants of blocks that contain an edge, so interior cells are never
    enumerated. ``count`` is the number of south-line edge crossings attributed to the cell.
    """
    edge, is_cell = F.col("edge"), F.col("level") == 0
    numbered_edges = extract_outlines(shapes, keys).select(
        *keys, "box", F.posexplode("edges")
    )
    edges = numbered_edges.withColumn(
        "edge", F.col("col").withField("number", F.col("pos"))
    )
    crosses_south_line = F.col("westmost") & planar.edge_spans_y(
        edge, F.col("cell_y") * size
    )
    # A block that is wider than the shape cannot lie inside it.
    min_span = F.expr("least(box.max_x - box.min_x, box.max_y - box.min_y)") / size
    max_level = (
        F.when(min_span >= 1, F.floor(F.log2(min_span)) + 1).otherwise(0).cast("int")
    )
    quadrant_expr = "getbit(cell_x, level - 1) + 2 * getbit(cell_y, level - 1)"
    nodes = (
        explode_edge_cells(edges, edge, size)
        .withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .groupBy(*keys, "box", "level", *map(F.expr, _block_index_exprs()))
        .agg(
            F.collect_list(F.when(is_cell, edge)).alias("edges"),
            F.count_if(is_cell & crosses_south_line).alias("count"),
            F.expr(
                f"bit_or(IF(level = 0, 14, shiftleft(1, {quadrant_expr}))) AS taken"
            ),
        )
    )
    # A level-0 cell is emitted as its own quadrant 0; the mask 14 (0b1110) excludes the other three.
    leaves = nodes.selectExpr("*", "explode(array(0, 1, 2, 3)) AS quarter")
    leaves = leaves.filter("getbit(taken, quarter) = 0")
    child_level = "greatest(level - 1, 0)"
    corner_exprs = (
        f"(block_{axis} << level) + (bigint(getbit(quarter, {bit})) << {child_level}) AS cell_{axis}"
        for bit, axis in enumerate("xy")
    )
    return leaves.selectExpr(
        *keys, "box", *corner_exprs, f"{child_level} AS level", "edges", "count"
    )


def _block_index_exprs() -> list[str]:
    return [f"shiftright(cell_{axis}, level) AS block_{axis}" for axis in "xy"]


def _explode_block_levels(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode each row into one row per level, adding the block that contains its cell."""
    level = F.explode(F.lit(list(levels))) if len(levels) > 1 else F.lit(levels[0])
    return (
        df.drop(*_BLOCK_COLUMNS)
        .withColumn("level", level)
        .selectExpr("*", *_block_index_exprs())
    )


def join_nearby_outlines(
    df: DataFrame, shapes: DataFrame, keys: Sequence[str], within: float, size: float
) -> DataFrame:
    """Join each distinct row to every shape whose outline is ``within`` metres of its point.

    Adds the shape's keys and the minimum ``distance``. Both inputs must store their geometry in a
    ``shape`` column.
    """
    edge = F.col("edge")
    x = F.col("shape.x")
    y = F.col("shape.y")
    edges = extract_outlines(shapes, keys).select(
        *keys, F.explode("edges").alias("edge")
    )
    edge_cells = materialize_lookup(
        explode_edge_cells(edges, edge, size, margin=within).drop("westmost")
    )
    return (
        with_cell(df, x, y, size)
        .join(edge_cells, CELL_COLUMNS)
        .withColumn("distance", planar.distance_to_edge(edge, x, y))
        .filter(F.col("distance") <= within)
        .groupBy(*df.columns, *keys)
        .agg(F.min("distance").alias("distance"))
    )
