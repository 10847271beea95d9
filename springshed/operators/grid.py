"""Square grid cells, used as join and grouping keys for spatial operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.district import GRID_CELL_M
from springshed.functions.planar import edge_bbox, edge_x_at_y

CELL_COLUMNS = ["cell_x", "cell_y"]

# Padding around edges in metres, so that rounding errors never drop a cell that an edge touches.
_TOLERANCE_M = 1e-6

# Side length, in cells, of the blocks used as join keys in the neighbour search.
_BLOCK_CELLS = 8


def with_cell(
    df: DataFrame, x: Column, y: Column, cell_size: float = GRID_CELL_M
) -> DataFrame:
    """Add a point's grid cell; a point on a grid line belongs to the cell east or north of it."""
    return df.withColumns(
        {"cell_x": F.floor(x / cell_size), "cell_y": F.floor(y / cell_size)}
    )


def cell_id() -> Column:
    """Encode a row's cell as a single integer that sorts by ``cell_x`` and then ``cell_y``."""
    return F.shiftleft("cell_x", 32) + F.col("cell_y")


def explode_box_cells(df: DataFrame, bbox: Column, cell_size: float) -> DataFrame:
    """Explode each row into one row per cell that its bounding box overlaps."""
    for axis in "xy":
        cells = _cells_between(bbox[f"min_{axis}"], bbox[f"max_{axis}"], cell_size)
        df = df.withColumn(f"cell_{axis}", F.explode(cells))
    return df


def explode_edge_cells(
    df: DataFrame, edge: Column, cell_size: float, margin: float = 0.0
) -> DataFrame:
    """Explode each row into one row per cell that its edge may pass within ``margin`` of.

    The cells follow the edge's slope. ``westmost`` marks the first such cell in each grid row.
    """
    padding = margin + _TOLERANCE_M
    bbox = edge_bbox(edge)
    df = df.withColumn(
        "cell_y",
        F.explode(
            _cells_between(bbox["min_y"] - padding, bbox["max_y"] + padding, cell_size)
        ),
    )
    south = F.greatest(F.col("cell_y") * cell_size - padding, bbox["min_y"])
    north = F.least((F.col("cell_y") + 1) * cell_size + padding, bbox["max_y"])
    x_bounds = (
        F.coalesce(edge_x_at_y(edge, south), edge["x1"]),
        F.coalesce(edge_x_at_y(edge, north), edge["x2"]),
    )
    x_cells = _cells_between(
        F.least(*x_bounds) - padding, F.greatest(*x_bounds) + padding, cell_size
    )
    df = df.select("*", F.posexplode(x_cells).alias("westmost", "cell_x"))
    return df.withColumn("westmost", F.col("westmost") == 0)


def neighbouring_cell_pairs(cells: DataFrame, reach: int) -> DataFrame:
    """Return unique cell pairs at most ``reach`` apart on both axes, as structs ``a`` and ``b``.

    ``cells`` has one row per cell. The self-join is keyed on small blocks, and only cells near a
    block border are replicated, so the work per cell is bounded regardless of grid density.
    """
    x, y = F.col("cell_x"), F.col("cell_y")
    base = cells.select(
        F.struct("*").alias("a"),
        F.floor(x / _BLOCK_CELLS).alias("block_x"),
        F.floor(y / _BLOCK_CELLS).alias("block_y"),
    )
    replicated = cells.select(
        F.struct("*").alias("b"),
        F.explode(_cells_between(x - reach, x, _BLOCK_CELLS)).alias("block_x"),
        F.explode(_cells_between(y - reach, y + reach, _BLOCK_CELLS)).alias("block_y"),
    )
    dx = F.col("b.cell_x") - F.col("a.cell_x")
    dy = F.col("b.cell_y") - F.col("a.cell_y")
    is_ordered_pair = (dx > 0) | ((dx == 0) & (dy > 0))
    return (
        base.join(replicated, ["block_x", "block_y"])
        .filter(is_ordered_pair & (dx <= reach) & (F.abs(dy) <= reach))
        .select("a", "b")
    )


def _cells_between(low: Column, high: Column, cell_size: float) -> Column:
    return F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
