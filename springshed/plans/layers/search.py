"""Secondary indexes for querying a published layer by fields other than its sort key.

A single narrow index table is stored alongside the layer. It has one row per non-null value of each
indexed ``field``, holding the ``text`` or a point's ``x`` and ``y``, plus the layer row's ID.
Text is sorted and points are Z-ordered, so Parquet skips most pages of the index. IDs increase
across the layer's files, so the lookup by ID then skips most pages of the layer too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.operators.conform import POINT_TYPE, Layer
from springshed.operators.grid import CELL_COLUMNS, with_cell
from springshed.sources.layout import (
    DATA_SKIPPING_OPTIONS,
    z_order_index,
    prune_by_key_ranges,
    range_partition_and_sort,
)
from springshed.sources.store import Release


def write_index(release: Release, layer: Layer, stored: DataFrame) -> None:
    """Build the secondary index for a layer's stored rows and write it to the same release."""

    def build_entry_expr(field: str) -> str:
        text = f"`{field}`"
        x = "double(NULL)"
        y = "double(NULL)"
        if layer.fields[field] == POINT_TYPE:
            text = "string(NULL)"
            x = f"`{field}`.x"
            y = f"`{field}`.y"
        return f"named_struct('field', '{field}', 'text', {text}, 'x', {x}, 'y', {y})"

    inline_expr = f"inline(array({', '.join(map(build_entry_expr, layer.indexed))}))"
    entries = stored.selectExpr(inline_expr, layer.id_column).filter(
        "text IS NOT NULL OR x IS NOT NULL"
    )
    with_z_index = (
        with_cell(entries, F.col("x"), F.col("y"))
        .withColumn("place", z_order_index())
        .drop(*CELL_COLUMNS)
    )
    sorted_entries = range_partition_and_sort(
        with_z_index, ["field", "text", "place"]
    ).drop("place")
    release.write(f"{layer.name}_index", sorted_entries, DATA_SKIPPING_OPTIONS)


def read_index(release: Release, layer: Layer) -> DataFrame:
    schema = f"field string, text string, x double, y double, {layer.id_column} bigint"
    return release.read(f"{layer.name}_index", schema)


def find_by_key(
    release: Release, layer: Layer, field: str, value: int | str
) -> DataFrame:
    """Return the layer rows where ``field`` equals ``value``, using the index if it covers the field."""
    if field not in layer.indexed:
        return release.read(layer.name, layer.schema).filter(F.col(field) == value)
    return _read_rows_near_index_hits(
        release, layer, field, F.col("text") == value
    ).filter(F.col(field) == value)


def find_in_window(
    release: Release, layer: Layer, field: str, bbox: tuple[float, float, float, float]
) -> DataFrame:
    """Return the rows whose indexed point is within ``(min_x, min_y, max_x, max_y)``, inclusive."""
    if field not in layer.indexed:
        raise ValueError(f"{layer.name} has no index on {field}")
    min_x, min_y, max_x, max_y = bbox

    def in_bbox(prefix: str) -> Column:
        return F.col(f"{prefix}x").between(min_x, max_x) & F.col(f"{prefix}y").between(
            min_y, max_y
        )

    return _read_rows_near_index_hits(release, layer, field, in_bbox("")).filter(
        in_bbox(f"{field}.")
    )


def _read_rows_near_index_hits(
    release: Release, layer: Layer, field: str, condition: Column
) -> DataFrame:
    hits = read_index(release, layer).filter((F.col("field") == field) & condition)
    return prune_by_key_ranges(
        release.read(layer.name, layer.schema), hits, layer.id_column
    )
