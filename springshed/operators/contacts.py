"""Find intersecting shapes in dense groups, where overlapping bounding boxes cannot prune pairs.

A plane sweep over a cell's edges costs one step per vertex and intersection, regardless of how many
shapes lie side by side. A group too large for one task is hash-partitioned into parts, and each pair
of parts forms a tile.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from springshed.operators.joins import join_skewed, estimate_task_count
from springshed.operators.sweep import decode_regions, sweep_contacts
from springshed.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of edges per part. A fixed overhead per shape also bounds the number of shapes.
PART_EDGES = 2**16
_EDGES_PER_SHAPE = 12

# One sweep step costs about as much as this many pairwise comparisons.
_PAIRS_PER_STEP = 16


def find_pairs_by_sweep(
    entries: DataFrame, key: str, size: float
) -> tuple[DataFrame, DataFrame]:
    """Return keys ``a`` < ``b`` of shapes that intersect in a cell, and the entries still to compare.

    Each entry has a ``region`` and an ``item``, which is a row of a polygon index with the given cell
    ``size``. Pairs may be duplicated. A region falls back to pairwise comparison when its outlines
    intersect so often that this is cheaper than finishing the sweep.
    """
    weight = F.sum(F.size("item.edges") + _EDGES_PER_SHAPE)
    regions = entries.groupBy("region").agg(weight.alias("weight"))
    regions = regions.withColumn("parts", F.ceil(F.col("weight") / PART_EDGES))
    n_steps = regions.agg(F.expr("zeroifnull(sum(weight * parts))")).first()[0]
    replicated = join_skewed(entries, regions.hint("merge"), ["region"]).select(
        "region",
        F.col("item")[key].alias("key"),
        *(f"item.{name}" for name in ("cell_x", "cell_y", "edges", "odd")),
        F.pmod(F.xxhash64(F.col("item")[key]), "parts").alias("part"),
        F.expr("explode(sequence(0, parts - 1)) AS other"),
    )
    tiles = (
        replicated.withColumn("tile", F.sort_array(F.array("part", "other")))
        .repartition(
            estimate_task_count(entries.sparkSession, n_steps * _PAIRS_PER_STEP),
            "region",
            "tile",
        )
        .groupBy("region", "tile", "cell_x", "cell_y")
        .agg(F.collect_list(F.struct("key", "part", "edges", "odd")).alias("shapes"))
        .select(F.xxhash64("region").alias("pile"), "cell_x", "cell_y", "shapes")
    )

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *scalar_cols, shapes = batch.columns
            for region_hash, x, y, tile in zip(
                *(column.to_pylist() for column in scalar_cols), shapes
            ):
                box = x * size, y * size, (x + 1) * size, (y + 1) * size
                yield from _sweep_tile(tile.values, box, region_hash)

    key_type = replicated.schema["key"].dataType.simpleString()
    results = materialize(
        tiles.mapInArrow(sweep_partition, f"a {key_type}, b {key_type}, pile bigint")
    )
    fallback_regions = results.select("pile").dropna().distinct().hint("merge")
    return (
        results.filter("pile IS NULL").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ),
        entries.join(
            fallback_regions, F.xxhash64("region") == F.col("pile"), "left_semi"
        ),
    )


def _sweep_tile(
    shapes: pa.StructArray, box: tuple, region_hash: int
) -> Iterator[pa.RecordBatch]:
    """Yield intersecting pairs across a tile's two parts, or within its part if it has only one.

    If the sweep exceeds its budget, yield a single row with the region hash in ``pile`` instead.
    """
    keys = shapes.field("key")
    parts = shapes.field("part").to_numpy()
    column_names = ["a", "b", "pile"]
    outlines = [*decode_regions(shapes.field("edges"), shapes.field("odd"))]
    contacts = sweep_contacts(outlines, box, len(shapes) ** 2 // (2 * _PAIRS_PER_STEP))
    if contacts is None:
        yield pa.record_batch(
            [pa.nulls(1, keys.type), pa.nulls(1, keys.type), [region_hash]],
            column_names,
        )
        return
    group_ids = parts if parts.min() < parts.max() else np.arange(len(shapes))
    for i, bitmask in enumerate(contacts):
        packed_bits = np.frombuffer(
            bitmask.to_bytes(len(shapes) // 8 + 1, "little"), np.uint8
        )
        matches = np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))
        if len(matches := matches[group_ids[matches] != group_ids[i]]):
            left_keys = pa.repeat(keys[i], len(matches))
            null_hashes = pa.nulls(len(matches), pa.int64())
            yield pa.record_batch(
                [left_keys, keys.take(matches), null_hashes], column_names
            )
