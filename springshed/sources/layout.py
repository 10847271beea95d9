"""Parquet layouts that enable data skipping for key lookups and bounding box queries."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parquet skips row groups and pages using min/max statistics, so smaller ones improve skipping.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": "131072",
    "parquet.page.row.count.limit": "1024",
}

# Bits of each cell coordinate used in the Z-order index, covering 65,536 cells per axis.
Z_ORDER_BITS = 16

# Maximum number of key ranges pushed down to a scan.
MAX_SCAN_RANGES = 64


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort rows by ``order_by``, tolerating heavily skewed values.

    Ties are broken by input partition ID. This spreads a hot key over as many tasks as read it
    and, unlike a random salt, is deterministic across task retries.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def lookup_write_options(keys: Sequence[str]) -> dict[str, str]:
    """Return writer options for a table sorted by the first key, with Bloom filters on the rest."""
    options = {**DATA_SKIPPING_OPTIONS, "parquet.bloom.filter.adaptive.enabled": "true"}
    return options | {f"parquet.bloom.filter.enabled#{key}": "true" for key in keys[1:]}


def prune_by_key_ranges(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter a table sorted by an integer ``key`` to ranges that cover all keys in ``lookup_df``.

    Looking up a few keys then reads only a few pages. Regardless of the key count, only the
    endpoints of a bounded number of ranges are collected to the driver. ``lookup_df`` is evaluated
    twice, and the caller must still apply the exact join.
    """
    keys_df = lookup_df.select(key).dropna()
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    bucket = F.width_bucket(
        key, F.lit(float(min_key)), F.lit(max_key + 1.0), MAX_SCAN_RANGES
    )
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return df.filter(
        reduce(or_, (F.col(key).between(low, high) for _, low, high in ranges))
    )


def z_order_index(cell_x: str = "cell_x", cell_y: str = "cell_y") -> Column:
    """Return a grid cell's Z-order (Morton) index, which mostly preserves spatial locality."""
    interleaved_bits = [
        f"shiftleft(bigint(getbit({axis}, {bit})), {2 * bit + offset})"
        for bit in range(Z_ORDER_BITS)
        for offset, axis in enumerate((cell_x, cell_y))
    ]
    return F.expr(" + ".join(interleaved_bits))


def filter_by_bbox(
    df: DataFrame, bbox: tuple[float, float, float, float], cell_size: float
) -> DataFrame:
    """Filter a gridded layer to the bounding box ``(min_x, min_y, max_x, max_y)``, inclusive."""
    min_x, min_y, max_x, max_y = bbox
    for axis, low, high in (("x", min_x, max_x), ("y", min_y, max_y)):
        min_cell = math.floor(low / cell_size)
        max_cell = math.floor(high / cell_size)
        df = df.filter(F.col(f"cell_{axis}").between(min_cell, max_cell))
        df = df.filter(F.col(f"shape.{axis}").between(low, high))
    return df
