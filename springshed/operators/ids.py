"""Assign row ids without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.sources.layout import range_partition_and_sort
from springshed.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's offset in its partition.
_ROW_OFFSET_BITS = 33


def assign_sparse_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Prepend a column of unique ids, ``start`` or greater. The ids have gaps but need no shuffle.

    Write the result immediately. A retried task may number its rows in a different order, which is
    safe only if there is no shuffle or second consumer between the id assignment and the write.
    """
    return df.select((F.monotonically_increasing_id() + start).alias(id_col), "*")


def assign_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive ids from ``start``, ordered by ``order_by`` with nulls first.

    The rows are globally sorted and materialized; only one count per partition is collected.
    """
    sorted_df = materialize(
        assign_sparse_ids(range_partition_and_sort(df, order_by), "_slot", start=0)
    )
    return sorted_df.withColumn(
        id_col, to_sequential_ids(sorted_df, "_slot", start)
    ).drop("_slot")


def to_sequential_ids(materialized_df: DataFrame, id_col: str, start: int) -> Column:
    """Convert a materialized table's zero-based sparse ids to consecutive ids from ``start``."""
    partition_id = F.shiftright(id_col, _ROW_OFFSET_BITS).cast("int")
    counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=start
    )
    first_ids = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return F.get(first_ids, partition_id) + F.col(id_col) % 2**_ROW_OFFSET_BITS


def next_id(df: DataFrame, id_col: str) -> int:
    """Return the highest existing id plus one, or 1 if there are no ids."""
    return (df.agg(F.max(id_col)).first()[0] or 0) + 1
