"""Join helpers that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from
a shuffle, no downstream operator reuses that partitioning, and the skewed side is not the nullable
side of an outer join. These helpers structure joins to meet those conditions.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.errors import SchemaError

# Target number of rows from each join side per tile, and target number of output rows per task.
TILE_SIDE = 128
ROWS_PER_TASK = 2**21


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name; with ``fill``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill), dfs)


def join_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split hot keys, even next to a join or aggregate on the same keys.

    A hash of the keys is added to the join condition. It does not affect the result, but it forces
    separate shuffles for this join.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in on):
        raise SchemaError(
            f"join keys {list(on)} must have the same types on both sides"
        )
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*on)) for side in (left, right)
    )
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe key equality. AQE can split hot keys."""
    left, right = (side.withColumn("_key", F.struct(*on)) for side in (left, right))
    return left.join(right.drop(*on), "_key", how).drop("_key")


def left_join_skewed(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Left join parents to children that may be skewed on one key. Parent keys must not be null.

    Keys without children get a placeholder row of nulls, which allows an inner join that AQE can
    split on either side. ``keys`` is an optional, cheaper DataFrame containing every parent key.
    """
    keys = (parents if keys is None else keys).select(*on).distinct()
    unmatched_keys = keys.join(children.select(*on).distinct(), list(on), "left_anti")
    return join_skewed(
        parents, children.unionByName(unmatched_keys, allowMissingColumns=True), on
    )


def tile_split_count(rows: Column) -> Column:
    """Return the number of :func:`in_tiles` salt buckets for a key with this many rows on a side."""
    return F.greatest(F.ceil(rows / TILE_SIDE), F.lit(1))


def in_tiles(
    rows: DataFrame, key: str, cuts: Mapping[str, Sequence[str]], n_tasks: int
) -> DataFrame:
    """Salt and repartition one side of a many-to-many join whose output far exceeds its inputs.

    AQE detects skew by input size, so it would leave such a key to a single task. Each entry of
    ``cuts`` names a column that holds a key's bucket count. That column is replaced by the row's
    salt: a hash of the given columns or, if there are none, every bucket, replicating the row.
    Join on ``key`` and all the ``cuts`` columns.
    """
    for salt_col, hash_cols in cuts.items():
        all_salts = F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
        rows = rows.withColumn(
            salt_col,
            F.pmod(F.xxhash64(*hash_cols), salt_col) if hash_cols else all_salts,
        )
    return rows.repartition(n_tasks, key, *cuts).hint("merge")


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the task count for ``n_rows`` output rows, at least the shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(n_rows / ROWS_PER_TASK),
    )
