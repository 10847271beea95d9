"""Per-group statistics that never collect a whole group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.operators.ids import assign_sequential_ids


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and exact ``median``, ignoring null values.

    Spark's built-in median holds all distinct values of a group in memory. This ranks the values
    with a distributed sort instead, and fetches only the middle one or two.
    """
    ranked = assign_sequential_ids(
        df.select(*keys, value_col).dropna(subset=[value_col]),
        [*keys, value_col],
        "_rank",
    )
    groups = ranked.groupBy(*keys).agg(
        F.min("_rank").alias("first"), F.count("*").alias("size")
    )
    median_ranks = groups.selectExpr(
        "size", "explode(array(first + (size - 1) DIV 2, first + size DIV 2)) AS _rank"
    )
    return (
        ranked.join(median_ranks, "_rank")
        .groupBy(*keys, "size")
        .agg(F.avg(value_col).alias("median"))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their ``position``.

    For counts up to 1000, Spark limits every input partition to that many rows per group before
    the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, ignoring nulls.

    The result has the columns ``value``, ``row_count`` and ``total_rows``. A first pass finds
    candidates in fixed memory and a second counts only those, so the many rare values are never
    shuffled.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    # The sketch returns at most 2 / min_share candidates, regardless of table size.
    candidates = values.freqItems(["value"], min_share / 2).select(
        F.explode("value_freqItems").alias("candidate")
    )
    counts = (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("value"))
        .agg(F.count("*").alias("row_count"))
    )
    with_total = counts.agg(
        F.collect_list(F.struct("value", "row_count")).alias("counts"),
        F.sum("row_count").alias("total_rows"),
    ).select(F.inline("counts"), "total_rows")
    is_heavy_hitter = F.col("row_count") / F.col("total_rows") >= min_share
    return with_total.filter(F.col("value").isNotNull() & is_heavy_hitter)
