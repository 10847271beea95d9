"""Change detection between two permit system snapshots, without shuffling their rows.

The permit system has no change log. Instead, each row is hashed and the hashes are summed by key,
with opposite signs for the two snapshots. A nonzero sum means the key has changed. The sums are
partially aggregated before any shuffle, so skewed keys add no extra cost. When both snapshots have
the same bucketing, the bucketed rows need no shuffle at all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.operators.joins import union_all
from springshed.plans.layers.snapshot import BUCKETED_TABLES
from springshed.sources.reader import SnapshotSource, Source
from springshed.sources.schemas import PERMIT_SYSTEM_TABLES

_BUCKET_KEYS = {
    name: key for key, (names, _) in BUCKETED_TABLES.items() for name in names
}

# Hash rows as JSON: Spark's hash skips nulls, so it can miss a value moving between columns.
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def snapshot_changes(
    spark: SparkSession,
    target: str,
    *,
    back: int = 1,
    tables: Sequence[str] = PERMIT_SYSTEM_TABLES,
) -> DataFrame:
    """List the projects, stations and other keys that differ between the last two snapshots.

    Increase ``back`` to compare the latest snapshot with an older one. The result shows which
    records a refresh would change; an empty result means no refresh is needed.
    """
    before = SnapshotSource(spark, target, back)
    after = SnapshotSource(spark, target)
    return union_all(
        find_changed_keys(before, after, table_name) for table_name in tables
    )


def find_changed_keys(before: Source, after: Source, table_name: str) -> DataFrame:
    """Return each ``added``, ``removed`` or ``changed`` key of a table, with its row counts.

    The key is the table's bucketing column, or its first column if it has none. Null is a valid
    key. Values are compared exactly as stored. Row order is ignored, but duplicate counts matter.
    A change is missed only if the 64-bit hashes cancel out.
    """
    key = _BUCKET_KEYS.get(table_name) or after.stored(table_name).columns[0]
    diff_df = union_all(
        _diff_rows(*df_pair, key)
        for df_pair in _align_snapshots(before, after, table_name)
    )
    return diff_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"'{key}' AS key_name",
        "*",
        "CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END"
        " AS change",
    )


def _align_snapshots(
    before: Source, after: Source, table_name: str
) -> list[list[DataFrame]]:
    """Split a table into ``[old, new]`` DataFrame pairs, with no key in more than one pair.

    A key that is skewed in only one snapshot is also moved out of the other snapshot's buckets.
    """
    old_table, new_table = tables = before.bucketed(table_name), after.bucketed(
        table_name
    )
    if old_table is None or new_table is None:
        return [[before.stored(table_name), after.stored(table_name)]]
    bucketed_in_both = old_table.layout.is_bucketed() & new_table.layout.is_bucketed()
    return [
        [table.buckets.filter(bucketed_in_both) for table in tables],
        [
            table.buckets.filter(~bucketed_in_both).union(table.overflow)
            for table in tables
        ],
    ]


def _diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    row_hash = F.xxhash64(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)).cast(
        "decimal(20, 0)"
    )
    signed_hashes_df = union_all(
        df.select(
            F.col(key).alias("key"), F.lit(sign).alias("sign"), row_hash.alias("digest")
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    checksums_df = signed_hashes_df.groupBy("key").agg(
        F.expr("count_if(sign < 0) AS rows_before"),
        F.expr("count_if(sign > 0) AS rows_after"),
        F.expr("sum(sign * digest) AS balance"),
    )
    return checksums_df.filter("balance != 0").drop("balance")
