"""Test correctness and partition balance of joins, ID assignment and statistics under key skew."""

import random
import statistics
from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from springshed.errors import DataError, SchemaError
from springshed.operators.ids import assign_sequential_ids
from springshed.operators.integrity import require_key
from springshed.operators.joins import join_null_safe, left_join_skewed, join_skewed
from springshed.operators.statistics import (
    exact_medians,
    find_heavy_hitters,
    top_n_per_group,
)
from springshed.plans.layers.erp_sites import erp_site_rows
from springshed.sources import scratch
from springshed.sources.layout import range_partition_and_sort
from springshed.sources.reader import FolderSource, open_source
from tests import examples
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    settings,
    to_sorted_tuples,
    write_tables,
)

# Thresholds at which a few thousand rows behave like a table that is too large to broadcast.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def lopsided(spark):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 10 < 8, 0, id % 100) AS key"
    )


def test_join_with_own_aggregate_splits_hot_key(spark, lopsided):
    counts_df = lopsided.groupBy("key").count()
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        assert "skew=true" not in get_executed_plan(lopsided.join(counts_df, "key"))
        assert "skew=true" in get_executed_plan(
            join_skewed(lopsided, counts_df, ["key"])
        )
        assert "skew=true" in get_executed_plan(
            join_null_safe(lopsided, counts_df, ["key"])
        )


def test_left_join_splits_hot_key_on_right_side(spark, lopsided):
    parents_df = spark.range(200).selectExpr("id % 150 AS key", "id AS parent")
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        baseline_df = parents_df.join(lopsided, "key", "left")
        skew_join_df = left_join_skewed(parents_df, lopsided, ["key"])
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert_same_rows(skew_join_df, baseline_df)


@pytest.mark.usefixtures("many_partitions")
def test_site_layer_splits_hot_project_key_in_every_stage(spark, tmp_path, monkeypatch):
    projects = [{"cur_id": n, "fac_rule_id": examples.DAM_RULE} for n in range(100)]
    folder = write_tables(
        tmp_path / "source", code_dict=examples.CODES, projects=projects
    )
    source = open_source(spark, folder)
    original_stored = FolderSource.stored

    def read_with_skew(source: FolderSource, name: str):
        if (hot_key := {"proj_sites": 0, "cmplnc_items": 1}.get(name)) is None:
            return original_stored(source, name)
        empty_df = original_stored(source, name)
        columns = (
            f"id AS {empty_df.columns[0]}",
            f"IF(id % 50 > 0, {hot_key}, id DIV 50 % 100) AS cur_id",
        )
        return empty_df.unionByName(
            spark.range(0, 30_000, 1, 8).selectExpr(*columns), True
        )

    monkeypatch.setattr(FolderSource, "stored", read_with_skew)
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    original_distinct = DataFrame.distinct
    distinct_inputs = []
    monkeypatch.setattr(
        DataFrame,
        "distinct",
        lambda df: distinct_inputs.append(df) or original_distinct(df),
    )
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        sites_df = erp_site_rows(source).withColumnRenamed("permit_number", "cur_id")
        assert get_executed_plan(sites_df).count("skew=true") == 2
        for stage_df in (
            *distinct_inputs[:2],
            *map(original_distinct, distinct_inputs[:2]),
            sites_df,
        ):
            rows = stage_df.withColumn("task", F.spark_partition_id()).collect()
            projects = Counter(row.cur_id for row in rows)
            partition_key_counts = Counter((row.task, row.cur_id) for row in rows)
            assert max(partition_key_counts.values()) < max(projects.values()) / 4


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(SchemaError):
        join_skewed(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("extra", [[], [-1], [63], [None], [2**63 - 1]])
def test_require_key_rejects_duplicates_and_nulls(spark, extra):
    df = make_df(
        spark, "id bigint", [(n,) for n in (*range(-130, 130), 2**63 - 1, *extra)]
    )
    with pytest.raises(DataError, match="not a key") if extra else nullcontext():
        require_key(df, "id")


def test_range_partitioning_splits_hot_key(lopsided, many_partitions):
    partition_sizes_df = (
        range_partition_and_sort(lopsided, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 4


def test_ids_are_dense_and_independent_of_partitioning(lopsided, many_partitions):
    sorted_rows = sorted((key, row_id) for row_id, key in lopsided.collect())
    expected = [(rank, *row) for rank, row in enumerate(sorted_rows, start=10)]
    for df in (lopsided, lopsided.repartition(3)):
        ranked_df = assign_sequential_ids(df, ["key", "id"], "rank", start=10)
        assert to_sorted_tuples(ranked_df.select("rank", "key", "id")) == expected


def test_medians_of_groups_that_span_partitions(spark, many_partitions):
    rng = random.Random(1)
    values_by_key = {
        "large": [rng.random() for _ in range(5000)],
        "tied": [float(rng.randint(1, 3)) for _ in range(3001)],
        None: [4.0, 1.0],
        "single": [7.0],
    }
    rows = [
        (key, value) for key, group in values_by_key.items() for value in [*group, None]
    ]
    medians_df = exact_medians(
        make_df(spark, "key string, v double", rows).repartition(5), ["key"], "v"
    )
    expected = {
        key: (len(group), statistics.median(group))
        for key, group in values_by_key.items()
    }
    assert {row.key: row[1:] for row in medians_df.collect()} == expected


def test_top_n_applies_partial_limit_before_shuffle(lopsided):
    top_df = top_n_per_group(lopsided, ["key"], [F.desc("id")], 2)
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[1]
    assert to_sorted_tuples(top_df.filter("key = 0")) == [(29996, 0, 2), (29997, 0, 1)]


def test_heavy_hitter_threshold_is_inclusive(spark):
    df = spark.range(0, 20_000, 1, 7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 ELSE id END AS key"
    )
    assert to_sorted_tuples(find_heavy_hitters(df, "key", 0.01)) == [(-1, 200, 20_000)]
