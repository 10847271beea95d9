"""Test bucketed snapshots and balanced key ranges under skew (a third of the rows on one key)."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from springshed.plans import records
from springshed.plans.audit.diagnostics import well_permit_diagnostics
from springshed.plans.layers.snapshot import source_read_ranges, source_snapshot_extract
from springshed.plans.layers.well_permits import well_permit_rows
from springshed.sources.ranges import compute_key_ranges
from springshed.sources.reader import CombinedSource, open_source
from springshed.sources.schemas import PERMIT_SYSTEM_TABLES
from tests.support import (
    assert_matches_sql,
    run_sql,
    settings,
    to_sorted_tuples,
    write_tables,
)
from tests.test_plans import NO_AUTOMATIC_BROADCAST, get_initial_plan


def bucketed(spark, folder: str, target: str) -> CombinedSource:
    stats_df = source_snapshot_extract(spark, folder, target, buckets=8)
    assert_matches_sql(stats_df, source_snapshot_extract, folder)
    return CombinedSource(open_source(spark, target), open_source(spark, folder))


def test_bucketed_tables_are_not_shuffled_by_project_or_station(
    spark, tmp_path, target
):
    tables = dict.fromkeys(
        ["projects", "proj_stations", "stations"], [(n, n) for n in range(99)]
    )
    source = bucketed(spark, write_tables(tmp_path / "source", **tables), target)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_initial_plan(well_permit_rows(source))
        (part,) = source.parts("projects", "proj_stations")
        permits_df = records.get_active_applications(part.source)
        join_plan = get_initial_plan(
            permits_df.join(records.get_representative_stations(part.source), "cur_id")
        )
    assert "SortMergeJoin" in join_plan and "Exchange hashpartitioning" not in join_plan
    # IDs are shuffled to look up their stations and references, then the results are shuffled back.
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(shuffle_keys) == [
        "cur_id",
        "cur_id",
        "other_id",
        "other_id",
        "stn_id",
    ]
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(cur_id.*\n(.*)", plan)
    assert all(
        "well_county" in node or "collect_list" in node for node in shuffle_inputs
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_hot_keys_are_excluded_from_buckets_and_rows_are_unchanged(
    spark, rough, target
):
    source = bucketed(spark, rough, target)
    for name in ("cmplnc_items", "stations"):
        layout, bucketed_df, overflow_df = source.bucketed(name)
        keys_by_file = [
            pq.read_table(path)[layout.key].to_pylist()
            for path in bucketed_df.inputFiles()
        ]
        total_rows = source.stored(name).count()
        assert (
            layout.heavy
            and overflow_df.count() + sum(map(len, keys_by_file)) == total_rows
        )
        assert len(keys_by_file) == 8 and all(
            keys == sorted(keys) for keys in keys_by_file
        )
        assert max(map(len, keys_by_file)) < total_rows / 4
    assert_matches_sql(
        well_permit_diagnostics(spark, source), well_permit_diagnostics, rough
    )


SKEW_SCENARIOS = {
    "hot value": lambda n, rng: (7 if n % 3 == 0 else n, n),
    "hot null, and hot again in the second key": lambda n, rng: (
        n % 2 or None,
        n % 4 // 3 * n,
    ),
    "long tails": lambda n, rng: (
        rng.choice([-1, 1]) * (2 ** rng.randint(20, 63) - n),
        0,
    ),
}


@pytest.mark.parametrize("skew", SKEW_SCENARIOS)
def test_key_ranges_are_balanced_and_cover_each_row_exactly_once(skew):
    rng = random.Random(5)
    rows = [(*SKEW_SCENARIOS[skew](n, rng), n) for n in range(1, 6001)]
    with duckdb.connect() as connection:
        connection.from_arrow(pa.table(list(zip(*rows)), list("abc"))).create("t")
        ranges = compute_key_ranges(
            lambda sql: connection.sql(sql).fetchall(), "t", "abc", 12
        )
        counts = [
            connection.table("t").filter(key_range.condition).shape[0]
            for key_range in ranges
        ]
        assert counts == [key_range.row_count for key_range in ranges]
        assert len(counts) == 12 and max(counts) <= 1.25 * 6000 / 12

        edge_values = f"unnest([NULL, {-(2**63)}, 0, 1, 7, {2**63 - 1}])"
        connection.sql(
            f"INSERT INTO t FROM {edge_values} x(a), {edge_values} y(b), {edge_values} z(c)"
        )
        match_count_expr = " + ".join(
            f"({key_range.condition})::INTEGER" for key_range in ranges
        )
        assert connection.sql(
            f"SELECT DISTINCT {match_count_expr} FROM t"
        ).fetchall() == [(1,)]


def test_planned_ranges_have_correct_row_counts_for_every_table(spark, rough):
    planned_ranges = source_read_ranges(spark, rough, connections=5).collect()
    count_queries = [
        f"(SELECT count(*) FROM {row.table_name} WHERE {row.condition})"
        for row in planned_ranges
    ]
    assert to_sorted_tuples(run_sql(rough, f"SELECT {', '.join(count_queries)}"))[
        0
    ] == tuple(row.row_count for row in planned_ranges)
    for name in PERMIT_SYSTEM_TABLES:
        row_counts = [row.row_count for row in planned_ranges if row.table_name == name]
        assert sum(row_counts) == pq.read_metadata(f"{rough}/{name}.parquet").num_rows
        assert max(row_counts) <= 1.25 * sum(row_counts) / 5
