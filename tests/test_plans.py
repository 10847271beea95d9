"""Tests for the scans, shuffles, broadcasts and writes in the main jobs' query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from springshed.operators import boxes
from springshed.operators.graph import find_nearest_targets, find_reachable_nodes
from springshed.operators.overlay import (
    find_intersecting_pairs,
    find_self_intersections,
)
from springshed.operators.polygons import PolygonIndex
from springshed.plans.layers import all_layers
from springshed.plans.layers.erp_sites import erp_site_rows, erp_sites_refresh
from springshed.plans.layers.well_permits import well_permit_rows
from springshed.plans.lineage import reports
from springshed.sources import scratch
from springshed.sources.reader import open_source
from springshed.sources.schemas import SHAPE_TYPE
from springshed.sources.store import Store
from tests import examples
from tests.support import make_df, make_rings, settings, to_sorted_tuples, write_tables

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(spark, monkeypatch) -> list[tuple[str, int]]:
    """Record the physical plan and row count of each Parquet table written during the test."""
    original_write = DataFrameWriter.parquet
    writes = []

    def recording_write(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        writes.append((get_initial_plan(writer._df), spark.read.parquet(path).count()))

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return writes


def test_skewed_project_is_spread_across_partitions(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        code_dict=examples.CODES,
        projects=[{"cur_id": n, "fac_rule_id": examples.DAM_RULE} for n in range(100)],
        proj_sites=[(site, max(site - 499, 0)) for site in range(599)],
        cmplnc_items=[(item, 0) for item in range(4000)],
    )
    sites_df = erp_site_rows(open_source(spark, folder))
    checksum = F.sum(F.expr("site_id * 4000 + item_number"))
    partition_stats = (
        sites_df.groupBy(F.spark_partition_id()).agg(F.count("*"), checksum).collect()
    )
    _, sizes, checksums = zip(*partition_stats)
    assert (sum(sizes), sum(checksums)) == (2_000_099, sum(range(2_000_000)))
    assert max(sizes) < sum(sizes) / 4


def test_well_permits_limit_shuffles_and_filter_null_join_keys(spark, small, written):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plans = get_initial_plan(well_permit_rows(open_source(spark, small)))
    plans += "".join(plan for plan, _ in written)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plans)
    assert len(shuffle_keys) <= 12 and set(shuffle_keys) == {
        "cur_id",
        "stn_id",
        "other_id",
    }
    assert re.search(
        r"Exchange hashpartitioning\(other_id.*\n.*Filter isnotnull\(other_id", plans
    )


@pytest.mark.parametrize(
    "job",
    [reports.lineage_mapping, reports.lineage_no_target, reports.lineage_no_source],
)
def test_lineage_scans_push_down_tier_filter(spark, small, job):
    scans = re.findall(r"FileScan parquet \[id#.*", get_initial_plan(job(spark, small)))
    assert scans and all(
        re.search(r"PushedFilters: \[[^\]]*In\(tier", scan) for scan in scans
    )


@pytest.mark.parametrize(
    "side, join", [(20, "BroadcastHashJoin"), (30_000, "SortMergeJoin")]
)
def test_large_index_is_not_broadcast_regardless_of_compression(spark, side, join):
    shapes_df = make_df(
        spark,
        f"id bigint, shape {SHAPE_TYPE}",
        [(1, examples.make_boxes((0, 0, side, side)))],
    )
    points_df = spark.range(10**7).selectExpr(
        "named_struct('x', id * 1D, 'y', id * 1D) AS shape"
    )
    assert join in get_initial_plan(
        PolygonIndex.build(shapes_df, ["id"], 1.0).stored().join(points_df)
    )


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of bounding box pairs that share a region, per level of each search."""
    original_split = boxes._in_sparse_regions
    pair_counts = []

    def counting_split(entries_df):
        for level_df in original_split(entries_df):
            pair_counts.append(level_df.agg(F.sum("size")).first()[0] or 0)
            yield level_df

    monkeypatch.setattr(boxes, "_in_sparse_regions", counting_split)
    return pair_counts


def test_dense_cell_avoids_all_pairs_comparison(spark, comparisons):
    corners = [(2 * (n % 70), 2 * (n // 70)) for n in range(4900)] + [(3, 3)]
    rows = [
        (n, examples.make_boxes((x, y, x + 1, y + 1)))
        for n, (x, y) in enumerate(corners)
    ]
    pairs_df = find_intersecting_pairs(
        make_df(spark, f"id bigint, shape {SHAPE_TYPE}", rows), "id", 250.0
    )
    assert to_sorted_tuples(pairs_df) == [
        (71, 4900),
        (72, 4900),
        (141, 4900),
        (142, 4900),
    ]
    assert sum(comparisons) < 40 * len(rows)


def test_comb_polygon_avoids_all_pairs_edge_comparison(spark, comparisons):
    comb = [(float(n), 1000.0 * (n % 2)) for n in range(3001)] + [
        (3000.0, -5.0),
        (0.0, -5.0),
    ]
    self_intersecting = [*comb[:1501], (1504.0, 1000.0), *comb[1502:]]
    rings_df = make_df(
        spark,
        "id int, ring array<struct<x: double, y: double>>",
        enumerate(make_rings(comb, self_intersecting)),
    )
    assert to_sorted_tuples(find_self_intersections(rings_df, ["id"])) == [(1,)]
    assert sum(comparisons) < 40 * 2 * len(comb)


def test_each_reached_node_is_written_once(spark, written):
    edges = [(n, n - n % 2 + step, n == 0) for n in range(12) for step in (2, 3)]
    reachable_df = find_reachable_nodes(
        make_df(spark, "start bigint, end bigint, wanted boolean", edges)
    )
    assert to_sorted_tuples(reachable_df) == [
        (0, end, end // 2) for end in range(2, 14)
    ]
    num_reachable_pairs = sum(
        end // 2 > start // 2 for start in range(14) for end in range(14)
    )
    assert sum(count for _, count in written) <= num_reachable_pairs


def test_resolved_nodes_are_not_rewritten_in_later_iterations(spark, written):
    nodes = [(n, n == 0, [max(n - 1, 0) if n < 60 else 0]) for n in range(5000)]
    nearest_df = find_nearest_targets(
        make_df(
            spark, "node bigint, is_target boolean, successors array<bigint>", nodes
        )
    )
    assert to_sorted_tuples(nearest_df) == [
        (n, 0, n if n < 60 else 1) for n in range(5000)
    ]
    assert len(written) > 8 and max(count for _, count in written[2:]) <= 60


def test_parties_are_shuffled_only_by_project_and_tile(spark, small, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_initial_plan(erp_site_rows(open_source(spark, small)))
    exchanges = re.findall(r"Exchange hashpartitioning\(.*", plan)
    assert exchanges and not any(
        "party_company_name" in exchange for exchange in exchanges
    )


def test_width_report_prunes_columns_known_to_fit(spark, tmp_path, target, written):
    project_values = [
        ("é" * 201, "A-1-2-3"),
        ("é" * 200, "A-1-123456789-3"),
        (None, None),
    ]
    folder = write_tables(
        tmp_path / "source",
        code_dict=examples.CODES,
        projects=[
            {
                "cur_id": n,
                "fac_rule_id": examples.DAM_RULE,
                "proj_nm": name,
                "full_app_no": app_no,
            }
            for n, (name, app_no) in enumerate(project_values)
        ],
        proj_sites=[
            {"site_id": n, "cur_id": n, "loc_dsc": "x" * 1000} for n in range(3)
        ],
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        erp_sites_refresh(spark, folder, target)
    report_df = Store(spark, target).read("erp_site", "erp_site_too_wide")
    expected = [("official_permit_number", 9), ("project_name", 201)]
    assert to_sorted_tuples(report_df.select("field", "value_length")) == expected
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", written[-1][0])
    assert "project_name" in scanned_columns and "site_location" not in scanned_columns


def test_layer_id_counts_are_exact_without_shuffling_by_id(spark, target, monkeypatch):
    ids = [*range(-130, 130), -1, 63, 64, None, 2**63 - 1, -(2**63)]
    df = make_df(
        spark,
        "objectid bigint, shape struct<x: double>",
        [(n, {"x": 1.0}) for n in ids],
    )
    layers = {"empty": df.limit(0), "full": df}
    monkeypatch.setattr(all_layers, "published_layers", lambda store: layers)
    counts_df = all_layers.count_layer_records(Store(spark, target))
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*objectid", get_initial_plan(counts_df)
    )
    assert to_sorted_tuples(counts_df) == [("empty", 0, 0, 0), ("full", 266, 266, 262)]
