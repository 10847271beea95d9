"""Tests for union and difference against brute force, using degenerate integer-grid inputs."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators import dissolve as dissolving
from springshed.operators import sweep
from springshed.operators.clipping import erase_shapes
from springshed.operators.dissolve import (
    dissolve,
    dissolve_by_coverage_depth,
    merge_hierarchically,
)
from springshed.operators.polygons import PolygonIndex
from springshed.plans.land import coverage
from springshed.sources.store import Store
from tests.examples import make_boxes, with_sequential_ids
from tests.support import to_sorted_tuples, write_tables
from tests.test_clipping import assert_measures, to_vertex_tuples, reference_measures
from tests.test_polygons import make_shapes_df, covers, edges, random_shapes


def collect_with_measures(df) -> list:
    measures = planar.measures(planar.shape_edges(F.col("shape")))
    return df.withColumn("measures", measures).collect()


def make_square(west: float, south: float, side: float) -> list:
    east, north = west + side, south + side
    return [[(west, south), (east, south), (east, north), (west, north)]]


def pile(count: int) -> dict[int, list]:
    """Return nearly concentric pentagons whose boundaries all cross each other."""
    rng = random.Random(count)

    def make_pentagon() -> list:
        angles = np.arange(5) * 2 * np.pi / 5 + rng.random()
        vertices = complex(rng.gauss(50, 1), rng.gauss(50, 1)) + 30 * np.exp(
            1j * angles
        )
        return [list(zip(vertices.real.tolist(), vertices.imag.tolist()))]

    return {shape_id: make_pentagon() for shape_id in range(count)}


def test_erases_overlapping_regions_exactly_regardless_of_slab_size(spark):
    shapes = random_shapes(11, count=50, span=12, scatter=10)
    regions = random_shapes(12, count=12, span=8, scatter=12) | {
        12: make_square(2, 2, 12)
    }
    index = PolygonIndex.build(
        make_shapes_df(spark, regions, "number"), ["number"], 2.0
    ).stored()
    single_slab_rows, multi_slab_rows = (
        sorted(
            collect_with_measures(
                erase_shapes(make_shapes_df(spark, shapes), ["id"], index, slab_edges)
            )
        )
        for slab_edges in (1000, 2)
    )
    assert single_slab_rows == multi_slab_rows and 30 < len(single_slab_rows) < 50
    expected = {
        n: reference_measures(s, *regions.values(), outside=True)
        for n, s in shapes.items()
    }
    assert_measures({row.id: row.measures for row in single_slab_rows}, expected, 1e-7)


def test_dissolve_unions_shapes_per_group_and_tile(spark):
    shapes = random_shapes(13, count=45, span=9, scatter=14) | {
        45: make_square(-20, -20, 19)
    }
    df = make_shapes_df(spark, shapes).withColumn("kind", F.expr("nullif(id % 3, 0)"))
    actual = {
        row[:3]: row.measures.area_m2
        for row in collect_with_measures(dissolve(df, "id", ["kind"], 6.0))
    }
    for kind, x, y in product(range(3), range(-4, 4), range(-4, 4)):
        group = [shape for shape_id, shape in shapes.items() if shape_id % 3 == kind]
        area, *_ = reference_measures(make_square(6 * x, 6 * y, 6), *group) or [None]
        assert actual.pop((kind or None, x, y), None) == pytest.approx(area, abs=1e-7)
    assert not actual


def test_distributes_overlapping_shapes_across_partitions(spark, monkeypatch):
    original_merged = dissolving._merged
    partition_sizes = []

    def record_partition_sizes(parts_df, *args):
        partition_sizes.append(
            [
                row[1]
                for row in parts_df.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return original_merged(parts_df, *args)

    monkeypatch.setattr(dissolving, "_merged", record_partition_sizes)
    shapes = pile(160)
    (tile,) = collect_with_measures(
        dissolve(make_shapes_df(spark, shapes), "id", [], 100.0)
    )
    assert max(partition_sizes[0]) < 40 and partition_sizes[1] == [8]
    regions = [sweep.Region(edges(shape), False) for shape in shapes.values()]
    ((ring,),) = merge_hierarchically(regions, (0, 0, 100, 100))
    assert np.array(to_vertex_tuples(tile.shape)) == pytest.approx(
        np.array([ring]), abs=1e-9
    )


@pytest.mark.parametrize("up_to, growth", [(1, 10), (3, 12)])
def test_hierarchical_merge_is_correct_and_scales_near_linearly(
    monkeypatch, up_to, growth
):
    original_pass = sweep._SweepLine._pass
    event_counts = []

    def count_events(sweep_line, event):
        event_counts[-1] += 1
        original_pass(sweep_line, event)

    monkeypatch.setattr(sweep._SweepLine, "_pass", count_events)
    for shapes in (pile(320), pile(40)):
        event_counts.append(0)
        regions = (sweep.Region(edges(shape), False) for shape in shapes.values())
        tiers = merge_hierarchically(regions, (0, 0, 60, 60), up_to)
    assert event_counts[0] < growth * event_counts[1] and len(tiers) == up_to
    for min_depth, rings in enumerate(tiers, start=1):
        expected = reference_measures(
            make_square(0, 0, 60), *shapes.values(), at_least=min_depth
        )
        assert reference_measures(rings, make_square(0, 0, 60)) == pytest.approx(
            expected
        )


def test_tier_count_matches_capped_coverage_depth(spark):
    shapes = random_shapes(14, count=40, span=9, scatter=10)
    shapes |= dict.fromkeys((40, 41), make_square(-17, -17, 15))
    tiers = collect_with_measures(
        dissolve_by_coverage_depth(
            make_shapes_df(spark, shapes), "id", [], 8.0, up_to=3
        )
    )
    actual = Counter({row[:3]: row.measures.area_m2 for row in tiers})
    assert len(actual) == len(tiers)
    for x, y, min_depth in product(range(-3, 2), range(-3, 2), (1, 2, 3)):
        tile = make_square(8 * x, 8 * y, 8)
        area, *_ = reference_measures(tile, *shapes.values(), at_least=min_depth) or [0]
        assert actual[x, y, min_depth] == pytest.approx(area, abs=1e-7)
    points = np.random.default_rng(0).uniform(-20, 16, (2, 20_000))
    n_shapes = sum(covers(shape, *points).astype(int) for shape in shapes.values())
    n_tiers = sum(
        covers(to_vertex_tuples(row.shape), *points).astype(int) for row in tiers
    )
    assert n_shapes.max() > 3 and (n_tiers == np.minimum(n_shapes, 3)).all()


def test_overlaps_include_duplicates_and_crossings_but_not_neighbours_or_holes(
    spark, tmp_path, target
):
    source_dir = write_tables(
        tmp_path / "source",
        land_projects=with_sequential_ids(
            "objectid",
            *[{"project_type": "Burn", "shape": make_boxes((10, 10, 30, 20))}] * 2,
            {"project_type": "Road", "shape": make_boxes((25, 10, 50, 20))},
            {
                "project_type": "Road",
                "shape": make_boxes((50, 10, 90, 50), (60, 20, 80, 40)),
            },
            {"shape": make_boxes((60, 20, 80, 40))},
            {},
        ),
    )
    overlaps_df = coverage.land_overlap_ground(spark, source_dir, target)
    assert to_sorted_tuples(overlaps_df.select("at_least", "area_m2")) == [
        (2, 200),
        (3, 50),
    ]
    (triple_overlap,) = (
        Store(spark, target)
        .read(coverage.OVERLAP_DATASET)
        .filter("at_least = 3")
        .collect()
    )
    (ring,) = to_vertex_tuples(make_boxes((25, 10, 30, 20)))
    assert to_vertex_tuples(triple_overlap.shape) == [[*ring, ring[0]]]
    by_type_df = coverage.land_overlap_ground(spark, source_dir, by=["project_type"])
    assert to_sorted_tuples(
        by_type_df.select("project_type", "at_least", "area_m2")
    ) == [("Burn", 2, 200)]


def test_fully_covered_tile_dissolves_to_its_four_corners():
    regions = [sweep.Region(edges(shape), False) for shape in pile(20).values()]
    (ring,) = make_square(0, 0, 60)
    (rings,) = merge_hierarchically([*regions, sweep.Region([], True)], (0, 0, 60, 60))
    assert rings == [[*ring, ring[0]]]


def test_overlaps_count_once_and_adjacent_managed_areas_leave_no_slivers(
    spark, tmp_path, target
):
    source_dir = write_tables(
        tmp_path / "source",
        wma_areas=[
            (1, "West", make_boxes((0, 0, 50, 100))),
            (2, None, make_boxes((50, 0, 100, 100))),
        ],
        land_projects=with_sequential_ids(
            "objectid",
            {"tract": "T", "shape": make_boxes((10, 10, 90, 20))},
            {
                "tract": "T",
                "shape": make_boxes((80, 10, 120, 20)),
                "name": "astray",
                "wma": "West",
            },
            {"shape": make_boxes((200, 10, 210, 20))},
            {"tract": "T"},
        ),
    )
    footprints_df = coverage.land_footprints(spark, source_dir, target)
    assert to_sorted_tuples(footprints_df.select("tract", "area_m2")) == [
        (None, 100),
        ("T", 1100),
    ]
    unmanaged_df = coverage.land_outside_management(spark, source_dir, target)
    assert to_sorted_tuples(unmanaged_df) == [
        (1, None, 0),
        (2, "West", 200),
        (3, None, 100),
        (4, None, 0),
    ]
    (unmanaged_row,) = (
        Store(spark, target)
        .read(coverage.UNMANAGED_DATASET)
        .filter("name = 'astray'")
        .collect()
    )
    (ring,) = to_vertex_tuples(make_boxes((100, 10, 120, 20)))
    assert to_vertex_tuples(unmanaged_row.shape) == [[*ring, ring[0]]]
