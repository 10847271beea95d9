"""Tests for sweep-line intersection detection against brute force and with overlapping bboxes."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from springshed.operators import contacts, overlay
from springshed.operators.overlay import (
    find_intersecting_pairs,
    find_self_intersections,
)
from springshed.operators.sweep import Region, sweep_contacts, sweep_for_crossing
from springshed.plans.land.outlines import land_project_overlaps
from tests.support import make_df, make_rings, to_sorted_tuples
from tests.test_polygons import make_shapes_df, edges, shapes_intersect, random_shapes


def make_square(radius: float) -> list[tuple]:
    return [
        (100 + x * radius, 100 + y * radius)
        for x, y in [(-1, -1), (1, -1), (1, 1), (-1, 1)]
    ]


def segments_cross(first: tuple, second: tuple) -> bool:
    def straddles(line: tuple, edge: tuple) -> bool:
        x1, y1, x2, y2 = line
        orientations = [
            (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) for x, y in (edge[:2], edge[2:])
        ]
        return orientations[0] * orientations[1] < 0

    return straddles(first, second) and straddles(second, first)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of bounding box pairs compared by each `meeting_boxes` call."""
    original_meeting_boxes = overlay.meeting_boxes
    counts = []

    def count_comparisons(entries_df, key):
        counts.append(entries_df.agg(F.sum("size")).first()[0] or 0)
        return original_meeting_boxes(entries_df, key)

    monkeypatch.setattr(overlay, "meeting_boxes", count_comparisons)
    return counts


def test_single_sweep_finds_intersecting_shapes():
    for seed in range(150):
        shapes = list(random_shapes(seed, count=8, span=5, scatter=9).values())
        regions = [Region(edges(shape), False) for shape in shapes]
        bitmasks = sweep_contacts(regions, (-9, -9, 20, 20), patience=10**6)
        for a, b in combinations(range(len(shapes)), 2):
            assert bool(
                bitmasks[a] >> b & 1 or bitmasks[b] >> a & 1
            ) == shapes_intersect(shapes[a], shapes[b])


def test_single_sweep_distinguishes_crossing_from_touching():
    rng, outcomes = random.Random(2), set()
    for _ in range(3000):
        segments = [tuple(rng.choices(range(5), k=4)) for _ in range(rng.randint(0, 5))]
        outcomes.add(
            expected := any(segments_cross(*pair) for pair in combinations(segments, 2))
        )
        assert sweep_for_crossing(segments) == expected, segments
    assert outcomes == {False, True}


def test_sweep_finds_all_pairs_with_small_cells_and_tiles(spark, monkeypatch, compared):
    monkeypatch.setattr(overlay, "MAX_COMPARED", 1)
    monkeypatch.setattr(contacts, "PART_EDGES", 40)
    monkeypatch.setattr(contacts, "_PAIRS_PER_STEP", 1e-6)
    shapes = random_shapes(seed=3, count=190, span=6, scatter=50)
    shapes[900] = [[(-3, -3), (30, -3), (30, 30), (-3, 30)]]
    expected = [
        (a, b)
        for a, b in combinations(shapes, 2)
        if shapes_intersect(shapes[a], shapes[b])
    ]
    assert (
        to_sorted_tuples(
            find_intersecting_pairs(make_shapes_df(spark, shapes), "id", 4.0)
        )
        == expected
    )
    assert compared == [0]


def test_nested_rings_and_slanted_strips_avoid_pairwise_comparison(spark, compared):
    shapes = {
        n: [make_square((2 * n + 2) / 128), make_square((2 * n + 1) / 128)]
        for n in range(5000)
    }
    for n in range(1000):
        west = 1010 + n / 16
        east = 1010 + n / 16 + (1 / 16 if n == 7 else 1 / 32)
        shapes[5000 + n] = [
            [(west, 5), (east, 5), (east + 150, 200), (west + 150, 200)]
        ]
    shapes[9000] = [make_square(5 / 128)]
    pairs_df = find_intersecting_pairs(make_shapes_df(spark, shapes), "id", 250.0)
    assert to_sorted_tuples(pairs_df) == [(0, 9000), (1, 9000), (2, 9000), (5007, 5008)]
    assert sum(compared) < len(shapes)


def test_densely_crossing_shapes_fall_back_to_pairwise_comparison(spark, compared):
    shapes = {
        n: [[(x + n / 16, y + n / 16) for x, y in make_square(20)]] for n in range(150)
    }
    pairs_df = find_intersecting_pairs(make_shapes_df(spark, shapes), "id", 250.0)
    assert to_sorted_tuples(pairs_df) == list(combinations(shapes, 2))
    assert compared == [150**2]


def test_slanted_comb_edges_avoid_pairwise_comparison(spark, compared):
    teeth = [(n + 90_000.0 * (n % 2), 1000.0 * (n % 2)) for n in range(20_001)]
    comb = [*teeth, (20_000.0, -5.0), (0.0, -5.0)]
    self_intersecting = [*comb[:1501], (91_504.0, 1000.0), *comb[1502:]]
    df = make_df(
        spark,
        "id int, ring array<struct<x: double, y: double>>",
        enumerate(make_rings(comb, self_intersecting)),
    )
    assert to_sorted_tuples(find_self_intersections(df, ["id"])) == [(1,)]
    assert sum(compared) < len(comb)


def test_land_project_overlaps_are_unchanged_when_sweep_is_forced(
    spark, medium, monkeypatch
):
    expected = set(land_project_overlaps(spark, medium).collect())
    monkeypatch.setattr(overlay, "MAX_COMPARED", 1)
    monkeypatch.setattr(contacts, "_PAIRS_PER_STEP", 1e-6)
    assert expected and set(land_project_overlaps(spark, medium).collect()) == expected
