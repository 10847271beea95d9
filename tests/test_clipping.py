"""Tests for polygon and line clipping against brute force, using degenerate integer-grid inputs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import chain, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators import clipping, sweep
from springshed.operators.clipping import (
    compute_area_shares,
    clean_shapes,
    clip_lines,
    clip_shapes,
)
from springshed.operators.polygons import PolygonIndex
from springshed.plans.land.migration import (
    ASSIGNED_LAYER_NAME,
    land_wma_assignment,
    migrate_projects,
)
from springshed.plans.spatial import extracts
from springshed.sources.reader import open_source
from springshed.sources.store import Store
from tests.examples import X, Y, make_boxes, with_sequential_ids
from tests.support import (
    make_df,
    read_rows,
    count_scanned_rows,
    to_sorted_tuples,
    write_tables,
)
from tests.test_polygons import (
    make_shapes_df,
    covers,
    edges,
    bboxes_disjoint,
    random_shapes,
    to_vertex_array,
)

LINES_SCHEMA = "id bigint, line struct<x1: double, y1: double, x2: double, y2: double>"


def to_vertex_tuples(shape) -> list:
    return [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in shape]


def reference_measures(
    shape: list, *regions: list, outside: bool = False, at_least: int = 1
) -> tuple | None:
    """Compute the area, perimeter and centroid of a clipped shape by brute force.

    Measure the part covered by `at_least` or more regions, or the remainder if `outside` is set.
    Edges are split at every intersection, and a segment is on the boundary if the measured part
    lies on exactly one side of it. Return None if that part is empty.
    """
    regions = [region for region in regions if not bboxes_disjoint(shape, region)]
    if not regions and not outside:
        return None

    def is_in_result(x, y):
        inside = (
            np.sum([covers(region, x, y) for region in regions], axis=0) >= at_least
        )
        return covers(shape, x, y) & (inside != outside)

    bbox_min = to_vertex_array(shape).min(axis=0)
    bbox_max = to_vertex_array(shape).max(axis=0)
    endpoints = np.array(edges(chain(shape, *regions)), float).reshape(-1, 2, 2)
    overlaps_bbox = (endpoints.min(axis=1) <= bbox_max).all(axis=1) & (
        endpoints.max(axis=1) >= bbox_min
    ).all(axis=1)
    starts, ends = ((endpoints[overlaps_bbox] - bbox_min) @ [1, 1j]).T
    starts, vectors = starts[starts != ends], (ends - starts)[starts != ends]
    segments = {}
    for start, vector in zip(starts, vectors):
        with np.errstate(all="ignore"):
            cross = (np.conj(vector) * vectors).imag
            t_edge, t_other = (
                (np.conj(starts - start) * v).imag / cross for v in (vectors, vector)
            )
        projections = np.conj(vector) * (starts - start)
        t_collinear = (
            projections[projections.imag == 0].real / (np.conj(vector) * vector).real
        )
        splits = np.append(t_edge[(t_other >= 0) & (t_other <= 1)], t_collinear)
        splits = splits[(splits > 0) & (splits < 1)]
        for a, b in pairwise(start + vector * np.unique([0, 1, *splits])):
            segments[
                frozenset(np.round([a + np.pi * (1 + 1j), b + np.pi * (1 + 1j)], 7))
            ] = (a, b)
    a, b = (
        np.array([segment for key, segment in segments.items() if len(key) == 2])
        .reshape(-1, 2)
        .T
    )
    midpoints = (a + b) / 2 + bbox_min @ [1, 1j]
    left_offsets = 1e-7j * (b - a) / abs(b - a)
    probe_points = midpoints + left_offsets, midpoints - left_offsets
    left, right = (is_in_result(points.real, points.imag) for points in probe_points)
    areas = (np.conj(a) * b).imag / 2 * (left.astype(int) - right)
    if not (left != right).any():
        return None
    centroid = (areas * (a + b) / 3).sum() / areas.sum() + bbox_min @ [1, 1j]
    return areas.sum(), abs(b - a)[left != right].sum(), centroid.real, centroid.imag


def assert_measures(actual: dict, expected: dict, tolerance: float) -> None:
    expected = {key: measures for key, measures in expected.items() if measures}
    assert actual.keys() == expected.keys()
    for key, measures in expected.items():
        assert tuple(actual[key]) == pytest.approx(
            measures, rel=1e-11, abs=tolerance
        ), key


def test_clips_self_intersecting_shapes_exactly_regardless_of_slab_size(spark):
    shapes = random_shapes(6, count=60, span=7, scatter=12)
    regions = random_shapes(7, count=8, span=18)
    index = PolygonIndex.build(
        make_shapes_df(spark, regions, "region"), ["region"], 0.5
    ).stored()
    measures = planar.measures(planar.shape_edges(F.col("shape"))).alias("measures")
    single_slab_df, multi_slab_df = (
        clip_shapes(make_shapes_df(spark, shapes), ["id"], index, slab_edges).select(
            "*", measures
        )
        for slab_edges in (1000, 2)
    )
    clipped_rows = sorted(single_slab_df.collect())
    assert clipped_rows == sorted(multi_slab_df.collect())
    expected = {
        (a, b): reference_measures(shapes[a], regions[b])
        for a in shapes
        for b in regions
    }
    assert_measures({row[:2]: row.measures for row in clipped_rows}, expected, 1e-7)
    rings = [ring for row in clipped_rows for ring in to_vertex_tuples(row.shape)]
    assert len(rings) > len(clipped_rows) > 200
    assert all(
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 for ring in rings
    )


def test_cleaning_removes_shared_edges_and_spikes_and_splits_touching_rings(spark):
    shapes = {
        1: [[(0, 0), (2, 0), (2, 2), (0, 2)], [(2, 0), (4, 0), (4, 2), (2, 2)]],
        2: [[(0, 0), (2, 2), (2, 0), (0, 2)]],
        3: [[(0, 0), (0, 4), (9, 9), (0, 4), (4, 0)], [(0, 0), (2, 1), (1, 2)]],
        4: [[(0, 0), (3, 0), (0, 3)]] * 2,
    }
    cleaned_df = clean_shapes(make_shapes_df(spark, shapes), ["id"])
    assert {row.id: to_vertex_tuples(row.shape) for row in cleaned_df.collect()} == {
        1: [[(0, 0), (2, 0), (4, 0), (4, 2), (2, 2), (0, 2), (0, 0)]],
        2: [[(0, 0), (1, 1), (0, 2), (0, 0)], [(1, 1), (2, 0), (2, 2), (1, 1)]],
        3: [[(0, 0), (1, 2), (2, 1), (0, 0)], [(0, 0), (4, 0), (0, 4), (0, 0)]],
    }


def wavy_disc(count: int) -> list[tuple]:
    """Return a ring with 400 radial sine waves and four congruent quadrants."""
    angles = np.arange(count // 4) * 2 * np.pi / count
    quadrant = (9000 + 50 * np.sin(400 * angles)) * np.exp(1j * angles)
    vertices = np.concatenate([quadrant * 1j**k for k in range(4)])
    return list(zip(vertices.real.tolist(), vertices.imag.tolist()))


def test_distributes_100_000_vertex_polygon_across_partitions(spark, monkeypatch):
    original_swept, slab_stats = clipping._swept, []

    def record_slab_stats(slabs_df, *args):
        edge_count = F.size("own") + F.size("border")
        slab_stats.extend(slabs_df.select(F.spark_partition_id(), edge_count).collect())
        return original_swept(slabs_df, *args)

    monkeypatch.setattr(clipping, "_swept", record_slab_stats)
    regions = {
        1: [[(0, 0), (3e4, 1e4), (-1e4, 3e4)]],
        2: [[(-3e4, -1e4), (3e4, 1e4), (0, -5e4)]],
    }
    index = PolygonIndex.build(
        make_shapes_df(spark, regions, "region"), ["region"], 500.0
    ).stored()
    shares_df = compute_area_shares(
        make_shapes_df(spark, {1: [wavy_disc(100_000)]}), "id", index
    )
    assert dict(shares_df.drop("id").collect()) == pytest.approx(
        {1: 0.25, 2: 0.5}, abs=1e-12
    )
    partition_ids, sizes = zip(*slab_stats)
    assert (
        len(set(partition_ids)) == 8
        and max(sizes) < 10_000
        and sum(sizes) < 3 * 110_000
    )


def comb(count: int) -> list[tuple]:
    return [(float(n), n % 2 * 9.0) for n in range(count)]


@pytest.mark.parametrize("outline", [wavy_disc, comb])
def test_sweep_comparison_count_scales_near_linearly(outline, monkeypatch):
    original_east_of = sweep._Edge.east_of
    comparison_counts = []

    def count_comparisons(edge, y, x):
        comparison_counts[-1] += 1
        return original_east_of(edge, y, x)

    monkeypatch.setattr(sweep._Edge, "east_of", count_comparisons)
    for count in (2001, 16_001):
        comparison_counts.append(0)
        shape_edges = edges([outline(count)])
        slab_bounds = (-1e4, -1e4, 1e4)
        assert list(sweep.sweep_slab(shape_edges, [], slab_bounds, sweep.in_no_region))
    assert comparison_counts[1] < 11 * comparison_counts[0]


def test_county_extracts_match_brute_force(spark, medium):
    areas = [area for area in read_rows(medium, "areas") if area["shape"]]
    counties = {
        area["area_id"]: to_vertex_tuples(area["shape"])
        for area in areas
        if area["kind"] == "county"
    }
    layers = {
        "land": read_rows(medium, "land_projects"),
        "wma": read_rows(medium, "wma_areas"),
        "basin": [area for area in areas if area["kind"] == "basin"],
    }
    expected = {
        (layer, next(iter(row.values())), county_id): reference_measures(
            to_vertex_tuples(row["shape"]), county
        )
        for layer, rows in layers.items()
        for row in rows
        for county_id, county in counties.items()
        if row["shape"]
    }
    actual = {
        row[:3]: row[3:]
        for row in extracts.county_polygon_extracts(spark, medium).collect()
    }
    assert_measures(actual, expected, 1e-4)


def test_writes_layers_per_county_and_reports_unmatched_features(
    spark, tmp_path, target
):
    source_dir = write_tables(
        tmp_path / "source",
        areas=[
            (1, "county", "West", make_boxes((0, 0, 100, 100))),
            (2, "county", "East", make_boxes((100, 0, 200, 100))),
            (3, "county", "Undrawn", None),
            (4, "basin", "Ring", make_boxes((-9, -9, 209, 109), (0, 0, 100, 100))),
        ],
        land_projects=with_sequential_ids(
            "objectid",
            {"name": "astride", "shape": make_boxes((90, 0, 130, 10))},
            {"shape": make_boxes((200, 0, 210, 10))},
            {},
        ),
    )
    assert to_sorted_tuples(
        extracts.county_polygon_extracts(spark, source_dir, target)
    ) == [
        ("basin", 4, 2, 10000, 400, X + 150, Y + 50),
        ("land", 1, 1, 100, 40, X + 95, Y + 5),
        ("land", 1, 2, 300, 80, X + 115, Y + 5),
    ]
    store = Store(spark, target)
    west_df = extracts.read_county_layer(store, 1, "land")
    (ring,) = to_vertex_tuples(make_boxes((90, 0, 100, 10)))
    assert [(row.name, to_vertex_tuples(row.shape)) for row in west_df.collect()] == [
        ("astride", [[*ring, ring[0]]])
    ]
    assert count_scanned_rows(west_df.select("name")) == 1
    assert extracts.read_county_layer(store, 1, "wma").isEmpty()
    assert to_sorted_tuples(
        store.read(extracts.EXTRACTS_DATASET, extracts.UNPLACED)
    ) == [
        ("land", 2, "no area in any county"),
        ("land", 3, "no shape"),
    ]


def test_wma_assignment_handles_ties_slivers_and_tract_fallback(
    spark, tmp_path, target
):
    source_dir = write_tables(
        tmp_path / "source",
        wma_areas=[
            (1, None, make_boxes((0, 0, 900, 900))),
            (2, "Lower", make_boxes((0, 0, 49.99998, 100))),
            (3, "Larger", make_boxes((49.99998, 0, 200.00005, 100))),
        ],
        land_projects=with_sequential_ids(
            "objectid",
            {"shape": make_boxes((0, 0, 100, 100)), "tract": "T"},
            {"shape": make_boxes((200, 0, 300, 100)), "tract": "T", "name": "kept"},
            {"shape": make_boxes((10, 10, 10, 20))},
            *({"tract": "T", "wma": name} for name in ("a", "a", "Z", "Z", "Lower")),
        ),
    )
    assert to_sorted_tuples(land_wma_assignment(spark, source_dir, target))[:3] == [
        (1, "Lower", "outline", 2, pytest.approx(0.4999998)),
        (2, "Z", "tract", None, None),
        (3, None, "none", None, None),
    ]
    migrated_df = migrate_projects(
        open_source(spark, source_dir).table("land_projects")
    )
    assigned_df = Store(spark, target).read(ASSIGNED_LAYER_NAME)
    assert assigned_df.columns == migrated_df.columns
    assert sorted(assigned_df.drop("wma").collect()) == sorted(
        migrated_df.drop("wma").collect()
    )
    assert [row.wma for row in sorted(assigned_df.collect())[:3]] == [
        "Lower",
        "Z",
        None,
    ]


def reference_line_intervals(line: tuple, region: list) -> list[float]:
    """Return alternating entry and exit distances, splitting the line with exact fractions."""
    x, y, dx, dy = *line[:2], line[2] - line[0], line[3] - line[1]
    splits = {Fraction(0), Fraction(1)}
    for x1, y1, x2, y2 in edges(region):
        splits.add(Fraction((x1 - x) * dx + (y1 - y) * dy, dx**2 + dy**2))
        if cross := dx * (y2 - y1) - dy * (x2 - x1):
            splits.add(Fraction((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1), cross))
    segments = list(pairwise(sorted(t for t in splits if 0 <= t <= 1)))
    midpoints = np.array([(start + end) / 2 for start, end in segments])
    classified = zip(covers(region, x + dx * midpoints, y + dy * midpoints), segments)
    runs = [
        list(group)
        for inside, group in groupby(classified, lambda item: item[0])
        if inside
    ]
    return [
        float(t) * np.hypot(dx, dy) for r in runs for t in (r[0][1][0], r[-1][1][1])
    ]


@pytest.mark.parametrize("size", [0.25, 5.0])
def test_clips_lines_along_edges_and_through_vertices(spark, size):
    rng = random.Random(8)
    regions = random_shapes(9, count=10, span=12)
    lines = [tuple(rng.randint(-7, 11) for _ in range(4)) for _ in range(120)]
    for region in regions.values():
        lines += [
            (2 * x1 - x2, 2 * y1 - y2, x2, y2) for x1, y1, x2, y2 in edges(region)
        ]
    index = PolygonIndex.build(
        make_shapes_df(spark, regions, "region"), ["region"], size
    ).stored()
    actual = defaultdict(list)
    for row in sorted(
        clip_lines(
            make_df(spark, LINES_SCHEMA, enumerate(lines)), ["id"], index
        ).collect()
    ):
        actual[row.id, row.region] += [row.entry_m, row.exit_m]
    assert max(map(len, actual.values())) >= 6
    for line_id, line in enumerate(lines):
        for region_id, region in regions.items():
            expected = (
                reference_line_intervals(line, region) if line[:2] != line[2:] else []
            )
            assert actual[line_id, region_id] == pytest.approx(expected, abs=1e-9), (
                line,
                region,
            )
