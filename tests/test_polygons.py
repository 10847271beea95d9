"""Tests for polygon operators against brute-force reference implementations.

Shapes are generated on a small lattice to make degenerate cases common: points on edges, vertices
and cell boundaries, and rings that intersect themselves and each other.
"""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from springshed.operators.clipping import compute_area_shares
from springshed.operators.overlay import find_intersecting_pairs
from springshed.operators.polygons import PolygonIndex
from springshed.plans.land.outlines import land_basin_overlay, land_shape_defects
from springshed.sources.schemas import SHAPE_TYPE
from tests.support import (
    assert_matches_sql,
    make_df,
    read_rows,
    make_rings,
    to_sorted_tuples,
    write_tables,
)

SQUARE_WITH_HOLE = [
    [(0, 0), (10, 0), (10, 10), (0, 10)],
    [(4, 4), (6, 4), (6, 6), (4, 6)],
]


def random_shapes(
    seed: int, count: int, span: int, scatter: int = 0
) -> dict[int, list]:
    rng = random.Random(seed)

    def make_shape() -> list:
        x_offset = rng.randint(0, scatter) - 6
        y_offset = rng.randint(0, scatter) - 6
        return [
            [
                (x_offset + rng.randint(0, span), y_offset + rng.randint(0, span))
                for _ in range(rng.randint(1, 7))
            ]
            for _ in range(rng.randint(1, 3))
        ]

    return {0: SQUARE_WITH_HOLE, **{key: make_shape() for key in range(1, count)}}


def make_shapes_df(spark, shapes: dict, key: str = "id"):
    rows = [(shape_id, make_rings(*shape)) for shape_id, shape in shapes.items()]
    return make_df(
        spark, f"{key} bigint, shape {SHAPE_TYPE}", [*rows, (-1, None), (-2, [[]])]
    )


def edges(shape: list) -> list[tuple]:
    return [(*ring[i - 1], *ring[i]) for ring in shape for i in range(len(ring))]


def to_vertex_array(shape: list) -> np.ndarray:
    return np.array([vertex for ring in shape for vertex in ring], dtype=float)


def bboxes_disjoint(a: list, b: list) -> bool:
    a_xy = to_vertex_array(a)
    b_xy = to_vertex_array(b)
    return (
        (a_xy.min(axis=0) > b_xy.max(axis=0)) | (b_xy.min(axis=0) > a_xy.max(axis=0))
    ).any()


def covers(shape: list, x, y):
    """Return whether each point is inside the shape or on its boundary, by ray casting along +y."""
    inside = on_boundary = np.zeros(np.shape(x), dtype=bool)
    for x1, y1, x2, y2 in edges(shape):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_boundary = on_boundary | (
            (cross == 0) & ((x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0)
        )
        inside = inside ^ (((x1 > x) != (x2 > x)) & ((cross < 0) == (x2 > x1)))
    return inside | on_boundary


def shapes_intersect(a: list, b: list) -> bool:
    def straddles(line, edge) -> bool:
        x1, y1, x2, y2 = line
        orientations = [
            (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) for x, y in (edge[:2], edge[2:])
        ]
        return orientations[0] * orientations[1] < 0

    def covers_any_vertex(shape, other) -> bool:
        return covers(shape, *to_vertex_array(other).T).any()

    if bboxes_disjoint(a, b):
        return False
    edges_cross = any(
        straddles(e, f) and straddles(f, e) for e, f in product(edges(a), edges(b))
    )
    return edges_cross or covers_any_vertex(a, b) or covers_any_vertex(b, a)


def sample_area_fractions(shape: list, regions: dict, samples: int) -> dict[int, float]:
    """Estimate the fraction of a shape's area in each region by quasi-Monte Carlo sampling."""
    low = to_vertex_array(shape).min(axis=0)
    high = to_vertex_array(shape).max(axis=0)
    unit_points = (
        0.5 + np.outer(np.arange(1, samples), [0.7548776662466927, 0.5698402909980532])
    ) % 1
    x, y = (low + unit_points * (high - low)).T
    inside = covers(shape, x, y) & (high > low).all()
    x, y = x[inside], y[inside]
    candidates = {
        key: region
        for key, region in regions.items()
        if not bboxes_disjoint(shape, region)
    }
    return {
        key: covers(region, x, y).mean() for key, region in candidates.items() if len(x)
    }


@pytest.mark.parametrize(
    "size, level_step", [(0.125, 3), (0.5, 1), (1.0, 3), (2.5, 3), (7.0, 3), (100.0, 3)]
)
def test_point_in_polygon_matches_reference_at_any_cell_size(spark, size, level_step):
    shapes = random_shapes(seed=1, count=40, span=18)
    lattice = list(product(np.arange(-7, 13.5, 0.5), repeat=2))
    points_df = make_df(
        spark,
        "shape struct<x: double, y: double>",
        [({"x": x, "y": y},) for x, y in lattice],
    )
    index = PolygonIndex.build(
        make_shapes_df(spark, shapes), ["id"], size, level_step
    ).stored()
    joined_df = index.join(points_df)
    xs, ys = np.array(lattice).T
    expected = [
        (key, *lattice[i])
        for key, shape in shapes.items()
        for i in np.flatnonzero(covers(shape, xs, ys))
    ]
    assert to_sorted_tuples(joined_df.select("id", "shape.x", "shape.y")) == sorted(
        expected
    )
    flagged_df = index.with_covered(
        points_df.selectExpr("shape", "explode(sequence(-2L, 5L)) AS id")
    )
    assert flagged_df.filter("covered IS NOT NULL").count() == 8 * len(lattice)
    covered_df = flagged_df.filter("covered").select("id", "shape.x", "shape.y")
    assert to_sorted_tuples(covered_df) == sorted(
        row for row in expected if row[0] <= 5
    )


@pytest.mark.parametrize("level_step", [1, 3])
def test_index_row_count_scales_with_perimeter_not_area(spark, level_step):
    discs = {
        radius: [
            [(radius * np.cos(t / 16), radius * np.sin(t / 16)) for t in range(100)]
        ]
        for radius in (500, 4000)
    }
    cells_df = PolygonIndex.build(
        make_shapes_df(spark, discs), ["id"], 1.0, level_step
    ).cells
    stats_df = cells_df.groupBy("id").agg(F.count("*"), F.sum(F.pow(4.0, "level")))
    (_, small_count, small_area), (_, large_count, large_area) = to_sorted_tuples(
        stats_df
    )
    assert large_area / small_area == pytest.approx(64, rel=0.01)
    assert large_area == pytest.approx(np.pi * 4000**2, rel=0.002)
    assert large_count / small_count < 8.5


def test_covered_cells(spark):
    shapes = random_shapes(seed=2, count=20, span=18)
    cells_df = PolygonIndex.build(
        make_shapes_df(spark, shapes), ["id"], 3.0
    ).covered_cells()
    expected = [
        (key, x // 3, y // 3)
        for (key, shape), x, y in product(
            shapes.items(), range(-12, 18, 3), range(-12, 18, 3)
        )
        if shapes_intersect(shape, [[(x, y), (x + 3, y), (x + 3, y + 3), (x, y + 3)]])
    ]
    assert to_sorted_tuples(cells_df.drop("on_outline")) == sorted(expected)


@pytest.mark.parametrize("size", [4.0, 1000.0])
def test_intersecting_pairs_in_sparse_and_dense_cells(spark, size):
    shapes = random_shapes(seed=3, count=190, span=6, scatter=50)
    shapes[900] = [[(4.5, 4.5), (5.5, 4.5), (5, 5.5)]]
    shapes[901] = [[(1, 1), (2, 1), (2, 2)]]
    expected = [
        (a, b)
        for a, b in combinations(shapes, 2)
        if shapes_intersect(shapes[a], shapes[b])
    ]
    assert (0, 900) not in expected and (0, 901) in expected
    assert (
        to_sorted_tuples(
            find_intersecting_pairs(make_shapes_df(spark, shapes), "id", size)
        )
        == expected
    )


def test_area_shares_of_simple_shapes_are_exact(spark):
    shapes = {
        1: [[(5, 0), (15, 0), (15, 10), (5, 10)]],
        2: [[(10, 0), (12, 0), (12, 10), (10, 10)]],
        3: [[(4, 4), (6, 4), (6, 6), (4, 6)]],
        4: [[(1, 1), (2, 2), (3, 3)]],
        5: [[(1, 1), (3, 1), (3, 3)]] * 2,
        6: [[(8, 1), (12, 3), (12, 1), (8, 3)]],
        7: [[(1, 7), (3, 7), (2, 9)]],
    }
    index = PolygonIndex.build(
        make_shapes_df(spark, {0: SQUARE_WITH_HOLE}, "region"), ["region"], 3.0
    )
    shares = dict(
        compute_area_shares(make_shapes_df(spark, shapes), "id", index)
        .drop("region")
        .collect()
    )
    assert shares == pytest.approx({1: 0.48, 6: 0.5, 7: 1.0})


def test_area_shares_of_self_intersecting_shapes(spark):
    shapes = random_shapes(4, count=25, span=14)
    regions = random_shapes(5, count=5, span=18)
    index = PolygonIndex.build(
        make_shapes_df(spark, regions, "region"), ["region"], 4.0
    )
    shares_df = compute_area_shares(make_shapes_df(spark, shapes), "id", index)
    shares = {row[:2]: row.share for row in shares_df.collect()}
    for key, shape in shapes.items():
        sampled = sample_area_fractions(shape, regions, samples=200_000)
        for region in regions:
            assert shares.get((key, region), 0) == pytest.approx(
                sampled.get(region, 0), abs=0.003
            )


def test_land_basin_overlay_matches_sampled_estimate(spark, small):
    def to_vertex_tuples(shape) -> list:
        return [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in shape]

    areas = read_rows(small, "areas")
    basins = {
        area["area_id"]: to_vertex_tuples(area["shape"])
        for area in areas
        if area["kind"] == "basin"
    }
    shares = {row[:2]: row.share for row in land_basin_overlay(spark, small).collect()}
    assert shares
    for project in read_rows(small, "land_projects"):
        sampled = (
            sample_area_fractions(to_vertex_tuples(project["shape"]), basins, 3000)
            if project["shape"]
            else {}
        )
        for basin in basins:
            share = shares.get((project["objectid"], basin), 0)
            assert share == pytest.approx(sampled.get(basin, 0), abs=0.01)


def test_detects_single_self_intersection_in_long_ring(spark, tmp_path):
    circle = [
        (round(9000 * np.cos(t / 80)), round(9000 * np.sin(t / 80))) for t in range(500)
    ]
    projects = [{"objectid": 0, "shape": make_rings(circle)}]
    for i in range(1, 498, 19):
        self_intersecting = [*circle[:i], circle[i + 1], circle[i], *circle[i + 2 :]]
        projects.append({"objectid": i, "shape": make_rings(self_intersecting)})
    folder = write_tables(tmp_path, land_projects=projects)
    defects = land_shape_defects(spark, folder).toArrow()
    assert defects["defect"].to_pylist().count("crosses itself") > 20
    assert_matches_sql(defects, land_shape_defects, folder)
