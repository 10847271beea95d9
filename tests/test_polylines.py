"""Tests for polyline clipping against an exact-arithmetic reference and hand-computed cases."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from springshed.operators.polygons import PolygonIndex
from springshed.operators.polylines import clip_polylines
from springshed.plans.spatial import extracts
from springshed.sources.store import Store
from tests.support import make_df, read_rows, make_rings, count_scanned_rows
from tests.test_clipping import to_vertex_tuples, reference_line_intervals
from tests.test_polygons import SQUARE_WITH_HOLE, make_shapes_df, covers, random_shapes

POLYLINES_SCHEMA = "id bigint, shape array<struct<x: double, y: double>>"


def run_clip_polylines(
    spark, polylines: list[list | None], regions: dict, size: float = 3.0
):
    rows = [
        (line_id, line and make_rings(line)[0])
        for line_id, line in enumerate(polylines)
    ]
    index = PolygonIndex.build(
        make_shapes_df(spark, regions, "region"), ["region"], size
    ).stored()
    return clip_polylines(make_df(spark, POLYLINES_SCHEMA, rows), ["id"], index)


def reference_pieces(polyline: list, region: list) -> list[list[float]]:
    """Return the vertices of each clipped piece as distances along the polyline."""
    pieces, offset = [], 0.0
    for a, b in pairwise(polyline):
        bounds = (
            [offset + bound for bound in reference_line_intervals((*a, *b), region)]
            if a != b
            else []
        )
        for start, end in zip(bounds[::2], bounds[1::2]):
            if not pieces or start - pieces[-1][-1] > 1e-9:
                pieces.append([start])
            pieces[-1].append(end)
        offset += np.hypot(b[0] - a[0], b[1] - a[1])
    return pieces


def test_clips_lines_with_boundary_vertices_boundary_overlaps_and_self_intersections(
    spark,
):
    rng = random.Random(15)
    regions = random_shapes(16, count=6, span=12)
    polylines = [
        [(rng.randint(-7, 11), rng.randint(-7, 11)) for _ in range(rng.randint(2, 9))]
        for _ in range(40)
    ]
    polylines += [
        [*ring, ring[0], ring[-1]] for region in regions.values() for ring in region
    ]
    actual = defaultdict(list)
    for row in sorted(run_clip_polylines(spark, polylines, regions).collect()):
        actual[row.id, row.region].append(np.array(row.shape))
        assert row.piece_no == len(actual[row.id, row.region])
    assert max(map(len, actual.values())) >= 5
    for line_id, polyline in enumerate(polylines):
        vertices = np.array(polyline) @ [1, 1j]
        vertex_distances = np.append(0, np.cumsum(abs(np.diff(vertices))))
        for key, region in regions.items():
            for piece, distances in zip(
                actual[line_id, key], reference_pieces(polyline, region), strict=True
            ):
                points = np.interp(distances, vertex_distances, vertices)
                expected = np.column_stack([points.real, points.imag, distances])
                assert piece == pytest.approx(expected, abs=1e-9)


def test_handles_holes_point_touches_loops_and_zero_length_lines(spark):
    polylines = [
        [(-3, 5), (8, 5), (8, 5), (None, 0), (float("nan"), 0), (8, 14)],
        [(-3, 1), (0, 5), (-3, 9)],
        [(1, 1), (-1, 1), (-1, 2), (1, 2), (1, 1)],
        [(1, 1), (1, 1)],
        [(1, 1)],
        [],
        None,
    ]
    pieces = sorted(
        run_clip_polylines(spark, polylines, {7: SQUARE_WITH_HOLE}).collect()
    )
    assert [(*row[:3], np.round(row.shape, 9).tolist()) for row in pieces] == [
        (0, 7, 1, [[0, 5, 3], [4, 5, 7]]),
        (0, 7, 2, [[6, 5, 9], [8, 5, 11], [8, 10, 16]]),
        (2, 7, 1, [[1, 1, 0], [0, 1, 1]]),
        (2, 7, 2, [[0, 2, 4], [1, 2, 5], [1, 1, 6]]),
    ]


def test_clips_20_000_segment_line_with_repeated_boundary_crossings(spark):
    zigzag = [(3 * n, n % 2 * 4 - 2) for n in range(20_001)]
    regions = {
        side: [[(-9, 0), (7e4, 0), (7e4, 9 * side), (-9, 9 * side)]] for side in (1, -3)
    }
    pieces_df = run_clip_polylines(spark, [zigzag], regions, size=1000.0)
    length = F.sum(F.array_max("shape.m") - F.array_min("shape.m"))
    totals_df = pieces_df.groupBy("region").agg(
        F.max("piece_no"), F.sum(F.size("shape")), length
    )
    half_length = pytest.approx(50_000)
    assert sorted(totals_df.collect()) == [
        (-3, 10_001, 30_001, half_length),
        (1, 10_000, 30_000, half_length),
    ]


def test_county_read_scans_only_moves_within_that_county(spark, small, target):
    extracts_df = extracts.county_line_extracts(spark, small, target)
    county_id, count = (
        extracts_df.groupBy("county_id").count().orderBy(F.desc("count")).first()
    )
    moves_df = extracts.read_county_layer(
        Store(spark, target), county_id, extracts.MOVES_LAYER
    )
    assert (
        count_scanned_rows(moves_df.select("permit_number"))
        == count
        < extracts_df.count()
    )
    (county,) = (
        area for area in read_rows(small, "areas") if area["area_id"] == county_id
    )
    segments = np.array(
        [segment for row in moves_df.collect() for segment in pairwise(row.shape)]
    )
    x, y, _ = segments.mean(axis=1).T
    dx, dy, lengths = (segments[:, 1] - segments[:, 0]).T
    assert covers(to_vertex_tuples(county["shape"]), x, y).all()
    assert np.hypot(dx, dy) == pytest.approx(lengths, abs=1e-6)
