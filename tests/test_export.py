"""Tests for GeoJSON export, parsing the output files as a map client would."""

import json
from pathlib import Path

import pytest

from springshed.jobs import equivalent_sql
from springshed.plans.layers import export
from springshed.sources.schemas import SHAPE_TYPE
from tests.examples import X, Y, make_boxes
from tests.support import make_df, make_rings, to_sorted_tuples


def read_features(output_dir: str) -> list[dict]:
    lines = (
        line
        for part in Path(output_dir).glob("part-*")
        for line in part.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def twice_signed_area(ring: list) -> float:
    """Return twice the signed area of a closed ring, positive for counterclockwise winding."""
    shifted = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(shifted, shifted[1:]))


def test_assigns_holes_to_enclosing_ring_with_opposite_winding(spark, tmp_path):
    outer_hole, outer_shell, inner_hole, inner_shell = make_boxes(
        (10, 10, 90, 90), (0, 0, 99, 99), (40, 40, 50, 50), (20, 20, 60, 60)
    )
    sliver = make_rings([(X, Y), (X + 5, Y), (X, Y)])
    name = 'a "quoted"\nline é😀'
    rows = [
        (
            1,
            name,
            [
                outer_hole,
                outer_shell[::-1],
                *sliver,
                inner_hole[::-1],
                inner_shell + inner_shell[:1],
            ],
        ),
        (2, None, sliver),
    ]
    layer_df = make_df(
        spark, f"id bigint, name string, shape {SHAPE_TYPE}", [*rows, (3, None, None)]
    )
    export.export_layer(layer_df, ["id"], str(tmp_path / "land"))

    first, *others = sorted(
        read_features(tmp_path / "land"), key=lambda f: f["properties"]["id"]
    )
    assert first["properties"] == {"id": 1, "name": name}
    assert [(f["type"], f["geometry"]) for f in others] == [("Feature", None)] * 2
    polygons = first["geometry"]["coordinates"]
    assert all(
        len(ring) == 5 and ring[0] == ring[-1]
        for polygon in polygons
        for ring in polygon
    )
    areas = [
        twice_signed_area(ring) / twice_signed_area(polygons[0][0]) * 99**2
        for p in polygons
        for ring in p
    ]
    assert len(polygons) == 2 and areas == pytest.approx(
        [9801, -6400, 1600, -100], rel=1e-3
    )
