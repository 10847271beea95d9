"""Tests for priority-based overlap resolution: brute-force checks and heavily overlapping input."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from springshed.operators import mosaic as stacking
from springshed.operators import sweep
from springshed.operators.mosaic import build_mosaic, compute_visible_pieces
from springshed.plans.land import coverage
from springshed.sources.store import Store
from tests.examples import make_boxes, with_sequential_ids
from tests.support import settings, to_sorted_tuples, write_tables
from tests.test_clipping import reference_measures
from tests.test_dissolve import collect_with_measures, pile, make_square
from tests.test_polygons import make_shapes_df, edges, random_shapes

BBOX = (-50.0, -50.0, 150.0, 150.0)


def as_pieces(shapes: dict) -> list:
    return [
        ((rank,), sweep.Region(edges(shape), False)) for rank, shape in shapes.items()
    ]


def shingles(count: int) -> dict[int, list]:
    """Return offset squares that overlap pairwise, with none fully covered by the others."""
    return {
        shape_id: make_square(shape_id / 64, shape_id / 64, 50)
        for shape_id in range(count)
    }


def test_mosaic_subtracts_higher_priority_shapes_for_any_partitioning(
    spark, many_partitions
):
    shapes = random_shapes(14, count=60, span=9, scatter=14) | {
        60: make_square(-20, -20, 39)
    }
    priority = F.expr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE -(id % 4) END"
    )
    results = []
    for num_partitions in ("1", "23"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(
                sorted(
                    collect_with_measures(
                        build_mosaic(make_shapes_df(spark, shapes), "id", priority, 8.0)
                    )
                )
            )
    assert results[0] == results[1]
    ids_by_priority = sorted(
        shapes, key=lambda shape_id: ([0, 0, 2, 1][shape_id % 4], shape_id)
    )
    for rank, shape_id in enumerate(ids_by_priority):
        higher_shapes = [shapes[other_id] for other_id in ids_by_priority[rank + 1 :]]
        expected_area, *_ = reference_measures(
            shapes[shape_id], *higher_shapes, outside=True
        ) or [0]
        actual_area = sum(
            row.measures.area_m2 for row in results[0] if row.id == shape_id
        )
        assert actual_area == pytest.approx(expected_area, abs=1e-7)


def test_edges_are_independent_of_merge_batch_size_and_order(monkeypatch):
    pieces = as_pieces(pile(40))
    monkeypatch.setattr(stacking, "SHAPES_AT_ONCE", len(pieces))
    expected = {
        rank: set(piece.edges) for rank, piece in compute_visible_pieces(pieces, BBOX)
    }
    assert expected[39,] == set(pieces[39][1].edges)
    random.Random(1).shuffle(pieces)
    monkeypatch.setattr(stacking, "SHAPES_AT_ONCE", 2)
    assert {
        rank: set(piece.edges) for rank, piece in compute_visible_pieces(pieces, BBOX)
    } == expected


@pytest.mark.parametrize("crowd", [pile, shingles])
def test_sweep_event_count_grows_subquadratically(crowd, monkeypatch):
    original_pass = sweep._SweepLine._pass
    event_counts = []

    def counting_pass(self, event):
        event_counts[-1] += 1
        return original_pass(self, event)

    monkeypatch.setattr(sweep._SweepLine, "_pass", counting_pass)
    for count in (64, 256):
        event_counts.append(0)
        compute_visible_pieces(as_pieces(crowd(count)), BBOX)
    assert event_counts[1] < 6 * event_counts[0]


def test_latest_project_takes_priority_with_ties_broken_by_highest_id(
    spark, tmp_path, target
):
    def make_project(start_date: datetime | None, *bboxes: tuple) -> dict:
        return {
            "project_start_date": start_date,
            "shape": make_boxes(*bboxes),
            "project_type": "Burn",
        }

    projects = with_sequential_ids(
        "objectid",
        make_project(datetime(2020, 1, 1), (5, 0, 15, 10), (6, 1, 8, 3)),
        make_project(datetime(2010, 1, 1, 18), (0, 0, 10, 10)),
        make_project(datetime(2010, 1, 1, 6), (0, 0, 10, 10)),
        make_project(None, (0, 0, 20, 10)),
        make_project(datetime(2024, 1, 1)),
    )
    folder = write_tables(tmp_path, land_projects=projects)
    areas_df = coverage.land_latest_ground(spark, folder, target)
    assert to_sorted_tuples(areas_df.drop("project_type")) == [
        (1, 96),
        (2, 0),
        (3, 54),
        (4, 50),
        (5, 0),
    ]
    layer_df = (
        Store(spark, target)
        .read(coverage.LATEST_DATASET)
        .select("objectid", "project_type")
    )
    assert to_sorted_tuples(layer_df.distinct()) == [
        (1, "Burn"),
        (3, "Burn"),
        (4, "Burn"),
    ]
