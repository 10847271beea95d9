"""Test geodesics against published solutions and numerical integration of the geodesic ODEs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from springshed.errors import SchemaError
from springshed.operators.geodesics import (
    Position,
    with_distance_and_azimuth,
    with_destination,
)
from springshed.operators.projection import FLATTENING, SEMI_MAJOR_AXIS_M
from springshed.plans.audit.paths import GEODESIC_LINES_DATASET, geodesic_move_lines
from springshed.sources.store import Store
from tests.support import make_df

METRES_PER_DEGREE = 111_700


def dms_to_degrees(degrees: int, minutes: int, seconds: float) -> float:
    return np.sign(degrees) * (abs(degrees) + minutes / 60 + seconds / 3600)


# Longitude and latitude of both endpoints, length and azimuth: Flinders Peak to Buninyong from the
# Australian datum manual, two examples from Karney (2013), and a quarter meridian and equator.
PUBLISHED_GEODESICS = [
    (
        *(dms_to_degrees(144, 25, 29.5244), dms_to_degrees(-37, 57, 3.7203)),
        *(dms_to_degrees(143, 55, 35.3839), dms_to_degrees(-37, 39, 10.1561)),
        *(54972.271, dms_to_degrees(306, 52, 5.373)),
    ),
    (0.0, 40.0, 137.84490004377, 41.79331020506, 10_000_000.0, 30.0),
    (0.0, -30.12345, 0.00005, -30.12344, 4.944208, 77.04353354237),
    (10.0, 0.0, 10.0, 90.0, 10_001_965.7293, 0.0),
    (170.0, 0.0, -100.0, 0.0, np.pi / 2 * SEMI_MAJOR_AXIS_M, 90.0),
]


def solve_geodesics(spark, rows: list):
    input_df = make_df(
        spark, "x1 double, y1 double, x2 double, y2 double, s double, a double", rows
    )
    start, end = (Position(F.col(f"x{suffix}"), F.col(f"y{suffix}")) for suffix in "12")
    return with_destination(
        with_distance_and_azimuth(input_df, start, end), start, F.col("a"), F.col("s")
    ).collect()


def test_matches_published_geodesics_within_one_millimetre(spark):
    for row in solve_geodesics(spark, PUBLISHED_GEODESICS):
        assert row.length_m == pytest.approx(row.s, abs=0.001)
        assert np.radians(row.azimuth - row.a) * row.s == pytest.approx(0, abs=0.001)
        east_error = (row.longitude - row.x2) * np.cos(np.radians(row.y2))
        assert np.hypot(east_error, row.latitude - row.y2) * METRES_PER_DEGREE < 0.001


def test_distance_for_null_identical_and_near_antipodal_positions(spark):
    rows = [(None, 30.0, 1.0, 30.0), (5.0, 30.0, 5.0, 30.0), (0.0, 0.0, 179.7, 0.1)]
    assert [row.length_m for row in solve_geodesics(spark, rows)] == [None, 0.0, None]


def integrate_geodesic(
    state: np.ndarray, distance_m: np.ndarray, steps: int = 40
) -> np.ndarray:
    """Return longitude, latitude and azimuth in radians after `distance_m`, using Runge-Kutta."""
    eccentricity_sq = FLATTENING * (2 - FLATTENING)

    def compute_increment(state: np.ndarray) -> np.ndarray:
        _, latitude, azimuth = state
        w = np.sqrt(1 - eccentricity_sq * np.sin(latitude) ** 2)
        lon_rate = np.sin(azimuth) * w / np.cos(latitude)
        lat_rate = np.cos(azimuth) * w**3 / (1 - eccentricity_sq)
        return (
            np.array([lon_rate, lat_rate, lon_rate * np.sin(latitude)])
            * distance_m
            / steps
            / SEMI_MAJOR_AXIS_M
        )

    for _ in range(steps):
        k1 = compute_increment(state)
        k2 = compute_increment(state + k1 / 2)
        k3 = compute_increment(state + k2 / 2)
        state = state + (k1 + 2 * k2 + 2 * k3 + compute_increment(state + k3)) / 6
    return state


def test_vertices_match_numerical_integration(spark, medium):
    vertices = (
        geodesic_move_lines(spark, medium)
        .toPandas()
        .sort_values(["cur_id", "vertex_no"])
    )
    lines = vertices.groupby("cur_id")
    num_segments = lines["vertex_no"].transform("max")
    assert (
        num_segments.max() > 50
        and (num_segments == np.ceil(vertices["length_m"] / 1000)).all()
    )
    initial_state = np.radians(
        lines[["longitude", "latitude", "azimuth"]].transform("first").to_numpy().T
    )
    expected = np.degrees(
        integrate_geodesic(
            initial_state,
            (vertices["length_m"] * vertices["vertex_no"] / num_segments).to_numpy(),
        )
    )
    errors = np.hypot(
        expected[0] - vertices["longitude"], expected[1] - vertices["latitude"]
    )
    assert errors.max() * METRES_PER_DEGREE < 1e-5


def test_layer_has_one_line_per_permit_and_is_preserved_on_failure(
    spark, small, tmp_path, target
):
    vertices_df = geodesic_move_lines(spark, small, target, max_part_m=5000.0)
    with pytest.raises(SchemaError):
        geodesic_move_lines(spark, str(tmp_path), target)
    layer_rows = Store(spark, target).read(GEODESIC_LINES_DATASET).collect()
    assert {row.cur_id: len(row.shape) for row in layer_rows} == dict(
        vertices_df.groupBy("cur_id").count().collect()
    )
    assert len(layer_rows) == len({row.cur_id for row in layer_rows}) > 0
    for row in layer_rows:
        segment_lengths = np.hypot(
            *np.diff([vertex[:2] for vertex in row.shape], axis=0).T
        )
        assert row.srid == 26916
        assert segment_lengths == pytest.approx(
            row.length_m / np.ceil(row.length_m / 5000), rel=0.003
        )
