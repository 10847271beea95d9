"""Tests for coordinate format routing, DMS conversion, projection and point comparison."""

import math

import pytest
from pyspark.sql import functions as F

from springshed.district import DD, Bounds, ServiceArea
from springshed.functions import movement
from springshed.functions.coordinates import (
    Pair,
    make_point,
    pair_status,
    dms_to_decimal_degrees,
)
from springshed.operators.locate import with_point
from springshed.operators.projection import to_degrees, to_metres
from tests.support import get_executed_plan, make_df

COORD_PAIR_SCHEMA = "format string, x double, y double"


def test_converts_known_positions_in_all_three_formats(spark):
    positions = {
        ("DMS", 871909.15, 303802.58): (
            469410.611,
            3389090.049,
            -87.31920833,
            30.63405,
        ),
        ("DMS", 872511.0, 302317.0): (
            459677.011,
            3361861.036,
            -87.41972222,
            30.38805556,
        ),
        ("DD", -87.0, 30.0): (500000.0, 3318785.352, -87.0, 30.0),
        ("DD", -84.28, 30.44): (761220.793, 3370685.412, -84.28, 30.44),
        ("UTM", 600000.0, 3400000.0): (600000.0, 3400000.0, -85.95548082, 30.72868644),
    }
    points_df = with_point(
        make_df(spark, COORD_PAIR_SCHEMA, positions),
        Pair.of("x", "y"),
        degrees=("lon", "lat"),
    )
    assert points_df.columns == ["format", "x", "y", "shape", "lon", "lat"]
    for row in points_df.collect():
        expected = positions[row[:3]]
        assert tuple(row.shape) == pytest.approx((*expected[:2], 26916), abs=0.001)
        assert (row.lon, row.lat) == pytest.approx(expected[2:], abs=1e-8)


def test_projection_round_trip(spark):
    grid_df = spark.range(10_000).selectExpr(
        "-89.3D + id % 100 * 0.073D AS lon", "28.1D + id DIV 100 * 0.043D AS lat"
    )
    result_df = to_degrees(
        to_metres(grid_df, F.col("lon"), F.col("lat")), F.col("x"), F.col("y")
    )
    assert (
        result_df.selectExpr("max(abs(longitude - lon) + abs(latitude - lat))").first()[
            0
        ]
        < 1e-10
    )


def test_central_meridian_northing_equals_scaled_meridian_arc(spark):
    squared_eccentricity = 0.00669438002290
    steps = 20_000
    step = math.radians(31.5) / steps
    arc = sum(
        6378137
        * (1 - squared_eccentricity)
        * step
        / (1 - squared_eccentricity * math.sin((i + 0.5) * step) ** 2) ** 1.5
        for i in range(steps)
    )
    row = to_metres(spark.range(1), F.lit(-87.0), F.lit(31.5)).first()
    assert row.y == pytest.approx(0.9996 * arc, abs=0.0001)


def test_custom_service_area_uses_its_utm_zone(spark):
    area = ServiceArea({DD: Bounds(x=(-84, -78), y=(24, 31))}, utm_zone=17)
    df = make_df(spark, COORD_PAIR_SCHEMA, [("DD", -81.0, 30.0)])
    shape = with_point(df, Pair.of("x", "y", area=area)).first().shape
    assert tuple(shape) == pytest.approx((500000.0, 3318785.352, 26917), abs=0.001)


def test_route_status_and_inferred_format(spark):
    expected = {
        ("DD", -84.28, 30.44): ("DD", "Valid", None, None),
        ("DD", -82.0, 30.44): (None, "Valid", None, "out of bounds"),
        ("DD", 84.28, 30.44): (None, "Invalid", None, "out of bounds"),
        ("DD", None, None): (None, "Missing", None, "missing ordinate"),
        ("DMS", 872511.0, 302317.0): ("DMS", "Valid", None, None),
        ("DMS", -872511.0, 302317.0): (None, "Invalid", None, "out of bounds"),
        ("DMS", math.inf, 302317.0): (None, "Invalid", None, "out of bounds"),
        ("dms", 872511.0, 302317.0): (None, "Invalid", None, "unknown format"),
        ("UTM", 600000.0, 3400000.0): ("UTM", "Valid", None, None),
        (None, 872511.0, 302317.0): (None, "Invalid", "DMS", "missing format"),
        (None, 600000.0, 3400000.0): (None, "Invalid", "UTM", "missing format"),
        (None, 0.0, -0.01): (None, "Invalid", "Invalid", "missing format"),
        (None, None, 302317.0): (None, "Invalid", None, "missing ordinate"),
    }
    pair = Pair.of("x", "y")
    status = pair_status(pair.ordinate_status("x"), pair.ordinate_status("y"))
    classified_df = make_df(spark, COORD_PAIR_SCHEMA, expected).select(
        "*", pair.route(), status, pair.inferred_format(), pair.fault()
    )
    assert {row[:3]: row[3:] for row in classified_df.collect()} == expected


def test_dms_conversion_preserves_sign_and_accepts_sixty_minutes(spark):
    expected = {
        -843000.0: -84.5,
        306000.0: 31.0,
        2000000.0: 200.0,
        0.0: 0.0,
        None: None,
    }
    df = make_df(spark, "packed double", [(packed,) for packed in expected])
    assert (
        dict(df.select("packed", dms_to_decimal_degrees(F.col("packed"))).collect())
        == expected
    )


def test_point_filter_does_not_duplicate_projection_expression(spark):
    df = spark.range(5).selectExpr("'DD' AS format", "-84D - id AS x", "30D AS y")
    plan = get_executed_plan(
        with_point(df, Pair.of("x", "y")).filter("shape.x > 0 AND shape.y > 0")
    )
    assert plan.count("ATAN2(") == 1
    assert "Exchange" not in plan


def test_move_status_distance_bearing_and_sector(spark):
    expected = {
        (0.0, 10.0): ("Moved", 10.0, 0, "N"),
        (10.0, 0.0): ("Moved", 10.0, 90, "E"),
        (0.0, -10.0): ("Moved", 10.0, 180, "S"),
        (-10.0, 0.0): ("Moved", 10.0, 270, "W"),
        (3.0, 4.0): ("Moved", 5.0, 37, "NE"),
        (-1.0, 1000.0): ("Moved", math.hypot(1, 1000), 360, "N"),
        (0.0, 0.0009): ("Same", 0.0, None, "N"),
        (None, 1.0): ("Missing: New", None, None, None),
    }
    old = make_point(F.lit(0.0), F.lit(0.0), 0)
    new = make_point(F.col("x"), F.col("y"), 0)
    measures = (
        movement.move_status,
        movement.move_distance,
        movement.move_bearing,
        movement.compass_sector,
    )
    moves_df = make_df(spark, "x double, y double", expected).select(
        "*", *(measure(old, new) for measure in measures)
    )
    assert {row[:2]: row[2:] for row in moves_df.collect()} == expected
