"""Shortest paths on the NAD83 ellipsoid, in built-in expressions.

A geodesic is a great circle on an auxiliary sphere. Lengths along it follow the series of Karney,
"Algorithms for geodesics", Journal of Geodesy 87 (2013), which can be reverted without iterating.
Longitudes follow Vincenty, "Direct and inverse solutions of geodesics on the ellipsoid", Survey
Review 23 (1975). Both problems are solved to well under a millimetre.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.functions.planar import bind_once
from springshed.operators.locate import with_expensive_columns
from springshed.operators.projection import FLATTENING, SEMI_MAJOR_AXIS_M

_SEMI_MINOR_AXIS_M = SEMI_MAJOR_AXIS_M * (1 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = (SEMI_MAJOR_AXIS_M / _SEMI_MINOR_AXIS_M) ** 2 - 1

# The inverse problem is solved once a step changes the longitude by less than this many radians.
_CONVERGENCE_TOLERANCE = 1e-15
_MAX_ITERATIONS = 40

# For sin 2a, sin 4a and so on: coefficients by power of epsilon, from arc to length and back.
_ARC_TO_LENGTH_COEFFS = (
    {1: -1 / 2, 3: 3 / 16},
    {2: -1 / 16, 4: 1 / 32},
    {3: -1 / 48},
    {4: -5 / 512},
)
_LENGTH_TO_ARC_COEFFS = (
    {1: 1 / 2, 3: -9 / 32},
    {2: 5 / 16, 4: -37 / 96},
    {3: 29 / 96},
    {4: 539 / 1536},
)


class Position(NamedTuple):
    """Columns of signed degrees."""

    longitude: Column
    latitude: Column


def with_distance_and_azimuth(
    rows: DataFrame, start: Position, end: Position
) -> DataFrame:
    """Add the ``length_m`` of the shortest path between two positions, and its first ``azimuth``.

    That is in degrees clockwise from true north, from 0 to below 360. Both are null if a position
    is, or if the two lie so nearly opposite each other that no path stands out.
    """
    apart = F.radians(F.pmod(end.longitude - start.longitude + 180, F.lit(360.0)) - 180)
    staged = with_expensive_columns(
        rows,
        {
            "_from": _reduced_latitude(start.latitude),
            "_to": _reduced_latitude(end.latitude),
            "_apart": apart,
        },
    )

    def step(state: Column, _: Column) -> Column:
        def improved(circle: Column) -> Column:
            guess = F.col("_apart") + _longitude_correction(
                F.col("_from"), circle["azimuth"], circle["arc"]
            )
            return bind_once(
                guess,
                lambda better: _iteration_state(better, F.abs(better - state["turn"])),
            )

        is_settled = F.coalesce(state["change"] < _CONVERGENCE_TOLERANCE, F.lit(True))
        return F.when(is_settled, state).otherwise(
            bind_once(_solve_great_circle(state["turn"]), improved)
        )

    steps = F.sequence(F.lit(1), F.lit(_MAX_ITERATIONS))
    circle = F.aggregate(
        steps,
        _iteration_state(F.col("_apart"), F.lit(1.0)),
        step,
        lambda state: F.when(
            state["change"] < _CONVERGENCE_TOLERANCE, _solve_great_circle(state["turn"])
        ),
    )
    azimuth = F.col("_circle.azimuth")
    first = F.col("_first")
    arc = F.col("_circle.arc")
    staged = with_expensive_columns(staged, {"_circle": circle})
    staged = with_expensive_columns(
        staged, _geodesic_constants(F.col("_from"), azimuth)
    )
    stretch = _sine_series(_ARC_TO_LENGTH_COEFFS, first + arc) - _sine_series(
        _ARC_TO_LENGTH_COEFFS, first
    )
    course = {
        "length_m": _mean_arc_radius() * (arc + stretch),
        "azimuth": (F.degrees(azimuth) + 360) % 360,
    }
    return with_expensive_columns(staged, course).select(*rows.columns, *course)


def with_destination(
    rows: DataFrame,
    start: Position,
    azimuth: Column,
    metres: Column,
    into: tuple[str, str] = ("longitude", "latitude"),
) -> DataFrame:
    """Add the position that lies so many metres along the geodesic that leaves at an azimuth."""
    latitude, heading, first, last = map(
        F.col, ("_from", "_heading", "_first", "_last")
    )
    sine, cosine = _equatorial_azimuth(latitude, heading)
    stages = (
        {"_from": _reduced_latitude(start.latitude), "_heading": F.radians(azimuth)},
        _geodesic_constants(latitude, heading),
        {
            "_even": first
            + _sine_series(_ARC_TO_LENGTH_COEFFS, first)
            + metres / _mean_arc_radius()
        },
        {"_last": F.col("_even") + _sine_series(_LENGTH_TO_ARC_COEFFS, F.col("_even"))},
    )
    staged = rows
    for columns in stages:
        staged = with_expensive_columns(staged, columns)
    arc = last - first
    ahead = F.cos(latitude) * F.cos(arc) - F.sin(latitude) * F.sin(arc) * F.cos(heading)
    turn = F.atan2(F.sin(arc) * F.sin(heading), ahead) - _longitude_correction(
        latitude, heading, arc
    )
    from_axis = (1 - FLATTENING) * F.hypot(sine, cosine * F.cos(last))
    position = (
        F.pmod(start.longitude + F.degrees(turn) + 180, F.lit(360.0)) - 180,
        F.degrees(F.atan2(cosine * F.sin(last), from_axis)),
    )
    return with_expensive_columns(staged, dict(zip(into, position))).select(
        *rows.columns, *into
    )


def _reduced_latitude(latitude: Column) -> Column:
    """The latitude on the auxiliary sphere, in radians."""
    return F.atan((1 - FLATTENING) * F.tan(F.radians(latitude)))


def _iteration_state(turn: Column, change: Column) -> Column:
    return F.struct(turn.alias("turn"), change.alias("change"))


def _solve_great_circle(turn: Column) -> Column:
    """``azimuth`` and ``arc`` from latitude ``_from`` to ``_to``, so much further east."""
    start, end = F.col("_from"), F.col("_to")
    east = F.cos(end) * F.sin(turn)
    north = F.sin(end - start) + 2 * F.sin(start) * F.cos(end) * F.pow(
        F.sin(turn / 2), 2
    )
    up = F.sin(start) * F.sin(end) + F.cos(start) * F.cos(end) * F.cos(turn)
    arc = F.atan2(F.hypot(east, north), up)
    return F.struct(F.atan2(east, north).alias("azimuth"), arc.alias("arc"))


def _equatorial_azimuth(latitude: Column, azimuth: Column) -> tuple[Column, Column]:
    """Sine and cosine of the azimuth at which a great circle crosses the equator northward."""
    cosine = F.hypot(F.cos(azimuth), F.sin(azimuth) * F.sin(latitude))
    return F.sin(azimuth) * F.cos(latitude), cosine


def _arc_from_equator(latitude: Column, azimuth: Column) -> Column:
    return F.atan2(F.sin(latitude), F.cos(azimuth) * F.cos(latitude))


def _geodesic_constants(latitude: Column, azimuth: Column) -> dict[str, Column]:
    """The arc from the equator to a geodesic's ``_first`` point, and its series' ``_epsilon``."""
    _, cosine = _equatorial_azimuth(latitude, azimuth)
    root = F.sqrt(1 + _SECOND_ECCENTRICITY_SQUARED * F.pow(cosine, 2))
    return {
        "_first": _arc_from_equator(latitude, azimuth),
        "_epsilon": 1 - 2 / (root + 1),
    }


def _mean_arc_radius() -> Column:
    """The mean length of one radian of a geodesic's arc."""
    epsilon = F.col("_epsilon")
    return _SEMI_MINOR_AXIS_M * (1 + epsilon**2 / 4 + epsilon**4 / 64) / (1 - epsilon)


def _sine_series(coefficients: tuple[dict[int, float], ...], angle: Column) -> Column:
    def factor(powers: dict[int, float]) -> Column:
        return F.expr(
            " + ".join(f"{c!r}D" + " * _epsilon" * power for power, c in powers.items())
        )

    return sum(
        factor(powers) * F.sin(2 * k * angle)
        for k, powers in enumerate(coefficients, 1)
    )


def _longitude_correction(latitude: Column, azimuth: Column, arc: Column) -> Column:
    """By how many radians the ellipsoid's longitude falls behind the sphere's along an arc."""
    sine, cosine = _equatorial_azimuth(latitude, azimuth)
    weight = FLATTENING / 16 * cosine**2 * (4 + FLATTENING * (4 - 3 * cosine**2))
    twice_middle = 2 * _arc_from_equator(latitude, azimuth) + arc
    wave = F.cos(twice_middle) + weight * F.cos(arc) * F.cos(2 * twice_middle)
    return (1 - weight) * FLATTENING * sine * (arc + weight * F.sin(arc) * wave)
