"""Between NAD83 degrees and UTM metres, in built-in expressions.

This is the fourth-order Krüger series as given by Karney, "Transverse Mercator with an accuracy of
a few nanometers", Journal of Geodesy 85 (2011). Each intermediate value is a column of its own, so
that it is computed once however often the series uses it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.district import DISTRICT, ServiceArea

# The GRS80 ellipsoid and the constants of every northern UTM zone.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257222101
CENTRAL_SCALE = 0.9996
FALSE_EASTING_M = 500000.0

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = 2 * math.sqrt(_N) / (1 + _N)
_METRES_PER_RADIAN = (
    CENTRAL_SCALE * SEMI_MAJOR_AXIS_M * (1 + _N**2 / 4 + _N**4 / 64) / (1 + _N)
)

# Series coefficients: sphere to grid, grid to sphere, and conformal to geographic latitude.
_TO_GRID_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_FROM_GRID_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_TO_LATITUDE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def to_metres(
    rows: DataFrame,
    longitude: Column,
    latitude: Column,
    into: tuple[str, str] = ("x", "y"),
    area: ServiceArea = DISTRICT,
) -> DataFrame:
    """Add the easting and northing of a position in degrees; null in gives null out."""
    sine = F.col("_sine")
    offset = F.col("_offset")
    tangent = F.col("_tangent")
    on_sphere = (
        rows.withColumns(
            {
                "_sine": F.sin(F.radians(latitude)),
                "_offset": F.radians(longitude - area.central_meridian),
            }
        )
        .withColumn(
            "_tangent",
            F.sinh(F.atanh(sine) - _ECCENTRICITY * F.atanh(_ECCENTRICITY * sine)),
        )
        .withColumns(
            {
                "_xi": _as_non_nullable(F.atan2(tangent, F.cos(offset))),
                "_eta": _as_non_nullable(
                    F.atanh(F.sin(offset) / F.sqrt(1 + tangent * tangent))
                ),
            }
        )
    )
    east = F.col("_eta") + _sum_series(
        _TO_GRID_COEFFS, "cos({k} * _xi) * sinh({k} * _eta)"
    )
    north = F.col("_xi") + _sum_series(
        _TO_GRID_COEFFS, "sin({k} * _xi) * cosh({k} * _eta)"
    )
    metres = (FALSE_EASTING_M + _METRES_PER_RADIAN * east, _METRES_PER_RADIAN * north)
    given = longitude.isNotNull() & latitude.isNotNull()
    results = {name: F.when(given, value) for name, value in zip(into, metres)}
    return on_sphere.withColumns(results).drop(
        "_sine", "_offset", "_tangent", "_xi", "_eta"
    )


def to_degrees(
    rows: DataFrame,
    x: Column,
    y: Column,
    into: tuple[str, str] = ("longitude", "latitude"),
    area: ServiceArea = DISTRICT,
) -> DataFrame:
    """Add the signed longitude and latitude of a position in metres; null in gives null out."""
    east, north = F.col("_east"), F.col("_north")
    on_sphere = (
        rows.withColumns(
            {
                "_xi": _as_non_nullable(y / _METRES_PER_RADIAN),
                "_eta": _as_non_nullable((x - FALSE_EASTING_M) / _METRES_PER_RADIAN),
            }
        )
        .withColumns(
            {
                "_east": F.col("_eta")
                - _sum_series(_FROM_GRID_COEFFS, "cos({k} * _xi) * sinh({k} * _eta)"),
                "_north": F.col("_xi")
                - _sum_series(_FROM_GRID_COEFFS, "sin({k} * _xi) * cosh({k} * _eta)"),
            }
        )
        .withColumn("_chi", F.asin(F.sin(north) / F.cosh(east)))
    )
    degrees = (
        area.central_meridian + F.degrees(F.atan2(F.sinh(east), F.cos(north))),
        F.degrees(F.col("_chi") + _sum_series(_TO_LATITUDE_COEFFS, "sin({k} * _chi)")),
    )
    given = x.isNotNull() & y.isNotNull()
    results = {name: F.when(given, value) for name, value in zip(into, degrees)}
    return on_sphere.withColumns(results).drop("_xi", "_eta", "_east", "_north", "_chi")


def _as_non_nullable(value: Column) -> Column:
    """Spares a series the null checks that would make its code too long for the JIT compiler."""
    return F.coalesce(value, F.lit(0.0))


def _sum_series(coefficients: tuple[float, ...], term: str) -> Column:
    """The sum of each coefficient times ``term``, for k = 2, 4, 6 and so on."""
    terms = (f"{c!r}D * {term.format(k=2 * j)}" for j, c in enumerate(coefficients, 1))
    return F.expr(" + ".join(terms))
