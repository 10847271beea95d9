"""Convert mixed-format coordinate pairs to projected points, in one pass without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.district import DD, DMS, UTM
from springshed.functions.coordinates import Pair, make_point, dms_to_decimal_degrees
from springshed.operators.projection import to_degrees, to_metres


def with_point(
    df: DataFrame,
    pair: Pair,
    output_col: str = "shape",
    degrees: tuple[str, str] | None = None,
) -> DataFrame:
    """Add the coordinate pair's projected point, or null if it has none. No rows are dropped.

    ``degrees`` names two extra output columns for the point's signed longitude and latitude.
    Coordinates that are already in the target unit are passed through unchanged.
    """
    route = F.col("_route")
    is_dd = route == DD
    is_dms = route == DMS
    is_utm = route == UTM
    staged = with_expensive_columns(df, {"_route": pair.route()}).withColumns(
        {
            "_given_lon": F.when(is_dd, pair.x).when(
                is_dms, -dms_to_decimal_degrees(pair.x)
            ),
            "_given_lat": F.when(is_dd, pair.y).when(
                is_dms, dms_to_decimal_degrees(pair.y)
            ),
            "_given_x": F.when(is_utm, pair.x),
            "_given_y": F.when(is_utm, pair.y),
        }
    )
    staged = to_metres(
        staged, F.col("_given_lon"), F.col("_given_lat"), ("_x", "_y"), pair.area
    )
    x = F.coalesce("_given_x", "_x")
    y = F.coalesce("_given_y", "_y")
    outputs = {output_col: make_point(x, y, pair.area.srid)}
    if degrees:
        source_xy = F.col("_given_x"), F.col("_given_y")
        staged = to_degrees(staged, *source_xy, ("_lon", "_lat"), pair.area)
        outputs[degrees[0]] = F.coalesce("_given_lon", "_lon")
        outputs[degrees[1]] = F.coalesce("_given_lat", "_lat")
    return with_expensive_columns(staged, outputs).drop(
        *set(staged.columns) - set(df.columns)
    )


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns with large expressions through a single-row generator.

    The generator blocks predicate pushdown, which would copy the expressions into every downstream
    filter. Codegen also gives it a separate method, short enough for the JIT compiler.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
