"""Linear referencing for polylines, and clipping them to region boundaries.

A polyline is an array of structs with ``x`` and ``y``, and a segment is the straight line between
two consecutive vertices. Segments are clipped independently, in any task, and the clipped parts are
then merged by their distance along the whole polyline. The cost of a long polyline is therefore
just that of its segments, and no group is larger than the output piece it produces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.functions import planar
from springshed.operators.clipping import SLIVER_TOLERANCE_M, clip_lines
from springshed.operators.polygons import PolygonIndex
from springshed.sources.scratch import materialize


def explode_measured_segments(polylines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each ``shape`` into one row per segment, with its ``leg_no`` and ``line``.

    ``line`` is an edge struct with an extra field, ``start_m``, the total length of all preceding
    segments. Vertices with a missing coordinate are skipped, and a shape with fewer than two
    remaining vertices produces no rows.
    """

    def to_segments(vertices: Column) -> Column:
        return F.slice(
            planar.ring_edges(vertices), 1, F.greatest(F.size(vertices) - 1, F.lit(0))
        )

    lines = F.flatten(
        F.transform(planar.drop_incomplete_vertices(F.array("shape")), to_segments)
    )
    segments = polylines.select(*keys, F.posexplode(lines).alias("leg_no", "line"))
    line = F.col("line")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("leg_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = segments.withColumn(
        "start_m", F.sum(planar.edge_length(line)).over(preceding_window)
    )
    measured_line = line.withField("start_m", F.zeroifnull("start_m"))
    return segments.select(*keys, "leg_no", measured_line.alias("line"))


def clip_polylines(
    polylines: DataFrame, keys: Sequence[str], regions: PolygonIndex
) -> DataFrame:
    """Return the maximal connected pieces of each ``shape`` covered by a region, with both keys.

    ``piece_no`` numbers a polyline's pieces within one region, starting at 1. A piece's ``shape``
    keeps the direction of its polyline, and each vertex has ``x``, ``y`` and ``m``, the distance in
    metres from the polyline's start. Running along a ring counts as covered, but touching one from
    outside does not. A polyline may cross or retrace itself. A closed polyline is still split at
    its start point.
    """
    line = F.col("line")
    pair_keys = [*keys, *regions.keys]

    def locate_endpoint(endpoint: str) -> Column:
        offset_m = F.col(f"{endpoint}_m")
        coords = (
            planar.interpolate_point(line, offset_m)[axis].alias(axis) for axis in "xy"
        )
        return F.struct((line["start_m"] + offset_m).alias("m"), *coords).alias(
            endpoint
        )

    def to_vertex(point: Column) -> Column:
        return F.struct(*(point[name].alias(name) for name in "xym"))

    parts = clip_lines(
        materialize(explode_measured_segments(polylines, keys)),
        [*keys, "leg_no"],
        regions,
    )
    measure_window = Window.partitionBy(*pair_keys).orderBy("entry")
    # Two adjacent segments may each have lost a sliver at their shared vertex.
    is_contiguous = (
        F.col("entry.m") - F.lag("exit.m").over(measure_window)
        <= 2 * SLIVER_TOLERANCE_M
    )
    piece_points = F.array_append(F.sort_array(F.collect_list("entry")), F.max("exit"))
    return (
        parts.select(*pair_keys, locate_endpoint("entry"), locate_endpoint("exit"))
        .withColumn("begins", ~is_contiguous.eqNullSafe(True))
        .withColumn("piece_no", F.count_if("begins").over(measure_window).cast("int"))
        .groupBy(*pair_keys, "piece_no")
        .agg(piece_points.alias("shape"))
        .withColumn("shape", F.transform("shape", to_vertex))
    )
