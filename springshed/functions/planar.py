"""Planar geometry expressions for polygon rings and their edges.

A shape is an array of rings, and a ring is an implicitly closed array of ``struct<x, y>`` vertices.
An edge is a ``struct<x1, y1, x2, y2>`` and a box is a ``struct<min_x, min_y, max_x, max_y>``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. Spark does not reuse subexpressions in lambdas."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def has_odd_count(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return whether an odd number of array elements satisfy the predicate."""
    return F.size(F.filter(values, predicate)) % 2 == 1


def drop_incomplete_vertices(shape: Column) -> Column:
    """Drop vertices with a null or NaN ordinate, preserving ring order."""

    def is_complete(vertex: Column) -> Column:
        total = vertex["x"] + vertex["y"]
        return total.isNotNull() & ~F.isnan(total)

    return F.transform(
        shape, lambda ring: F.filter(F.coalesce(ring, F.array()), is_complete)
    )


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges, including the closing edge. A lone vertex gives a zero-length edge."""
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(
        ring,
        next_vertices,
        lambda start, end: F.struct(
            start["x"].alias("x1"),
            start["y"].alias("y1"),
            end["x"].alias("x2"),
            end["y"].alias("y2"),
        ),
    )


def shape_edges(rings: Column) -> Column:
    return F.flatten(F.transform(rings, ring_edges))


def make_box(min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    return F.struct(
        min_x.alias("min_x"),
        min_y.alias("min_y"),
        max_x.alias("max_x"),
        max_y.alias("max_y"),
    )


def shape_bbox(rings: Column) -> Column:
    """Return the bounding box of all rings, with null fields if there are no vertices."""
    vertices = F.flatten(rings)
    xs, ys = vertices["x"], vertices["y"]
    return make_box(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))


def edge_bbox(edge: Column) -> Column:
    xs = (edge["x1"], edge["x2"])
    ys = (edge["y1"], edge["y2"])
    return make_box(F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys))


def box_contains(box: Column, x: Column, y: Column) -> Column:
    return x.between(box["min_x"], box["max_x"]) & y.between(box["min_y"], box["max_y"])


def boxes_intersect(a: Column, b: Column) -> Column:
    return (
        (a["min_x"] <= b["max_x"])
        & (b["min_x"] <= a["max_x"])
        & (a["min_y"] <= b["max_y"])
        & (b["min_y"] <= a["max_y"])
    )


def box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two boxes, or 0 if they intersect."""
    zero = F.lit(0.0)
    return F.hypot(
        F.greatest(a["min_x"] - b["max_x"], b["min_x"] - a["max_x"], zero),
        F.greatest(a["min_y"] - b["max_y"], b["min_y"] - a["max_y"], zero),
    )


def orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return 1 if a point is left of an edge's line, -1 if right of it and 0 if collinear."""
    x1, y1 = edge["x1"], edge["y1"]
    return F.signum((edge["x2"] - x1) * (y - y1) - (edge["y2"] - y1) * (x - x1))


def is_on_edge(edge: Column, x: Column, y: Column) -> Column:
    return box_contains(edge_bbox(edge), x, y) & (orientation(edge, x, y) == 0)


def edge_spans_y(edge: Column, y: Column) -> Column:
    """Return whether an edge spans ``y``, excluding its upper endpoint to avoid double counting."""
    return (edge["y1"] > y) != (edge["y2"] > y)


def edge_x_at_y(edge: Column, y: Column) -> Column:
    """Return the x coordinate of an edge's line at ``y``, or null for a horizontal edge."""
    x1, y1 = edge["x1"], edge["y1"]
    return x1 + (edge["x2"] - x1) * F.try_divide(y - y1, edge["y2"] - y1)


def ray_crosses_edge(edge: Column, x: Column, y: Column) -> Column:
    """Return whether a ray cast east from a point crosses an edge."""
    return edge_spans_y(edge, y) & (
        (orientation(edge, x, y) > 0) == (edge["y2"] > edge["y1"])
    )


def is_strictly_inside(edges: Column, x: Column, y: Column) -> Column:
    """Run a point-in-polygon test using the even-odd rule, excluding points on the boundary."""
    is_inside = has_odd_count(edges, lambda edge: ray_crosses_edge(edge, x, y))
    return is_inside & ~F.exists(edges, lambda edge: is_on_edge(edge, x, y))


def _orientation_product(line: Column, edge: Column) -> Column:
    """Return -1 if an edge straddles a line, 0 if an endpoint is on the line, otherwise 1."""
    return orientation(line, edge["x1"], edge["y1"]) * orientation(
        line, edge["x2"], edge["y2"]
    )


def edges_intersect(a: Column, b: Column) -> Column:
    """Return whether two edges share at least one point."""
    return (
        boxes_intersect(edge_bbox(a), edge_bbox(b))
        & (_orientation_product(a, b) <= 0)
        & (_orientation_product(b, a) <= 0)
    )


def edges_cross(a: Column, b: Column) -> Column:
    """Return whether two edges intersect at exactly one point, interior to both."""
    return (_orientation_product(a, b) < 0) & (_orientation_product(b, a) < 0)


def edge_intersects_box(edge: Column, box: Column) -> Column:
    """Return whether an edge intersects a box, including its boundary."""
    corner_sides = [
        orientation(edge, box[x], box[y])
        for x in ("min_x", "max_x")
        for y in ("min_y", "max_y")
    ]
    line_intersects_box = (F.least(*corner_sides) <= 0) & (
        F.greatest(*corner_sides) >= 0
    )
    return boxes_intersect(edge_bbox(edge), box) & line_intersects_box


def edge_length(edge: Column) -> Column:
    return F.hypot(edge["x2"] - edge["x1"], edge["y2"] - edge["y1"])


def interpolate_point(edge: Column, distance_m: Column) -> Column:
    """Return the ``struct<x, y>`` located ``distance_m`` along an edge from its start."""
    fraction = F.try_divide(distance_m, edge_length(edge))
    x, y = (
        edge[f"{axis}1"] + (edge[f"{axis}2"] - edge[f"{axis}1"]) * fraction
        for axis in "xy"
    )
    return F.struct(x.alias("x"), y.alias("y"))


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    """Return the minimum distance from a point to an edge."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    offset_x = x - edge["x1"]
    offset_y = y - edge["y1"]
    fraction = F.try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy)
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return F.hypot(offset_x - fraction * dx, offset_y - fraction * dy)


def signed_area(edges: Column) -> Column:
    """Compute the shoelace area of closed rings, positive for counterclockwise winding.

    The x coordinates are taken relative to the first vertex to preserve floating-point precision.
    """
    origin_x = F.get(edges, 0)["x1"]
    area_terms = F.transform(
        edges,
        lambda edge: ((edge["x1"] - origin_x) + (edge["x2"] - origin_x))
        * (edge["y2"] - edge["y1"]),
    )
    return array_sum(area_terms) / 2


def enclosed_area(edges: Column) -> Column:
    return F.abs(signed_area(edges))


def measures(edges: Column) -> Column:
    """Compute a polygon's ``area_m2``, ``perimeter_m``, ``centroid_x`` and ``centroid_y``.

    The edges must form non-crossing rings with the interior on their left. Coordinates are taken
    relative to the first vertex to preserve floating-point precision.
    """

    def compute_measures(edge_array: Column) -> Column:
        origin = F.get(edge_array, 0)

        def merge(acc: Column, edge: Column) -> Column:
            x1, y1, x2, y2 = (
                edge[axis + n] - origin[f"{axis}1"] for n in "12" for axis in "xy"
            )
            area = (x1 * y2 - x2 * y1) / 2
            terms = area, edge_length(edge), area * (x1 + x2) / 3, area * (y1 + y2) / 3
            return F.array(*(acc[i] + term for i, term in enumerate(terms)))

        def finish(acc: Column) -> Column:
            return F.struct(
                acc[0].alias("area_m2"),
                acc[1].alias("perimeter_m"),
                (origin["x1"] + F.try_divide(acc[2], acc[0])).alias("centroid_x"),
                (origin["y1"] + F.try_divide(acc[3], acc[0])).alias("centroid_y"),
            )

        return F.aggregate(edge_array, F.lit([0.0] * 4), merge, finish)

    return bind_once(edges, compute_measures)
