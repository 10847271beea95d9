"""Per-task polygon overlay: sweep the edges of a slab and link the segments into rings.

Uses the Bentley-Ottmann sweep-line algorithm, moving from south to north. All arithmetic is exact
(integers and fractions), so edges that touch, coincide or cross at one point need no tolerance, and
two tasks that compute the same point get identical values. Points are ``(y, x)`` tuples, so they
sort in sweep order.
"""

import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from itertools import accumulate, chain, pairwise
from math import atan2
from operator import xor
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A label is a bitmask of what covers the area between two adjacent edges. The lowest bit represents
# the shape, and each higher bit represents a region.
_SHAPE_BIT = 1

# The field that identifies an edge's region, named to avoid collisions with callers' key columns.
REGION_ID_FIELD = "_region"

_ENDPOINT_FIELDS = ("x1", "y1", "x2", "y2")
_CUT_FIELDS = ("cut1", "cut2")
_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(_ENDPOINT_FIELDS, pa.float64())
    | dict.fromkeys(_CUT_FIELDS, pa.int8())
)
_SEGMENT_LIST_TYPE = pa.list_(_SEGMENT_TYPE)

LabelPredicate = Callable[[int], bool]


def in_any_region(label: int) -> bool:
    return label & _SHAPE_BIT == _SHAPE_BIT and label != _SHAPE_BIT


def in_no_region(label: int) -> bool:
    return label == _SHAPE_BIT


def make_coverage_predicate(min_regions: int) -> LabelPredicate:
    return (
        lambda label: label & _SHAPE_BIT == _SHAPE_BIT
        and label.bit_count() > min_regions
    )


class Region(NamedTuple):
    """A region's data for one slab. ``edges`` includes at least those that intersect the window.

    ``beyond`` is true if an odd number of the remaining edges cross the line through the window's
    south side, east of the window.
    """

    edges: Sequence[tuple]
    beyond: bool


class Segment(NamedTuple):
    """A directed boundary segment, with the covered area on its left.

    ``cut1`` and ``cut2`` are 1 for an endpoint where the edge was clipped at the slab's north side,
    -1 for an endpoint on its south side, and 0 otherwise.
    """

    x1: float
    y1: float
    x2: float
    y2: float
    cut1: int
    cut2: int


def intersection_boundary(
    shape_edges: Column, region_edges: Column, window: Column, beyond: Column
) -> Column:
    """Return the boundary segments of the intersection of a shape and a region, within a box.

    ``shape_edges`` are the shape's edges in the y-range of the ``window``, and must all lie between
    its west and east sides. ``region_edges`` and ``beyond`` describe the :class:`Region`.
    """

    def sweep_batch(
        shape_edges: pa.Array,
        region_edges: pa.Array,
        window: pa.Array,
        beyond: pa.Array,
    ) -> pa.Array:
        regions = ([region] for region in decode_regions(region_edges, beyond))
        return _sweep_slabs(shape_edges, regions, window, in_any_region)

    return F.arrow_udf(sweep_batch, from_arrow_type(_SEGMENT_LIST_TYPE))(
        shape_edges, region_edges, window, beyond
    )


def difference_boundary(
    shape_edges: Column, region_edges: Column, window: Column, beyond: Column
) -> Column:
    """Like :func:`intersection_boundary`, but for the part of a shape outside all regions.

    Each edge in ``region_edges`` has a :data:`REGION_ID_FIELD`. ``beyond`` is an array of region
    IDs, and a region's :attr:`Region.beyond` is true if its ID appears an odd number of times.
    """

    def group_by_region(edges: list[tuple], beyond: list[int]) -> list[Region]:
        beyond_counts = Counter(beyond)
        edges_by_region = {region_id: [] for region_id in beyond}
        for *endpoints, region_id in edges:
            edges_by_region.setdefault(region_id, []).append(endpoints)
        return [
            Region(group, beyond_counts[region_id] % 2 == 1)
            for region_id, group in edges_by_region.items()
        ]

    def sweep_batch(
        shape_edges: pa.Array,
        region_edges: pa.Array,
        window: pa.Array,
        beyond: pa.Array,
    ) -> pa.Array:
        regions = map(
            group_by_region,
            _iter_struct_lists(region_edges, (*_ENDPOINT_FIELDS, REGION_ID_FIELD)),
            beyond.to_pylist(),
        )
        return _sweep_slabs(shape_edges, regions, window, in_no_region)

    return F.arrow_udf(sweep_batch, from_arrow_type(_SEGMENT_LIST_TYPE))(
        shape_edges, region_edges, window, beyond
    )


def has_crossing_edges(edges: Column) -> Column:
    """Check whether any two edges in an array cross, in O(n log n) time unless many overlap."""

    def sweep_batch(edges: pa.Array) -> pa.Array:
        return pa.array(
            map(sweep_for_crossing, _iter_struct_lists(edges, _ENDPOINT_FIELDS)),
            pa.bool_(),
        )

    return F.arrow_udf(sweep_batch, "boolean")(edges)


def decode_regions(edges: pa.ListArray, beyond: pa.BooleanArray) -> Iterator[Region]:
    return map(Region, _iter_struct_lists(edges, _ENDPOINT_FIELDS), beyond.to_pylist())


def _sweep_slabs(
    shape_edges: pa.ListArray,
    regions: Iterable[list[Region]],
    windows: pa.StructArray,
    predicate: LabelPredicate,
) -> pa.Array:
    slabs = zip(
        _iter_struct_lists(shape_edges, _ENDPOINT_FIELDS),
        regions,
        _fields(windows, ("min_x", "min_y", "max_y")),
    )
    return pa.array(
        [list(sweep_slab(*slab, predicate)) for slab in slabs], _SEGMENT_LIST_TYPE
    )


def segments_to_shape(segments: Column) -> Column:
    """Assemble a shape from the boundary segments of all its slabs."""
    shape_type = pa.list_(
        pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
    )

    def link_batch(segments: pa.Array) -> pa.Array:
        segment_lists = _iter_struct_lists(segments, Segment._fields)
        return pa.array(
            [link_rings(map(Segment._make, row)) for row in segment_lists], shape_type
        )

    return F.arrow_udf(link_batch, from_arrow_type(shape_type))(segments)


class _Edge:
    """An edge directed from its lower endpoint to its ``top``.

    ``since`` is the point from which the labels on both of its sides have been unchanged.
    """

    def __init__(self, bottom: tuple, top: tuple, bit: int):
        (self.y, self.x), self.top, self.since, self.bit = bottom, top, bottom, bit
        self.rise, self.run = top[0] - self.y, top[1] - self.x

    def __lt__(self, other: "_Edge") -> bool:
        """Order edges leaving the same point from west to east, with horizontal edges last."""
        return self.leans_east_of(other) < 0

    def at_height(self, y: int) -> tuple:
        return y, self.x + Fraction(self.run * (y - self.y), self.rise)

    def east_of(self, y: Fraction, x: Fraction) -> Fraction:
        """Return a positive value if the edge passes east of a point, and 0 if through it."""
        return self.run * (y - self.y) - self.rise * (x - self.x)

    def leans_east_of(self, other: "_Edge") -> int:
        return self.run * other.rise - self.rise * other.run

    def crossing(self, east_edge: "_Edge") -> tuple | None:
        """Return the upcoming intersection with the eastern neighbour, if interior to both edges."""
        if (determinant := self.leans_east_of(east_edge)) > 0:
            t_numerator = east_edge.east_of(self.y, self.x)
            u_numerator = -self.east_of(east_edge.y, east_edge.x)
            if 0 < t_numerator < determinant and 0 < u_numerator < determinant:
                t = Fraction(t_numerator, determinant)
                return self.y + self.rise * t, self.x + self.run * t
        return None


class _SweepLine:
    """The active edges from west to east, with the labels before, between and after them."""

    def __init__(
        self,
        edges: Iterable[_Edge],
        west: int,
        south: int,
        beyond: int,
        predicate: LabelPredicate,
    ):
        self.west = west
        self.keeps = predicate
        self.line = []
        self.beginning = {}
        for edge in edges:
            self.beginning.setdefault(edge.top, [])
            if edge.y > south:
                self.beginning.setdefault(edge.since, []).append(edge)
            else:
                edge.since = edge.at_height(south)
                self.line.append(edge)
        self.line.sort(key=lambda edge: (edge.since, edge))
        bits = (edge.bit for edge in reversed(self.line))
        self.labels = list(accumulate(bits, xor, initial=beyond))[::-1]
        self.events = sorted(self.beginning)
        # +1 for covered area to the west and -1 for the east, so that shared interior edges cancel.
        self.boundary = Counter()
        for index in range(len(self.line)):
            self._watch(index)

    def close_south(self) -> None:
        """Add the sweep line itself to the boundary where the area above matches the predicate."""
        for (west_edge, east_edge), label in zip(pairwise(self.line), self.labels[1:]):
            self.boundary[west_edge.since, east_edge.since, False] += self.keeps(label)

    def run_to(self, north: int) -> None:
        while self.events and self.events[0][0] <= north:
            self._pass(heappop(self.events))
        for index, edge in enumerate(self.line):
            self._note(index, edge.at_height(north), is_cut=True)

    def _pass(self, event: tuple) -> int:
        """Replace an event's incoming edges with its outgoing ones and return the label to its west."""
        (y, x), active_edges, labels = event, self.line, self.labels
        first = last = bisect_left(active_edges, 0, key=lambda edge: edge.east_of(y, x))
        outgoing = self.beginning.pop(event)
        while last < len(active_edges) and not active_edges[last].east_of(y, x):
            self._note(last, event, is_cut=False)
            if active_edges[last].top != event:
                outgoing.append(active_edges[last])
            last += 1
        outgoing.sort()
        new_labels = list(
            accumulate((edge.bit for edge in outgoing), xor, initial=labels[first])
        )
        dangling_bits = new_labels[-1] ^ labels[last]
        end = first + len(outgoing)
        active_edges[first:last], labels[first : last + 1] = outgoing, new_labels
        if dangling_bits:
            # A region's outline continues outside the window, so only labels further out change.
            outer = slice(end + 1, None) if x > self.west else slice(end + 1)
            labels[outer] = [label ^ dangling_bits for label in labels[outer]]
        self._watch(first)
        self._watch(end)
        return new_labels[0]

    def _note(self, index: int, end_point: tuple, is_cut: bool) -> None:
        edge = self.line[index]
        if direction := self.keeps(self.labels[index]) - self.keeps(
            self.labels[index + 1]
        ):
            self.boundary[edge.since, end_point, is_cut] += direction
        edge.since = end_point

    def _watch(self, index: int) -> None:
        if 0 < index < len(self.line):
            crossing = self.line[index - 1].crossing(self.line[index])
            if crossing and crossing not in self.beginning:
                self.beginning[crossing] = []
                heappush(self.events, crossing)


class _EventSweep(_SweepLine):
    """A sweep that reports each vertex and crossing event instead of building a boundary."""

    def __init__(self, edges: Sequence[_Edge], west: int, south: int, beyond: int):
        super().__init__(
            (e for e in edges if e.rise or e.run), west, south, beyond, bool
        )
        for edge in edges:
            if edge.top not in self.beginning:
                self.beginning[edge.top] = []
                heappush(self.events, edge.top)

    def up_to(self, north: int) -> Iterator[tuple[tuple, list[_Edge], int]]:
        """Yield each event point, its incoming edges from the south or west, and its label."""
        while self.events and self.events[0][0] <= north:
            event, self.reaching = heappop(self.events), []
            label = self._pass(event)
            yield event, self.reaching, label

    def _note(self, index: int, end_point: tuple, is_cut: bool) -> None:
        self.reaching.append(self.line[index])


class _OverlaySweep(_SweepLine):
    """A sweep that builds the ``boundaries`` of all regions in one pass, each where it is topmost."""

    def __init__(self, edges: Iterable[_Edge], west: int, south: int, beyond: int):
        super().__init__(edges, west, south, beyond, bool)
        self.boundaries = defaultdict(Counter)
        for (west_edge, east_edge), label in zip(pairwise(self.line), self.labels[1:]):
            self.boundaries[self._topmost(label)][west_edge.since, east_edge.since] += 1

    @staticmethod
    def _topmost(label: int) -> int:
        return label.bit_length() - 1 if label & _SHAPE_BIT else 0

    def _note(self, index: int, end_point: tuple, is_cut: bool) -> None:
        edge, (west_layer, east_layer) = self.line[index], map(
            self._topmost, self.labels[index : index + 2]
        )
        if west_layer != east_layer:
            self.boundaries[west_layer][edge.since, end_point] += 1
            self.boundaries[east_layer][edge.since, end_point] -= 1
        edge.since = end_point


def sweep_layers(
    regions: Sequence[Region], box: Sequence[float]
) -> Iterator[list[tuple]]:
    """For each region, yield the boundary edges of its area in the box that no later region covers.

    Coordinates are exact fractions, so the edges can be swept again without creating gaps between
    adjacent regions.
    """
    west, south, east, north = box
    box_edges = [
        (east, south, east, north),
        (east, north, west, north),
        (west, north, west, south),
    ]
    scale, edges, (west, south, north), beyond = _prepare_slab(
        box_edges, regions, (west, south, north)
    )
    sweep = _OverlaySweep(edges, west, south, beyond)
    sweep.run_to(north)
    for layer in range(1, len(regions) + 1):
        signed_segments = sweep.boundaries[layer].items()
        segments = [
            ends[::direction]
            for ends, direction in signed_segments
            if direction and ends[0] != ends[1]
        ]
        yield [
            tuple(Fraction(value, scale) for value in edge)
            for edge in _merge_collinear_segments(segments)
        ]


def _merge_collinear_segments(segments: Sequence[tuple]) -> Iterator[tuple]:
    """Merge collinear segments of closed boundaries, removing splits caused by occluded edges."""
    successors = defaultdict(list)
    collinear_vertices = set()
    for start, end in segments:
        successors[start].append(end)
    for start, end in segments:
        next_vertex, *branches = successors[end]
        if not (branches or _Edge(start, end, 0).east_of(*next_vertex)):
            collinear_vertices.add(end)
    for start, end in segments:
        if start not in collinear_vertices:
            while end in collinear_vertices:
                (end,) = successors[end]
            yield start[::-1] + end[::-1]


def sweep_contacts(
    shapes: Sequence[Region], box: tuple, patience: int
) -> list[int] | None:
    """For each shape, return a bitmask of the shapes that cover a vertex of it or meet its outline.

    Only points in the box count, excluding those on its south side. Returns None once edges have
    been intersected at interior points more than ``patience`` times.
    """
    _, scaled = _scale_to_integers(
        chain(box, *(edge for shape in shapes for edge in shape.edges))
    )
    west, south, east, north = (scaled[bound] for bound in box)
    edges, edges_by_start = [], defaultdict(list)
    for index, shape in enumerate(shapes):
        for edge in _orient_edges_upward(shape.edges, scaled, 1 << index):
            if edge.top[0] > south:
                edges.append(edge)
                edges_by_start[edge.since].append(edge)
    beyond = sum(shape.beyond << index for index, shape in enumerate(shapes))
    contact_masks = [0] * len(shapes)
    for point, incoming, label in _EventSweep(edges, west, south, beyond).up_to(north):
        patience -= sum(edge.top != point for edge in incoming)
        if patience < 0:
            return None
        if west <= point[1] <= east:
            incident_shapes = {
                e.bit.bit_length() - 1
                for e in chain(incoming, edges_by_start.get(point, ()))
            }
            label |= sum(1 << index for index in incident_shapes)
            for index in incident_shapes:
                contact_masks[index] |= label
    return contact_masks


def sweep_for_crossing(given: Sequence[tuple]) -> bool:
    """Check whether two edges share exactly one point, interior to both. Stops at the first match."""
    _, scaled = _scale_to_integers(chain([0.0], *given))
    lower_bound = min(scaled.values()) - 1
    upper_bound = max(scaled.values())
    sweep = _EventSweep(
        [*_orient_edges_upward(given, scaled, 0)], lower_bound, lower_bound, 0
    )
    for point, incoming, _ in sweep.up_to(upper_bound):
        continuing_edges = [edge for edge in incoming if edge.top != point]
        if any(left.leans_east_of(right) for left, right in pairwise(continuing_edges)):
            return True
    return False


def _prepare_slab(
    shape_edges: Sequence[tuple], regions: Sequence[Region], bounds: tuple
) -> tuple[int, list[_Edge], tuple, int]:
    """Return a slab's scale factor, its scaled edges and bounds, and the label east of it."""
    outlines = [shape_edges, *(region.edges for region in regions)]
    scale, scaled = _scale_to_integers(chain(bounds, *chain(*outlines)))
    west, south, north = (scaled[bound] for bound in bounds)
    edges = [
        edge
        for index, outline in enumerate(outlines)
        for edge in _orient_edges_upward(outline, scaled, _SHAPE_BIT << index)
        if edge.since != edge.top and edge.top[0] > south
    ]
    beyond = sum(
        region.beyond << index for index, region in enumerate(regions, start=1)
    )
    return scale, edges, (west, south, north), beyond


def _scale_to_integers(values: Iterable[float | Fraction]) -> tuple[int, dict]:
    """Return a power of two that scales all the floats to integers, and a value-to-scaled mapping."""
    ratios = {value: value.as_integer_ratio() for value in set(values)}
    scale = max(denominator & -denominator for _, denominator in ratios.values())
    return scale, {
        value: (
            value * scale if scale % denominator else numerator * (scale // denominator)
        )
        for value, (numerator, denominator) in ratios.items()
    }


def _orient_edges_upward(
    given: Iterable[tuple], scaled: dict, bit: int
) -> Iterator[_Edge]:
    for x1, y1, x2, y2 in given:
        yield _Edge(*sorted([(scaled[y1], scaled[x1]), (scaled[y2], scaled[x2])]), bit)


def sweep_slab(
    shape_edges: Sequence[tuple],
    regions: Sequence[Region],
    bounds: tuple,
    predicate: LabelPredicate = in_any_region,
    closed: bool = False,
) -> Iterator[Segment]:
    """Yield the boundary of the area whose label matches ``predicate``, within one window.

    ``bounds`` are the window's west, south and north. A boundary along the south side is left to
    the slab below, unless ``closed`` is true.
    """
    scale, edges, (west, south, north), beyond = _prepare_slab(
        shape_edges, regions, bounds
    )
    sweep = _SweepLine(edges, west, south, beyond, predicate)
    if closed:
        sweep.close_south()
    sweep.run_to(north)
    for ((y1, x1), (y2, x2), is_cut), direction in sweep.boundary.items():
        ends = (float(x1 / scale), float(y1 / scale)), (
            float(x2 / scale),
            float(y2 / scale),
        )
        if direction and ends[0] != ends[1]:
            yield Segment(
                *chain(*ends[::direction]), *(-(y1 == south), int(is_cut))[::direction]
            )


def link_rings(segments: Iterable[Segment]) -> list[list[tuple]]:
    """Link segments into simple closed rings, in an order independent of the split into slabs."""
    rings = []
    for loop in _trace_loops(segments):
        # Skip points where an edge only continues from one slab into the next.
        segment_pairs = pairwise([loop[-1], *loop])
        vertices = [
            curr[:2] for prev, curr in segment_pairs if prev.cut2 * curr.cut1 != -1
        ]
        if len(vertices) >= 3:
            start = vertices.index(min(vertices))
            rings.append(vertices[start:] + vertices[: start + 1])
    return sorted(rings)


def _trace_loops(segments: Iterable[Segment]) -> Iterator[list[Segment]]:
    """Traverse the boundary of the covered area, yielding a loop whenever a vertex is revisited."""
    outgoing = defaultdict(list)
    for segment in segments:
        outgoing[segment[:2]].append(segment)
    for vertex in list(outgoing):
        path, visited, segment = [], {}, None
        while candidates := outgoing[vertex]:
            if segment and len(candidates) > 1:
                candidates.sort(key=lambda candidate: _turn_angle(segment, candidate))
            visited[vertex], segment = len(path), candidates.pop()
            path.append(segment)
            if (vertex := segment[2:4]) in visited:
                loop, path[visited[vertex] :] = path[visited[vertex] :], []
                for loop_segment in loop:
                    del visited[loop_segment[:2]]
                yield loop


def _turn_angle(incoming: Segment, outgoing: Segment) -> float:
    (ax, ay), (bx, by) = (
        (seg.x2 - seg.x1, seg.y2 - seg.y1) for seg in (incoming, outgoing)
    )
    return atan2(ax * by - ay * bx, ax * bx + ay * by)


def _fields(structs: pa.StructArray, names: Sequence[str]) -> list[tuple]:
    return list(zip(*(structs.field(name).to_numpy().tolist() for name in names)))


def _iter_struct_lists(
    column: pa.ListArray, names: Sequence[str]
) -> Iterator[list[tuple]]:
    """Yield each row's structs as a list of tuples, converting one row at a time."""
    fields = [column.values.field(name).to_numpy() for name in names]
    for start, end in pairwise(column.offsets.to_pylist()):
        yield list(zip(*(field[start:end].tolist() for field in fields)))
