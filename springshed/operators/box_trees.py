"""Per-tile k-nearest-neighbour search over a binary tree of bounding boxes.

Each node has a bounding ``box``, its smallest distinct ids (``lowest``), and either two children
(``halves``) or leaf ``points``.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from types import SimpleNamespace as Node

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from springshed.functions.movement import SAME_POINT_TOLERANCE_M

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_POINTS = 128


def build_tile_tree(tiles: Sequence[Mapping], count: int) -> Node:
    """Build a tree with one leaf per ``tile``, holding its full ``box`` but only its ``sample``."""

    def make_leaf(indices: np.ndarray) -> Node:
        tile = tiles[indices[0]]
        ids, x, y = map(np.array, zip(*tile["sample"]))
        return Node(
            box=[*tile["box"]], lowest=ids, points=(ids, x, y), tile=tile["tile"]
        )

    boxes = np.array([tile["box"] for tile in tiles]).T
    return _build_tree(
        boxes[:2] + boxes[2:], np.arange(len(tiles)), 1, make_leaf, count
    )


def _build_point_tree(points: pa.Table, count: int) -> Node:
    ids, x, y = (points[name].to_numpy() for name in ("id", "x", "y"))
    coords = np.stack([x, y])

    def make_leaf(indices: np.ndarray) -> Node:
        leaf_ids, xy = ids[indices], coords[:, indices]
        return Node(
            box=[*xy.min(1), *xy.max(1)],
            lowest=np.unique(leaf_ids)[:count],
            points=(leaf_ids, *xy),
        )

    return _build_tree(coords, np.arange(len(ids)), _LEAF_POINTS, make_leaf, count)


def _build_tree(
    coords: np.ndarray,
    indices: np.ndarray,
    leaf_size: int,
    make_leaf: Callable,
    count: int,
) -> Node:
    if len(indices) <= leaf_size:
        return make_leaf(indices)
    xy = coords[:, indices]
    partitioned = indices[
        np.argpartition(xy[np.ptp(xy, axis=1).argmax()], len(indices) // 2)
    ]
    left, right = (
        _build_tree(coords, half, leaf_size, make_leaf, count)
        for half in np.array_split(partitioned, 2)
    )
    box = [
        *map(min, left.box[:2], right.box[:2]),
        *map(max, left.box[2:], right.box[2:]),
    ]
    return Node(
        box=box,
        lowest=np.union1d(left.lowest, right.lowest)[:count],
        halves=(left, right),
    )


class KnnSearch:
    """Track the ``count`` nearest ids for each query location, initialized from ``points``."""

    def __init__(self, locations: pa.Table, points: pa.Table, count: int):
        self._x, self._y = (locations[axis].to_numpy() for axis in "xy")
        self._metres = np.full((count, len(locations)), np.inf)
        self._ids = np.zeros((count, len(locations)), np.int64)
        if len(locations) and len(points):
            self._walk(_build_point_tree(points, count), np.arange(len(locations)))

    def open_tiles(self, tile_tree: Node, searched_tile: int) -> pa.Array:
        """Merge in the tile samples and return the tiles each location still has to search."""
        rows = [np.empty(0, np.int64)]
        tile_ids = [np.empty(0, np.int64)]
        for leaf, leaf_rows in self._walk(tile_tree, np.arange(len(self._x))):
            if leaf.tile != searched_tile:
                rows.append(self._improvable(leaf, leaf_rows))
                tile_ids.append(np.full(len(rows[-1]), leaf.tile, np.int64))
        rows = np.concatenate(rows)
        tile_ids = np.concatenate(tile_ids)
        return _to_list_array(
            np.bincount(rows, minlength=len(self._x)),
            pa.array(tile_ids[rows.argsort()]),
        )

    def table(self) -> pa.Table:
        """Return ``x``, ``y`` and the ``nearest`` ids found so far for each location."""
        is_filled = np.isfinite(self._metres.T)
        fields = [self._metres.T[is_filled], self._ids.T[is_filled]]
        nearest = _to_list_array(
            is_filled.sum(1), pa.StructArray.from_arrays(fields, ["distance", "id"])
        )
        return pa.table({"x": self._x, "y": self._y, "nearest": nearest})

    def _walk(self, node: Node, rows: np.ndarray) -> list[tuple[Node, np.ndarray]]:
        """Traverse the tree, nearer child first, and return each visited leaf with its rows."""
        if not len(rows) or not len(rows := self._improvable(node, rows)):
            return []
        if hasattr(node, "points"):
            self._take_in(rows, *node.points)
            return [(node, rows)]
        left, right = node.halves
        left_first = self._at_least(left, rows) <= self._at_least(right, rows)
        return (
            self._walk(left, rows[left_first])
            + self._walk(right, rows)
            + self._walk(left, rows[~left_first])
        )

    def _at_least(self, node: Node, rows: np.ndarray) -> np.ndarray:
        (west, south, east, north), x, y = node.box, self._x[rows], self._y[rows]
        return _euclidean_length(x - x.clip(west, east), y - y.clip(south, north))

    def _improvable(self, node: Node, rows: np.ndarray) -> np.ndarray:
        """Return the rows whose neighbour lists this node could improve.

        The best case is the node's smallest ids at the minimum distance to its box. If that would
        not improve a list, no point in the node can.
        """
        lower_bound = self._at_least(node, rows)
        in_range = lower_bound <= self._metres[-1, rows]
        rows = rows[in_range]
        lower_bound = lower_bound[in_range]
        distances = self._metres.take(rows, axis=1)
        ids = self._ids.take(rows, axis=1)
        is_closer = lower_bound < distances[-1]
        within_bound = distances <= lower_bound
        improves = np.zeros(len(rows), bool)
        for candidate_id in node.lowest:
            improves |= (is_closer | (candidate_id < ids[-1])) & ~(
                within_bound & (ids == candidate_id)
            ).any(0)
        return rows[improves]

    def _take_in(
        self, rows: np.ndarray, ids: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> None:
        distances = _euclidean_length(
            self._x[rows] - x[:, None], self._y[rows] - y[:, None]
        )
        ids = np.vstack(
            [self._ids[:, rows], np.broadcast_to(ids[:, None], distances.shape)]
        )
        distances = np.vstack([self._metres[:, rows], distances])
        for rank in range(len(self._ids)):
            min_distance = distances.min(0)
            nearest_id = np.where(
                distances == min_distance, ids, np.iinfo(np.int64).max
            ).min(0)
            self._metres[rank, rows], self._ids[rank, rows] = min_distance, nearest_id
            distances[ids == nearest_id] = np.inf


def _euclidean_length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    distances = np.sqrt(dx * dx + dy * dy)
    distances[distances < SAME_POINT_TOLERANCE_M] = 0.0
    return distances


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), values
    )
