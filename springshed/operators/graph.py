"""Graph traversal to any depth, in far fewer iterations than the depth of the graph.

Nodes are ``bigint`` ids. Every iteration is materialized to the shared scratch directory, so losing
an executor costs at most the current iteration.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.operators.joins import join_skewed, union_all
from springshed.sources.scratch import IterationState, materialize

# Hop counts are reported as ``int``; a longer walk is assumed to be in a cycle.
_MAX_HOPS = 2**31 - 1

# Maximum hops per iteration of ``find_reachable_nodes``. Bounds the size of the shortcut table.
_MAX_STRIDE = 256

# Maximum number of edges that a task merges at a time, regardless of partition size.
_EDGES_PER_MERGE = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``, ``b`` with its ``component`` (a member's id).

    Each iteration finds the components within each partition, then links the roots that different
    partitions chose for the same node. Those links form the next, smaller graph. Partitions are
    rebalanced first, so a high-degree node is spread across tasks. The first iteration is always
    distributed. Once the remaining graph fits in a single merge, one task finishes it.
    """
    levels: list[DataFrame] = []
    n_edges = None
    while True:
        if is_last := n_edges is not None and n_edges < _EDGES_PER_MERGE:
            partitioned = edges.select("a", "b").repartition(1)
        else:
            symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            partitioned = symmetric_edges.hint("rebalance", "a").sortWithinPartitions(
                "a"
            )
        merged = partitioned.mapInArrow(
            _make_partition_merger(seed=len(levels)),
            "node bigint, root bigint, rank bigint",
        )
        roots = materialize(merged)
        assignments = roots.groupBy("node").agg(
            F.min_by("root", "rank").alias("component"),
            (F.min("root") != F.max("root")).alias("disputed"),
            F.count("*").alias("n_roots"),
        )
        levels.append(assignments.select("node", "component"))
        conflicts = assignments.filter("disputed")
        if is_last or not (n_edges := conflicts.agg(F.sum("n_roots")).first()[0]):
            break
        edges = roots.join(conflicts, "node").selectExpr("root AS a", "component AS b")
        edges = edges.filter("a != b").distinct()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = join_skewed(level, parent_labels, ["component"], "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return materialize(labels) if levels else labels


def with_components(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add each row's ``component``; an isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node)
    labelled = join_skewed(df, labels, [node], "left")
    return labelled.withColumn("component", F.coalesce("component", node))


def _make_partition_merger(seed: int) -> Callable:
    """Build a ``mapInArrow`` function that maps each node to its lowest-ranked connected node.

    Ranks are a bijective hash of the ids, reseeded every iteration, so a chain of ascending ids
    contracts as fast as any other. The function is a closure, so executors do not need to import
    this package.
    """
    max_edges = _EDGES_PER_MERGE

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append((batch["a"].to_numpy(), batch["b"].to_numpy()))
            if (n_buffered := n_buffered + len(batch)) >= max_edges:
                yield union_find(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield union_find(buffer)

    def union_find(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        endpoints = np.concatenate([a for a, _ in buffer] + [b for _, b in buffer])
        hashed = (endpoints.view(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        ranks, first_index, inverse = np.unique(
            hashed.view(np.int64), return_index=True, return_inverse=True
        )
        nodes, (left, right) = endpoints[first_index], np.split(inverse, 2)
        root = np.arange(len(nodes))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "rank": ranks[root]}
        )

    return merge_partition


def find_nearest_targets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a target, with its nearest ``target`` and ``hops``.

    ``nodes`` has one row per ``node`` with ``is_target`` and an array of ``successors``. Ties go to
    the lowest target id. Each node tracks its best result so far and the steps that could still
    improve it. A step to a node with a single outgoing step is extended by that step (pointer
    jumping), so the distance covered along a chain doubles per iteration while a node's step count
    never grows. A node without steps is settled: its result is saved, and it stays in the search
    only while another node's step points to it.
    """
    iteration_state = IterationState()
    state = nodes.selectExpr(
        "node",
        "IF(is_target, named_struct('hops', 0L, 'target', node), NULL) AS best",
        """IF(is_target, array(), transform(
               array_distinct(array_compact(coalesce(successors, array()))),
               next -> named_struct('next', next, 'hops', 1L))) AS steps""",
    )
    settled = [state.filter("size(steps) = 0").select("node", "best")]
    while True:
        state = iteration_state.replace(_relax(state))
        active = state.filter("improved IS NOT NULL")
        if state.filter("improved").isEmpty():
            found = union_all([*settled, active.select("node", "best")]).filter(
                "best IS NOT NULL"
            )
            return found.selectExpr("node", "best.target", "int(best.hops) AS hops")
        settled.append(
            materialize(active.filter("size(steps) = 0").select("node", "best"))
        )
        state = state.drop("improved")


def _relax(state: DataFrame) -> DataFrame:
    """Run one iteration of :func:`find_nearest_targets`.

    ``improved`` is null for nodes that were settled before this iteration.
    """
    state = state.filter("best IS NOT NULL OR size(steps) > 0")
    successors = state.selectExpr(
        "node AS next", "best AS their_best", "steps AS their_steps"
    )
    joined = state.selectExpr("node", "best", "inline(steps)").join(
        successors, "next", "left"
    )
    candidates = joined.selectExpr(
        "node",
        "best",
        """IF(their_best IS NULL, NULL,
              named_struct('hops', hops + their_best.hops, 'target', their_best.target))
           AS offer""",
        """CASE WHEN size(their_steps) > 1 THEN named_struct('next', next, 'hops', hops)
                WHEN size(their_steps) = 1
                THEN named_struct('next', their_steps[0].next, 'hops', hops + their_steps[0].hops)
           END AS step""",
    )
    aggregated = candidates.groupBy("node").agg(
        F.min("best").alias("before"),
        F.min(F.least("best", "offer")).alias("best"),
        F.sort_array(F.collect_list("step")).alias("steps"),
    )

    def can_improve(step: Column, index: Column) -> Column:
        is_duplicate = step["next"].eqNullSafe(F.get("steps", index - 1)["next"])
        within_bound = step["hops"] <= F.coalesce("best.hops", F.lit(_MAX_HOPS))
        return (step["next"] != F.col("node")) & within_bound & ~is_duplicate

    updated = aggregated.select(
        "node",
        "best",
        F.filter("steps", can_improve).alias("steps"),
        F.expr("best IS DISTINCT FROM before").alias("improved"),
    )
    referenced = state.select(F.explode("steps.next").alias("node")).distinct()
    retained = state.filter("size(steps) = 0").join(referenced, "node", "left_semi")
    return union_all([updated, retained], fill=True)


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return ``start``, ``end`` and minimum ``hops`` for every other node that a source can reach.

    ``edges`` has ``start``, ``end`` and ``wanted``, which is true for all edges leaving a source
    node. Paths from the other nodes serve as shortcuts. Their length doubles each iteration while
    their count grows no faster than on simple chains; after that the search uses a fixed stride.
    Each iteration writes only the new paths, and the longest of those form the next frontier.
    """
    paths = materialize(
        edges.filter("start != end").distinct().withColumn("hops", F.lit(1))
    )
    new_paths = shortcut_paths = paths
    edge_count = paths.count()
    depth = stride = 1
    while True:
        frontier = new_paths.filter(F.col("hops") == depth).withColumnRenamed(
            "end", "via"
        )
        shortcuts = shortcut_paths.selectExpr("start AS via", "end", "hops AS further")
        fan_out = join_skewed(frontier, shortcuts.groupBy("via").count(), ["via"])
        join_sizes = dict(fan_out.groupBy("wanted").sum("count").collect())
        if not join_sizes.get(True):
            return paths.filter("wanted").select("start", "end", "hops")
        doubling = (
            depth == stride < _MAX_STRIDE
            and join_sizes.get(False, 0) <= stride * edge_count
        )
        extended = (
            (frontier if doubling else frontier.filter("wanted"))
            .join(shortcuts, "via")
            .filter("start != end")
            .selectExpr("start", "end", "wanted", "hops + further AS hops")
        )
        shortest = extended.groupBy("start", "end").agg(
            F.max("wanted").alias("wanted"), F.min("hops").alias("hops")
        )
        new_paths = materialize(shortest.join(paths, ["start", "end"], "left_anti"))
        paths = paths.unionByName(new_paths)
        depth = depth + stride
        if doubling:
            shortcut_paths, stride = paths, depth
