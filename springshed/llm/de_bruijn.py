"""Find the repeated edges of a corpus's de Bruijn graph and compact them into unitigs.

Each word ``k``-gram is an edge from the node for its first ``k - 1`` words to the node for its last
``k - 1``. A document is a walk whose edge ``i`` starts at word ``i``. An edge's source is its
earliest occurrence, and an edge is repeated if it also occurs in a later document.

One row per edge would be several times the size of the corpus, so walks are first split into
segments: runs of edges with the same anchor (minimizer), the minimum hash of an edge's shorter
n-grams. Equal edges have equal anchors. A segment whose anchor appears in no other document has no
repeated edges, and a segment that is identical at every occurrence of its anchor cannot branch.
Only the remaining segments are expanded into individual edges, and they are deduplicated first.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from springshed.llm.arrays import GOLDEN_GAMMA, changes, mix64, ranges, rolling_hashes
from springshed.llm.tables import Workspace
from springshed.llm.text import TextBlock, map_blocks
from springshed.operators.joins import join_skewed

# Key of a path of ``length`` edges between two nodes. Most paths are a single edge.
_PATH_COLUMNS = ["head", "tail", "length"]


def find_repeated_walks(texts: DataFrame, k: int, workspace: Workspace) -> DataFrame:
    """Return the spans of each document's walk that follow a unitig from an earlier document.

    ``texts`` must have unique ids. Each row means that words ``[start, end)`` of ``doc_id`` have
    the same hashes as that range offset by ``shift`` in ``source_id``. Together, the rows cover
    every ``k``-gram that also occurs in a document with a lower id.
    """
    segments = workspace.store(_split_into_segments(texts, k))
    anchor_stats = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("name") < F.max("name")).alias("branches"),
    )
    shared_segments = join_skewed(
        segments, anchor_stats.filter("shared").drop("shared"), ["anchor"]
    )
    occurrences = workspace.store(shared_segments.drop("anchor"))
    workspace.drop(segments)

    distinct_segments = occurrences.groupBy("name", "length", "branches").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("start", "doc_id").alias("start"),
        (F.min("doc_id") < F.max("doc_id")).alias("copied"),
    )
    paths = workspace.store(_build_paths(texts, distinct_segments, k))
    edges = workspace.store(_find_repeated_edges(paths))
    unitigs = workspace.store(compact_unitigs(edges))
    workspace.drop(edges)

    # Edges less than k apart on the same diagonal overlap, so everything between them also matches.
    matches = paths.join(unitigs, _PATH_COLUMNS).withColumn(
        "origin", F.expr("source_start - offset")
    )
    spans = matches.groupBy(
        "name", "source_id", "unitig", "origin", F.expr(f"offset DIV {k}")
    ).agg(
        F.min("offset").alias("first"), F.max(F.expr("offset + length")).alias("last")
    )
    walks = join_skewed(occurrences, spans, ["name"]).filter("source_id < doc_id")
    walks = workspace.store(
        walks.selectExpr(
            "doc_id",
            "start + first AS start",
            f"start + last + {k - 1} AS end",
            "source_id",
            "origin - start AS shift",
        )
    )
    workspace.drop(occurrences, paths, unitigs)
    return walks


def compact_unitigs(edges: DataFrame) -> DataFrame:
    """Add ``unitig`` to each repeated edge: the source offset where its nonbranching path starts.

    A node is internal to a path if it has one incoming and one outgoing edge and they are
    contiguous in the same source. All other nodes are junctions, and joining them to the edges
    marks the path starts. Source offsets already order a path's edges, so no traversal is needed.
    """
    endpoints = edges.selectExpr(
        "source_id",
        """stack(2, head, 0, source_start, tail, 1, source_start + length)
           AS (node, incoming, place)""",
    )
    is_internal_sql = """count(*) = 2 AND sum(incoming) = 1
                      AND min(source_id) = max(source_id) AND min(place) = max(place)"""
    nodes = endpoints.groupBy("node").agg(F.expr(is_internal_sql).alias("runs_through"))
    junctions = nodes.filter("NOT runs_through").selectExpr(
        "node AS head", "true AS begins"
    )
    unitig_start = F.max(F.when(F.col("begins"), F.col("source_start")))
    source_window = Window.partitionBy("source_id").orderBy("source_start")
    flagged_edges = edges.join(junctions, "head", "left")
    return flagged_edges.withColumn("unitig", unitig_start.over(source_window)).drop(
        "begins"
    )


def _find_repeated_edges(paths: DataFrame) -> DataFrame:
    grouped = paths.groupBy(*_PATH_COLUMNS).agg(
        F.min("doc_id").alias("source_id"),
        F.min_by(F.expr("start + offset"), "doc_id").alias("source_start"),
        (F.max("copied") | (F.min("doc_id") < F.max("doc_id"))).alias("repeated"),
    )
    return grouped.filter("repeated").drop("repeated")


def _split_into_segments(texts: DataFrame, k: int) -> DataFrame:
    """Return each segment's ``doc_id``, ``start``, edge count ``length``, ``anchor`` and hash ``name``."""
    anchor_words = max(k // 3, 1)

    def segment_block(batch: pa.RecordBatch, block: TextBlock) -> dict:
        words = block.words()
        hashes = words.hashes()
        n_edges = np.maximum(words.counts - k + 1, 0)
        edges = ranges(words.bounds[:-1], n_edges)
        anchors = _sliding_window_min(
            rolling_hashes(hashes, anchor_words), k - anchor_words + 1
        )[edges]
        segment_starts = np.flatnonzero(changes(anchors, edges - np.arange(len(edges))))
        lengths = np.diff(segment_starts, append=len(edges))
        positional_hashes = mix64(
            rolling_hashes(hashes, k)[edges]
            + ranges(0, lengths).view(np.uint64) * GOLDEN_GAMMA
        )
        text_idx = words.text_of(edges[segment_starts])
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "start": (edges[segment_starts] - words.bounds[text_idx]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[segment_starts].view(np.int64),
            "name": np.add.reduceat(positional_hashes, segment_starts).view(np.int64),
        }

    schema = "doc_id bigint, start int, length int, anchor bigint, name bigint"
    return map_blocks(texts, segment_block, schema)


def _build_paths(texts: DataFrame, segments: DataFrame, k: int) -> DataFrame:
    """Compute the nodes of each distinct segment from the document where it first occurs.

    A segment that may branch yields one row per edge, at its ``offset``; any other yields one row.
    """
    segment_list = F.collect_list(
        F.struct("name", "start", "length", "branches", "copied")
    )
    segments_by_doc = segments.groupBy("doc_id").agg(segment_list.alias("wanted"))

    def expand_segments(batch: pa.RecordBatch, block: TextBlock) -> dict:
        words = block.words()
        nodes = rolling_hashes(words.hashes(), k - 1).view(np.int64)
        text_idx = batch["wanted"].value_parent_indices().to_numpy()
        fields = batch["wanted"].flatten().flatten()
        segment_hash, start, length, may_branch, is_duplicated = (
            field.to_numpy(False) for field in fields
        )
        n_paths = np.where(may_branch, length, 1)
        segment_idx = np.repeat(np.arange(len(segment_hash)), n_paths)
        offset = ranges(0, n_paths)
        head_idx = (words.bounds[text_idx] + start)[segment_idx] + offset
        n_edges = np.where(may_branch, 1, length)[segment_idx]
        return {
            "name": segment_hash[segment_idx],
            "doc_id": batch["doc_id"].take(text_idx[segment_idx]),
            "start": start[segment_idx],
            "copied": is_duplicated[segment_idx],
            "offset": offset.astype(np.int32),
            "head": nodes[head_idx],
            "tail": nodes[head_idx + n_edges],
            "length": n_edges,
        }

    schema = """name bigint, doc_id bigint, start int, copied boolean, offset int,
                head bigint, tail bigint, length int"""
    return map_blocks(texts.join(segments_by_doc, "doc_id"), expand_segments, schema)


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
