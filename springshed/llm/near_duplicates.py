"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Two documents share an edge if the probability Jaccard similarity of their weighted shingles meets
the threshold, and clusters are the connected components. Only enough edges to connect a cluster are
verified, so a group of near duplicates takes time linear in its size:

1. Documents with identical shingles are collapsed to one representative up front.
2. Each signature band is hashed to a bucket. A document is pruned from a bucket if it has too many
   unique shingles to meet the threshold with any other member.
3. Each document is verified against the leaders (most representative members) of its buckets. This
   resolves most buckets.
4. Pages that share only boilerplate collide in the same buckets. These dense buckets are replaced
   by prefix filtering: two near duplicates must share one of their rarest shingles.
5. In the remaining groups, documents outside the largest cluster are verified against all members,
   in tiles of bounded size. Tiles emit only verified edges, so every pair is covered without
   materializing the non-matching ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.llm.arrays import (
    group_sums,
    mix64,
    bounds_to_group_ids,
    pack_binary_array,
)
from springshed.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from springshed.llm.tables import (
    Workspace,
    prevent_broadcast,
    deduplicate_by_id,
    store_result,
)
from springshed.llm.text import TextBlock, map_blocks, make_text_udf
from springshed.operators.graph import connected_components
from springshed.operators.joins import join_skewed

_LEADERS = 2

# A bucket with more documents than this outside its largest cluster is regrouped by rare shingles.
_DENSE_GROUP_THRESHOLD = 16

# Approximate limits on the number of documents and shingles on each side of a tile.
_TILE_DOCS = 128
_TILE_SHINGLES = 2**17

# Floating-point tolerance when comparing a similarity with the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    Each band has ``band_slots`` signature slots. The number of bands is chosen so that a pair
    exactly at the threshold has a false negative probability of at most ``miss``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_slots: int = 6
    miss: float = 1e-6

    @property
    def n_bands(self) -> int:
        return ceil(
            log(self.miss) / log1p(-min(self.threshold, 0.99) ** self.band_slots)
        )

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the lowest id in its cluster.

    Words are separated by ASCII whitespace, with A to Z lowercased, and shingles are weighted by
    frequency. Text shorter than a shingle only matches text with the same words, and null and empty
    texts form one cluster. For duplicate ids the row with the greatest text is used, and rows with
    a null id are excluded. Ids must be integers. Long text is never truncated, empty input gives
    empty output, and only ``doc_id`` and ``text`` are read.
    """
    texts = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    texts = texts.filter("doc_id IS NOT NULL")
    with Workspace() as workspace:
        sketches = workspace.store(_compute_sketches(texts, similarity))
        representatives = workspace.store(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        representatives = prevent_broadcast(representatives)
        unique_sketches = sketches.join(
            representatives.selectExpr("node AS doc_id"), "doc_id", "left_semi"
        )
        components = _find_connected_components(
            texts, unique_sketches, similarity, workspace
        )
        cluster_ids = components.groupBy("component").agg(
            F.min("node").alias("class_id")
        )
        clusters = join_skewed(
            prevent_broadcast(components), cluster_ids, ["component"]
        )
        clusters = representatives.join(prevent_broadcast(clusters), "node", "left")
        assignments = sketches.select("doc_id", "digest").join(
            prevent_broadcast(clusters), "digest"
        )
        return store_result(
            assignments.selectExpr("doc_id", "coalesce(class_id, node) AS class_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster and all rows with a null id, unmodified."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return docs.join(
        prevent_broadcast(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _find_connected_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``node`` and ``component`` for each document in ``sketches`` that has an edge."""
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = workspace.store(
        join_skewed(members, prevent_broadcast(shared_buckets), ["bucket"])
    )
    texts = workspace.store(
        texts.join(prevent_broadcast(members.select("doc_id").distinct()), "doc_id")
    )
    members = workspace.store(
        members.join(
            prevent_broadcast(_compute_shingle_stats(texts, similarity)), "doc_id"
        )
    )
    members = workspace.store(_prune_bucket_members(members, similarity))

    edges = workspace.store(
        _verify_pairs(_pair_with_leaders(members), texts, similarity)
    )
    components = connected_components(edges)
    groups = workspace.store(_find_candidate_groups(members, components))
    groups = _split_dense_groups(groups, texts, components, similarity, workspace)
    tile_edges = workspace.store(
        _links_in_tiles(_build_comparison_tiles(groups, texts), similarity)
    )
    if tile_edges.isEmpty():
        return components
    edges = edges.union(tile_edges)
    return connected_components(edges)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute a 128-bit ``digest`` of each text's weighted shingles, and its LSH ``buckets``."""

    def sketch_block(batch: pa.RecordBatch, block: TextBlock) -> dict:
        shingles = Shingles.of(block, similarity.shingle_words)
        weighted_hashes = mix64(
            mix64(shingles.hashes) + shingles.weights.view(np.uint64)
        )
        digests = [
            group_sums(hashes, shingles.bounds)
            for hashes in (weighted_hashes, mix64(weighted_hashes))
        ]
        buckets = mix64(np.arange(similarity.n_bands, dtype=np.uint64))
        for slots in np.hsplit(
            compute_signatures(shingles, similarity.n_slots), similarity.band_slots
        ):
            buckets = mix64(buckets + slots)
        offsets = np.arange(block.size + 1, dtype=np.int32)
        buckets = buckets.view(np.int64).ravel()
        return {
            "doc_id": batch["doc_id"],
            "digest": pack_binary_array(np.column_stack(digests), 2 * offsets),
            "buckets": pa.ListArray.from_arrays(similarity.n_bands * offsets, buckets),
        }

    return map_blocks(
        texts, sketch_block, "doc_id bigint, digest binary, buckets array<bigint>"
    )


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``doc_id`` and distinct ``shingle``, with its ``weight`` in that text."""

    def explode_block(batch: pa.RecordBatch, block: TextBlock) -> dict:
        hashes, weights, bounds = Shingles.of(block, similarity.shingle_words)
        doc_ids = batch["doc_id"].take(bounds_to_group_ids(bounds))
        return {"doc_id": doc_ids, "shingle": hashes.view(np.int64), "weight": weights}

    return map_blocks(
        texts, explode_block, "doc_id bigint, shingle bigint, weight bigint"
    )


def _compute_shingle_stats(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count and weight, and how much is shared with other texts."""
    doc_shingles = _explode_shingles(texts, similarity)
    totals = doc_shingles.groupBy("doc_id").agg(
        F.expr("count(*) AS n_all"), F.expr("sum(weight) AS weight")
    )
    shingles = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("users"),
        F.min("doc_id").alias("doc_id"),
        F.min("weight").alias("own"),
    )
    unshared = shingles.filter("users = 1").groupBy("doc_id")
    unshared = unshared.agg(
        F.count("*").alias("n_own"), F.sum("own").alias("own_weight")
    )
    return totals.join(prevent_broadcast(unshared), "doc_id", "left").selectExpr(
        "doc_id",
        "n_all",
        "weight",
        "n_all - coalesce(n_own, 0) AS n_shared",
        "1 - coalesce(own_weight, 0) / weight AS shared_part",
    )


def _can_reach_threshold(
    left_overlap: Column | np.ndarray,
    right_overlap: Column | np.ndarray,
    threshold: float,
) -> Column | np.ndarray:
    """Check whether texts sharing at most these fractions of their weight can meet the threshold.

    The similarity is bounded above by ``1 / (1 / left_overlap + 1 / right_overlap - 1)``.
    """
    min_product = (threshold - 2 * _TOLERANCE) * (
        left_overlap + right_overlap - left_overlap * right_overlap
    )
    return (left_overlap > 0) & (left_overlap * right_overlap >= min_product)


def _prune_bucket_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot meet the threshold even with a best-case match in their bucket.

    A bucket's ``leader`` is the member with the largest ``shared_part``, with ties broken by the
    lowest id.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.min("weight").alias("lightest"),
        F.max(F.expr("1 - n_all / weight")).alias("repeats"),
        F.min(F.struct(-F.col("shared_part"), "doc_id"))["doc_id"].alias("leader"),
    )
    overlap = F.col("shared_part")
    max_other_overlap = F.expr("least(repeats + n_shared / lightest, 1)")
    joined = join_skewed(members, prevent_broadcast(bucket_stats), ["bucket"])
    candidates = joined.filter(
        _can_reach_threshold(overlap, max_other_overlap, similarity.threshold)
    )
    return candidates.select("bucket", "leader", "doc_id", "weight")


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each document ``b`` with the leaders ``a`` that it shares the most buckets with."""
    grouped = (
        members.filter("doc_id != leader")
        .repartition("doc_id")
        .groupBy("doc_id", "leader")
    )
    rank_window = Window.partitionBy("doc_id").orderBy(F.col("count").desc(), "leader")
    ranked = grouped.count().withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= _LEADERS).selectExpr(
        "leader AS a", "doc_id AS b"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose exact similarity meets the threshold."""

    def score_block(block: TextBlock, other_texts: pa.Array) -> pa.Array:
        blocks = block, TextBlock.of(other_texts)
        shingles_by_side = [
            Shingles.of(side, similarity.shingle_words) for side in blocks
        ]
        shingle_pairs = (
            [side.of_text(i) for side in shingles_by_side] for i in range(block.size)
        )
        return pa.array(
            [probability_jaccard(*pair) for pair in shingle_pairs], pa.float64()
        )

    # Join on the leader last, when a hot key's rows are large enough to be detected as skew and split.
    text_pairs = pairs.join(prevent_broadcast(texts.toDF("b", "b_text")), "b")
    text_pairs = text_pairs.join(prevent_broadcast(texts.toDF("a", "a_text")), "a")
    exact_similarity = make_text_udf(score_block, "double")("b_text", "a_text")
    return text_pairs.filter(
        exact_similarity >= similarity.threshold - _TOLERANCE
    ).select("a", "b")


def _find_candidate_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets; ``in_largest`` flags the largest cluster.

    Each such bucket is a candidate group (``crowd``). Buckets with the same largest cluster are
    merged into one group when that cluster's members exceed a tile, to avoid comparing the cluster
    once per band.
    """
    doc_components = prevent_broadcast(components.withColumnRenamed("node", "doc_id"))
    members = members.join(doc_components, "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("n_classes"),
        )
    )
    groups = join_skewed(
        members, prevent_broadcast(bucket_stats.filter("n_classes > 1")), ["bucket"]
    ).selectExpr(
        f"IF(largest.count > {_TILE_DOCS}, xxhash64(largest.component), bucket) AS crowd",
        "component = largest.component AS in_largest",
        "doc_id",
        "component",
        f"greatest(weight, {_TILE_SHINGLES // _TILE_DOCS}) AS room",
    )
    return groups.distinct()


def _split_dense_groups(
    groups: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Regroup dense groups by rare shingles, so that near-duplicate pairs still share a group."""
    group_sizes = groups.filter("NOT in_largest").groupBy("crowd").count()
    dense_groups = prevent_broadcast(
        workspace.store(
            group_sizes.filter(F.col("count") > _DENSE_GROUP_THRESHOLD).select("crowd")
        )
    )
    if dense_groups.isEmpty():
        return groups
    dense_doc_ids = (
        join_skewed(groups, dense_groups, ["crowd"]).select("doc_id").distinct()
    )
    doc_shingles = workspace.store(
        _explode_shingles(
            texts.join(prevent_broadcast(dense_doc_ids), "doc_id"), similarity
        )
    )
    prefix_shingles = workspace.store(_select_prefix_shingles(doc_shingles, similarity))
    # Shingles from one passage occur in nearly the same documents, so merge those that have the
    # same lowest doc_id into one bucket.
    shingle_buckets = prefix_shingles.groupBy("shingle").agg(
        F.max("part").alias("best"),
        F.xxhash64(F.min("doc_id"), F.lit(0)).alias("bucket"),
    )
    members = join_skewed(
        prefix_shingles, prevent_broadcast(shingle_buckets), ["shingle"]
    )
    members = members.filter(
        _can_reach_threshold(F.col("part"), F.col("best"), similarity.threshold)
    )
    members = workspace.store(members.select("bucket", "doc_id", "weight").distinct())
    sparse_groups = join_skewed(groups, dense_groups, ["crowd"], "left_anti")
    return workspace.store(
        sparse_groups.unionByName(
            _find_candidate_groups(members, components)
        ).distinct()
    )


def _select_prefix_shingles(
    doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the shingles that could be the rarest one a text shares with a near duplicate.

    ``part`` is the fraction of the text's ``weight`` left after excluding all rarer shingles. For
    the rarest shared shingle, it is an upper bound on both the overlap and the similarity.
    """
    doc_frequencies = prevent_broadcast(
        doc_shingles.groupBy("shingle").agg(F.count("*").alias("users"))
    )
    doc_window = Window.partitionBy("doc_id")
    total_weight = F.sum("weight").over(doc_window)
    max_overlap = (
        F.sum("weight").over(doc_window.orderBy(F.desc("users"), "shingle"))
        / total_weight
    )
    scored = join_skewed(doc_shingles, doc_frequencies, ["shingle"]).withColumns(
        {"part": max_overlap, "weight": total_weight}
    )
    return scored.filter(
        f"users > 1 AND part >= {similarity.threshold - 2 * _TOLERANCE}"
    )


def _build_comparison_tiles(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Build tiles of two lists, ``ours`` and ``theirs``, covering each group's cross-cluster pairs.

    Each group is hash-partitioned into blocks, with those of its largest cluster numbered last.
    Every block outside that cluster forms a tile with itself and with each later block.
    """
    block_counts = groups.groupBy("crowd").agg(
        F.expr(
            f"ceil(sum(room) FILTER (WHERE in_largest) / {_TILE_SHINGLES}) AS n_largest"
        ),
        F.expr(
            f"ceil(sum(room) FILTER (WHERE NOT in_largest) / {_TILE_SHINGLES}) AS n_others"
        ),
    )
    tile_docs = join_skewed(groups, prevent_broadcast(block_counts), ["crowd"]).join(
        prevent_broadcast(texts), "doc_id"
    )
    tile_docs = tile_docs.selectExpr(
        "crowd",
        "struct(component, text) AS doc",
        """IF(in_largest, n_others + pmod(xxhash64(doc_id), n_largest),
              pmod(xxhash64(doc_id), n_others)) AS block""",
        "explode(sequence(0, n_others + IF(in_largest, 0, n_largest) - 1)) AS facing",
    )
    tiles = tile_docs.groupBy(
        "crowd", F.least("block", "facing"), F.greatest("block", "facing")
    ).agg(
        F.expr("collect_list(IF(block <= facing, doc, NULL)) AS ours"),
        F.expr("collect_list(IF(block >= facing, doc, NULL)) AS theirs"),
    )
    return tiles.select("ours", "theirs")


def _links_in_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough edges ``a``, ``b`` to connect the matching clusters within each tile."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for left, right in zip(batch["ours"], batch["theirs"])
                for edge in _find_tile_links(left.values, right.values, similarity)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    return tiles.mapInArrow(process_batches, "a bigint, b bigint")


def _find_tile_links(
    left: pa.StructArray, right: pa.StructArray, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges between clusters, skipping document pairs whose clusters are already merged."""
    left_clusters, right_clusters = (
        np.array(side.field("component")) for side in (left, right)
    )
    if not np.not_equal.outer(left_clusters, right_clusters).any():
        return
    left_shingles, right_shingles = (
        Shingles.of(TextBlock.of(side.field("text")), similarity.shingle_words)
        for side in (left, right)
    )
    unique_hashes, inverse_idx = np.unique(right_shingles.hashes, return_inverse=True)
    right_totals = group_sums(right_shingles.weights, right_shingles.bounds)
    for left_idx in range(len(left)):
        hashes, weights = left_shingles.of_text(left_idx)
        positions = np.minimum(
            np.searchsorted(unique_hashes, hashes), len(unique_hashes) - 1
        )
        is_shared = unique_hashes[positions] == hashes
        weight_lookup = np.zeros(len(unique_hashes), np.int64)
        weight_lookup[positions[is_shared]] = weights[is_shared]
        matched_weights = weight_lookup[inverse_idx]
        left_overlaps = (
            group_sums(matched_weights, right_shingles.bounds) / weights.sum()
        )
        right_overlaps = (
            group_sums(
                right_shingles.weights * (matched_weights > 0), right_shingles.bounds
            )
            / right_totals
        )
        for right_idx in np.flatnonzero(
            _can_reach_threshold(left_overlaps, right_overlaps, similarity.threshold)
        ):
            a = left_clusters[left_idx]
            b = right_clusters[right_idx]
            pair = left_shingles.of_text(left_idx), right_shingles.of_text(right_idx)
            if (
                a != b
                and probability_jaccard(*pair) >= similarity.threshold - _TOLERANCE
            ):
                left_clusters[left_clusters == a] = right_clusters[
                    right_clusters == a
                ] = b
                yield a, b
