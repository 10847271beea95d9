"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from springshed.llm import near_duplicates, queries
from springshed.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from springshed.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from springshed.llm.text import TextBlock
from springshed.operators import graph
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
    random_text,
    spaced_words,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import make_df


def weighted_shingles(text: str | None, width: int = 5) -> Counter:
    words = spaced_words(text, lower=True)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(x: Counter, y: Counter) -> Fraction:
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        n
        / sum(
            m * max(Fraction(c, a), Fraction(d, b))
            for (c, d), m in weight_pair_counts.items()
        )
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def brute_force_clusters(texts: list) -> list[int]:
    shingles, cluster_ids = [weighted_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (a, x), (b, y) in combinations(enumerate(shingles), 2):
        if not x.keys().isdisjoint(y.keys()) and reference_similarity(x, y) >= Fraction(
            4, 5
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def mutate_words(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"{word}{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def make_shingles(texts: list[str], width: int) -> Shingles:
    return Shingles.of(TextBlock.of(pa.array(texts)), width)


@pytest.mark.parametrize("seed", range(5))
def test_signature_match_rate_approximates_exact_similarity(seed):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("abcdefghijkl", range(1, 13), k=k)) for k in (15, 60)]
    shingles = make_shingles(texts, 1)
    expected = float(
        reference_similarity(*(weighted_shingles(text, 1) for text in texts))
    )
    assert probability_jaccard(
        shingles.of_text(0), shingles.of_text(1)
    ) == pytest.approx(expected)
    assert np.equal(*compute_signatures(shingles, 8192)).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signature_is_independent_of_batch_and_weight_scale():
    single_signatures = compute_signatures(make_shingles(["a a b c"], 1), 64)
    batch_signatures = compute_signatures(
        make_shingles([random_text(1, 900), "c b a a a a b c", ""], 1), 64
    )
    assert (single_signatures[0] == batch_signatures[1]).all()


@pytest.mark.parametrize("n_leaders", [2, 0], ids=["leaders and tiles", "tiles alone"])
def test_clusters_match_brute_force(spark, monkeypatch, n_leaders):
    monkeypatch.setattr(near_duplicates, "_TILE_DOCS", 4)
    monkeypatch.setattr(near_duplicates, "_LEADERS", n_leaders)
    rng = random.Random(3)
    variants = [
        mutate_words(random_words(1, 120), rng.randint(1, 4), rng) for _ in range(70)
    ]
    edit_chain = [random_words(2, 60)]
    for _ in range(12):
        edit_chain.append(mutate_words(edit_chain[-1], 1, rng))
    at_threshold = [random_words(4, 24), random_words(4, 20)]
    below_threshold = [random_words(5, 104), random_words(5, 83)]
    shared_prefix_docs = [
        random_words(6, 60) + random_words(100 + i, 3 + i) for i in range(25)
    ]
    texts = [
        " ".join(words)
        for words in variants
        + edit_chain
        + at_threshold
        + below_threshold
        + shared_prefix_docs
    ]
    texts += [*EDGE_CASE_TEXTS, "X", "x y", texts[0].upper(), *[texts[5]] * 20]
    texts += [
        "la " * 90 + "di",
        "la " * 30 + "da",
        make_multi_block_text(),
        make_multi_block_text() + " more",
    ]
    rng.shuffle(texts)
    actual = collect_sorted_by_id(cluster_near_duplicates(documents(spark, texts)))
    assert [row.class_id for row in actual] == brute_force_clusters(texts)


def test_leaders_resolve_large_cluster_with_few_tile_comparisons(spark, monkeypatch):
    original_links_in_tiles = near_duplicates._links_in_tiles
    pair_counts = []

    def spy_links_in_tiles(tiles, *args):
        pair_counts.extend(
            row[0] for row in tiles.selectExpr("size(ours) * size(theirs)").collect()
        )
        return original_links_in_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    rng = random.Random(0)
    words = random_words(1, 150)
    texts = [" ".join(mutate_words(words, rng.randint(0, 9), rng)) for _ in range(900)]
    actual = collect_sorted_by_id(cluster_near_duplicates(documents(spark, texts)))
    base_shingles = weighted_shingles(" ".join(words))
    similar_mask = [
        reference_similarity(base_shingles, weighted_shingles(text)) >= 0.8
        for text in texts
    ]
    assert (
        len(
            {
                row.class_id
                for row, is_similar in zip(actual, similar_mask)
                if is_similar
            }
        )
        == 1
    )
    assert sum(pair_counts) < len(texts)


def make_templated_pages(count: int) -> list[str]:
    """Generate pages from one template, each with three paragraphs sampled from a shared pool."""
    rng = random.Random(count)
    paragraphs = [random_text(1000 + n, 17) for n in range(count)]
    return [
        " ".join([random_text(1, 150), *rng.sample(paragraphs, 3)])
        for _ in range(count)
    ]


def test_comparisons_scale_near_linearly_for_templated_pages(spark, monkeypatch):
    original_links_in_tiles = near_duplicates._links_in_tiles
    pair_counts = []

    def spy_links_in_tiles(tiles, *args):
        pair_counts.append(
            tiles.selectExpr("sum(size(ours) * size(theirs))").first()[0]
        )
        return original_links_in_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    for texts in (make_templated_pages(2000), make_templated_pages(250)):
        actual = collect_sorted_by_id(cluster_near_duplicates(documents(spark, texts)))
    assert (
        [row.class_id for row in actual]
        == brute_force_clusters(texts)
        != list(range(250))
    )
    assert (
        pair_counts[0] < 10 * pair_counts[1] and pair_counts[0] < 50 * 2000
    ), pair_counts


def test_report_keeps_one_document_per_cluster_without_broadcasts(
    spark, tmp_path, monkeypatch
):
    texts = [
        random_text(1, 99),
        random_text(2, 99),
        random_text(1, 100),
        random_text(1, 99),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    original_parquet = DataFrameWriter.parquet
    plans = []

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    report = collect_sorted_by_id(queries.near_duplicates(spark, str(tmp_path)))
    assert report == [(0, 0, True), (1, 1, True), (2, 0, False), (3, 0, False)]
    assert len(plans) > 8 and not [plan for plan in plans if "Broadcast" in plan]


def test_initial_merge_uses_multiple_tasks_even_with_few_edges(
    spark, many_partitions, monkeypatch
):
    original_materialize = graph.materialize
    partition_counts = []

    def spy_materialize(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(graph, "materialize", spy_materialize)
    words = random_words(1, 200)
    texts = [" ".join(words[start : start + 60]) for start in range(0, 120, 4)] + [
        random_text(2, 60)
    ]
    actual = collect_sorted_by_id(cluster_near_duplicates(documents(spark, texts)))
    assert [row.class_id for row in actual] == brute_force_clusters(texts)
    assert partition_counts[0] > 1


def test_dedup_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "c"),
        (3, "d"),
        (None, "a b"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["class_id", "digest"]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_by_id(deduped_df)] == [
        (None, "a b"),
        (1, "a b"),
        (3, "d"),
        (4, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
