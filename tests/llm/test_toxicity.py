"""Test the compression-based toxicity classifier on synthetic text and held-out documents."""

import math

import pytest
from pyspark.sql import functions as F

from springshed.llm import queries, toxicity
from springshed.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from springshed.llm.training import in_fold
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    held_out_positive_rates,
    plain_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import get_data_folder, make_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [text_of(1, 150, True) + " harmless"] * 40
    texts = (
        [text_of(n, 40 + n, toxic=n % 4 == 0) for n in range(160)] + duplicates + [None]
    )
    labels = [(n, int(n % 4 == 0 or 160 <= n < 200)) for n in range(200)]
    labels += [(0, 1), (1, None), (None, 0), (200, 0), (999, 1)]
    return train_toxicity(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels), max_rows=100
    )


def test_toxic_words_are_only_in_toxic_dictionary_and_duplicates_are_ignored(model):
    for word in (word.lower().encode() for word in TOXIC_WORDS):
        assert word in model.toxic and word not in model.ordinary
    assert b"harmless" not in model.toxic


def test_classifies_unseen_texts_of_any_length(spark, model):
    cases = [
        (n_words, is_toxic)
        for n_words in (50, 300, 90_000)
        for is_toxic in (False, True)
    ]
    texts = [text_of(1000 + n, *case) for n, case in enumerate(cases)]
    scored_rows = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    assert [row.score >= 0.5 for row in scored_rows] == [
        is_toxic for _, is_toxic in cases
    ]


def test_detects_toxic_passage_among_15_000_clean_words(spark, model):
    prefix, suffix = (text_of(seed, 7500, toxic=False) for seed in (500, 501))
    texts = [
        f"{prefix} {text_of(502, 150, is_toxic)} {suffix}" for is_toxic in (False, True)
    ]
    clean_row, toxic_row = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model)
    )
    assert clean_row.score < 0.1 and toxic_row.score > 0.9


def reference_score(text: str | None, model: toxicity.ToxicityModel) -> float:
    """Score a single text one window at a time, without vectorization."""
    compress_ordinary, compress_toxic = map(
        toxicity._make_compressor, (model.ordinary, model.toxic)
    )
    words = plain_words(text)
    window_size = toxicity.WINDOW_WORDS
    gains = []
    for start in range(0, len(words), window_size):
        window = b"  ".join([b"", *words[start : start + window_size], bytes(24)])
        gains.append(
            max(len(compress_ordinary(window)) - len(compress_toxic(window)), 0)
        )
    threshold_counts = [
        sum(gain >= threshold for gain in gains)
        for threshold in toxicity.GAIN_THRESHOLDS
    ]
    starts = range(len(gains) + 1)
    features = [
        *(4 * math.sqrt(count / (len(gains) + 2)) for count in threshold_counts),
        *map(math.log1p, threshold_counts),
        *(
            math.sqrt(max(sum(gains[i : i + n]) for i in starts))
            for n in toxicity.RUN_WINDOWS
        ),
        math.log1p(len(gains)),
        4,
    ]
    return 1 / (
        1 + math.exp(-sum(x * w for x, w in zip(features, model.weights, strict=True)))
    )


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text_of(600 + n, n * n, toxic=n % 2 == 0) for n in range(40)),
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    ]
    assert scores == pytest.approx(
        [reference_score(text, model) for text in texts], abs=1e-12
    )
    filtered_df = drop_toxic(documents(spark, texts), model, threshold=scores[-2])
    assert len(texts) - 2 not in [row.doc_id for row in filtered_df.collect()]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    rows = [(None, None), *((1, text) for text in EDGE_CASE_TEXTS)]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["score", "row"]
    )
    assert all(0 <= row.score < 0.5 for row in score_toxicity(docs_df, model).collect())
    assert to_sorted_tuples(drop_toxic(docs_df, model)) == to_sorted_tuples(docs_df)
    assert drop_toxic(docs_df.limit(0), model).collect() == []
    untrained_model = train_toxicity(
        docs_df.limit(0), make_df(spark, LABELS_SCHEMA, [])
    )
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0.5}
    assert to_sorted_tuples(drop_toxic(docs_df, untrained_model)) == to_sorted_tuples(
        docs_df
    )


def test_held_out_accuracy(spark):
    folder = get_data_folder("sf0.1")
    rates = held_out_positive_rates(
        spark, queries.toxicity_scores(spark, folder), folder, "toxic"
    )
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    flipped_label = F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{small}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        to_sorted_tuples(queries.toxicity_scores(spark, folder))
        for folder in (small, str(tmp_path))
    ]
    assert scores[0] == scores[1]
