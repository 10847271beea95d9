"""Tests for the conditional random field: brute-force equivalence and held-out accuracy."""

import string
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from springshed.llm import queries
from springshed.llm.arrays import counts_to_bounds
from springshed.llm.quality import forward_backward, score_quality, train_quality
from springshed.llm.training import in_fold
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    held_out_positive_rates,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def good_lines(seed: int, count: int) -> str:
    return "\n".join(
        random_text(100 * seed + line, 12).capitalize() + "." for line in range(count)
    )


def bad_lines(seed: int, count: int) -> str:
    return good_lines(seed, count).replace(" ", " ### ")


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = counts_to_bounds(np.array([1, 7, 2, 1, 5]))
    emissions = rng.normal(0, 3, bounds[-1])
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for doc_emissions in np.split(emissions, bounds[1:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(doc_emissions))))
        label_pairs = label_sequences[:, :-1], label_sequences[:, 1:]
        weights = np.exp(
            label_sequences @ doc_emissions + transitions[label_pairs].sum(axis=1)
        )
        marginals.extend(weights @ label_sequences / weights.sum())
        np.add.at(transition_counts, label_pairs, weights[:, None] / weights.sum())
        log_partition += np.log(weights.sum())
    for actual, expected in zip(
        forward_backward(emissions, transitions, bounds),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(bad_lines, good_lines)[n % 2](n, 1 + n % 5) for n in range(80)] + [
        good_lines(1, 400)
    ]
    labels = [(n, n % 2) for n in range(81)] + [(3, 1), (4, None), (None, 1), (999, 0)]
    return train_quality(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels), max_lines=300
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    mixed_text = good_lines(200, 8) + "\n" + bad_lines(201, 8)
    texts = [good_lines(202, 3), bad_lines(203, 3), mixed_text, good_lines(204, 9000)]
    good_row, bad_row, mixed_row, long_row = collect_sorted_by_id(
        score_quality(documents(spark, texts), model)
    )
    assert min(good_row.score, long_row.score, *mixed_row.line_scores[:6]) > 0.9
    assert max(bad_row.score, *mixed_row.line_scores[10:]) < 0.1
    lengths = [len(line.encode()) + 1 for line in mixed_text.split("\n")]
    assert mixed_row.score == pytest.approx(
        np.average(mixed_row.line_scores, weights=lengths)
    )


def test_detects_single_low_quality_line_among_good_lines(spark, model):
    text = "\n".join([good_lines(300, 5), bad_lines(301, 1), good_lines(302, 5)])
    (row,) = score_quality(documents(spark, [text]), model).collect()
    assert [score < 0.5 for score in row.line_scores] == [
        line == 5 for line in range(11)
    ]


def plain_features(line: bytes) -> list[float]:
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        " \t\r\v\f",
        ".,;:'\"-()",
        "!?",
    ]
    char_classes.append(set(string.punctuation) - set("".join(char_classes)))
    words = line.lower().split()
    n_bytes = len(line) + 1
    n_words = max(len(words), 1)
    return [
        *(
            np.sqrt(sum(chr(byte) in char_class for byte in line) / n_bytes)
            for char_class in char_classes
        ),
        np.log(n_bytes),
        np.log1p(sum(map(len, words)) / n_words),
        sum(len(word) <= 3 for word in words) / n_words,
        sum(a == b for a, b in pairwise(words)) / n_words,
        (len(words) - len(set(words))) / n_words,
        not words,
        line[:1].isupper(),
        line.endswith((b".", b"!", b"?", b'"', b"'")),
    ]


def reference_score(text: str | None, model) -> float:
    """Score a text by enumerating all line label sequences. Only feasible for a few lines."""
    lines = (text or "").encode().split(b"\n")
    features = (np.array([*map(plain_features, lines)]) - model.centre) / model.spread
    padded = np.pad(features, [(1, 1), (0, 0)])
    emissions = [
        (padded[n : n + 3] * model.weights).sum() + model.bias
        for n in range(len(lines))
    ]
    label_sequences = np.array(list(product((0, 1), repeat=len(lines))))
    transition_scores = model.transitions[
        label_sequences[:, :-1], label_sequences[:, 1:]
    ].sum(axis=1)
    marginals = np.average(
        label_sequences,
        axis=0,
        weights=np.exp(label_sequences @ emissions + transition_scores),
    )
    return np.average(marginals, weights=[len(line) + 1 for line in lines])


def test_scores_match_reference_implementation(spark, model):
    ambiguous_lines = [
        "So so ### SO. 12",
        "",
        good_lines(400, 1)[:30] + " ###",
        "a # a # b!",
    ]
    texts = [*EDGE_CASE_TEXTS, *map("\n".join, product(ambiguous_lines, repeat=3))]
    scores = [
        row.score
        for row in collect_sorted_by_id(score_quality(documents(spark, texts), model))
    ]
    assert scores == pytest.approx(
        [reference_score(text, model) for text in texts], abs=1e-9
    )


def test_capped_training_sample_preserves_class_balance(spark):
    docs = documents(spark, ["No telling."] * 200)
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n >= 30)) for n in range(200)])
    assert (
        score_quality(docs, train_quality(docs, labels_df, max_rows=30)).first().score
        > 0.75
    )


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    flipped_label = F.when(in_fold(4, 2), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = spark.read.parquet(f"{small}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        to_sorted_tuples(queries.quality_scores(spark, data_dir))
        for data_dir in (small, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_scores_all_edge_case_rows(spark, model):
    rows = [(None, None), *((1, text) for text in EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["score"]
    )
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[1:3] == pytest.approx([scores[0]] * 2)
    assert score_quality(docs.limit(0), model).collect() == []
    untrained_model = train_quality(docs.limit(0), make_df(spark, LABELS_SCHEMA, []))
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }


def test_held_out_accuracy(spark, medium):
    rates = held_out_positive_rates(
        spark, queries.quality_scores(spark, medium), medium, "quality"
    )
    assert rates[1] > 0.95 and rates[0] < 0.05
