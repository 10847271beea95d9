"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. A line's emission score depends on its own features and those of
the previous and next lines, and transition weights model the dependency between adjacent labels.
The forward-backward algorithm gives each line's probability of being good, and a document's quality
score is the mean of these probabilities, weighted by line length.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from springshed.llm.arrays import (
    counts_to_bounds,
    changes,
    group_sums,
    list_array,
    mix64,
    bounds_to_group_ids,
    pack_binary_array,
    ranges,
    struct_array,
    unpack_binary_array,
)
from springshed.llm.tables import Workspace
from springshed.llm.text import TextBlock, make_text_udf
from springshed.llm.training import sample_labelled_docs, minimise_lbfgs

# Byte classes whose fractions of a line are used as features. All other bytes fall into class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r\v\f",
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_N_FEATURES = len(_BYTE_CLASSES) + 8
_LOG_LENGTH_INDEX = len(_BYTE_CLASSES)

# Emission scores (log odds) are clipped to this magnitude so probability products don't underflow.
_MAX_EMISSION_SCORE = 200.0

# Relative sample weight of the copy of each good training document that has a bad line inserted.
_SPLICED_WEIGHT = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Parameters of the CRF.

    ``weights`` has one row each for the standardised features of the previous, current and next
    line. ``transitions[a, b]`` is the score of label ``b`` following label ``a``; label 1 is good.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def line_quality(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each line's probability of being good."""
        context_features = _add_neighbour_features(
            (features - self.centre) / self.spread, bounds
        )
        emissions = context_features @ self.weights.ravel() + self.bias
        return forward_backward(emissions, self.transitions, bounds)[0]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_rows: int = 3000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Train the CRF on documents whose ``column`` in ``labels`` is 1 (good) or 0 (bad).

    Lines inherit their document's label, so synthetic documents spliced from both classes are added
    to provide examples of label transitions. The sample is limited to ``max_rows`` whole documents
    per label and ``max_lines`` lines, and is reweighted to restore the true class distribution. Only
    the line features are collected to the driver. ``penalty`` is the L2 regularisation strength. If
    there are no labelled documents, the model scores everything 0.5.
    """
    features_udf = make_text_udf(_pack_features, "binary")
    with Workspace() as workspace:
        sample = sample_labelled_docs(docs, labels, column, max_rows)
        sample = workspace.store(
            sample.withColumn("lines", features_udf("text")).drop("text")
        )
        line_counts = sample.select(
            "draw", F.length("lines") / (4 * _N_FEATURES)
        ).collect()
        remaining_lines, excluded_keys = max_lines, []
        for sample_key, n_lines in sorted(line_counts):
            if n_lines <= remaining_lines:
                remaining_lines -= n_lines
            else:
                excluded_keys.append(sample_key)
        table = (
            sample.filter(~F.col("draw").isin(excluded_keys)).toArrow().sort_by("draw")
        )
    values, bounds = unpack_binary_array(table["lines"], np.float32)
    bounds = bounds // _N_FEATURES
    features = values.reshape(-1, _N_FEATURES).astype(float)
    doc_labels = table["label"].to_numpy()
    line_labels = doc_labels[bounds_to_group_ids(bounds)]
    weights = table["weight"].to_numpy()
    good_docs, line_indices = _build_spliced_examples(
        doc_labels, bounds, np.exp(features[:, _LOG_LENGTH_INDEX])
    )
    line_indices = np.append(np.arange(len(features)), line_indices)
    bounds = counts_to_bounds(
        np.append(np.diff(bounds), np.diff(bounds)[good_docs] + 1)
    )
    weights = np.append(weights, _SPLICED_WEIGHT * weights[good_docs])
    return fit_crf(
        features[line_indices], line_labels[line_indices], bounds, weights, penalty
    )


def _build_spliced_examples(
    labels: np.ndarray, bounds: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the good documents' indices and their line indices, with one bad line added to each.

    Bad lines are sampled in proportion to length, as short lines in bad documents are often harmless.
    """
    sampling_weights = lengths * (labels[bounds_to_group_ids(bounds)] == 0)
    rng = np.random.default_rng(0)
    if not sampling_weights.any():
        return np.zeros(0, int), np.zeros(0, int)
    good_docs = np.flatnonzero(labels == 1)
    line_counts = np.diff(bounds)[good_docs]
    bad_lines = rng.choice(
        len(sampling_weights),
        len(good_docs),
        p=sampling_weights / sampling_weights.sum(),
    )
    insert_positions = counts_to_bounds(line_counts)[:-1] + rng.integers(
        line_counts + 1
    )
    return good_docs, np.insert(
        ranges(bounds[good_docs], line_counts), insert_positions, bad_lines
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores`` columns in a single scan with no shuffle.

    ``line_scores`` holds each line's probability of being good. Lines are split on line feeds and
    weighted by their UTF-8 byte length plus one. Null or empty text counts as one empty line, and
    long text is never truncated. Only ``text`` is read, so ids may be null or duplicated. Empty
    input gives empty output. Other columns pass through unless they share an output column's name.
    """

    def score_block(block: TextBlock) -> pa.StructArray:
        features, lengths, bounds = extract_line_features(block)
        line_probs = model.line_quality(features, bounds)
        score = np.add.reduceat(line_probs * lengths, bounds[:-1]) / group_sums(
            lengths, bounds
        )
        line_scores = list_array(line_probs, bounds_to_group_ids(bounds), block.size)
        return struct_array(score=np.clip(score, 0, 1), line_scores=line_scores)

    scores = make_text_udf(score_block, "score double, line_scores array<double>")(
        "text"
    )
    return docs.withColumns(
        {"score": scores["score"], "line_scores": scores["line_scores"]}
    )


def extract_line_features(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each line, and the bounds of each text's lines."""
    data = np.frombuffer(block.data, np.uint8)
    line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    lengths = np.diff(line_bounds)
    byte_classes = np.frombuffer(block.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    class_fractions = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), line_bounds))
        / lengths
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    words = TextBlock(block.data, line_bounds).lower().words()
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    line_word_keys = (
        bounds_to_group_ids(words.bounds).view(np.uint64) << 32
        | mix64(words.hashes()) >> 32
    )
    last_byte = data[np.maximum(line_bounds[1:] - 2, line_bounds[:-1])]
    features = [
        *np.sqrt(class_fractions),
        np.log(lengths),
        np.log1p(group_sums(word_lengths, words.bounds) / n_words),
        group_sums(word_lengths <= 3, words.bounds) / n_words,
        group_sums(~changes(line_word_keys), words.bounds) / n_words,
        group_sums(~changes(np.sort(line_word_keys)), words.bounds) / n_words,
        words.counts == 0,
        byte_classes[line_bounds[:-1]] == 1,
        np.isin(last_byte, list(b".!?\"'")),
    ]
    return (
        np.column_stack(features),
        lengths,
        np.searchsorted(line_bounds, block.bounds),
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> QualityModel:
    """Maximise the L2-regularised conditional likelihood of line labels, weighted by document."""
    n_features = features.shape[1]
    if not len(features):
        zeros = np.zeros((3, n_features))
        return QualityModel(zeros[0], np.ones(n_features), zeros, 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    context_features = _add_neighbour_features((features - mean) / std, bounds)
    non_first_lines = np.flatnonzero(ranges(0, np.diff(bounds)))
    weights = np.repeat(weights / weights.mean(), np.diff(bounds))
    observed_counts = np.bincount(
        2 * labels[non_first_lines - 1] + labels[non_first_lines],
        weights[non_first_lines],
        minlength=4,
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.clip(
            context_features @ params[:-5] + params[-5],
            -_MAX_EMISSION_SCORE,
            _MAX_EMISSION_SCORE,
        )
        transitions = params[-4:].reshape(2, 2)
        marginals, expected_counts, log_partition = forward_backward(
            emissions, transitions, bounds, weights
        )
        loss = (
            log_partition
            - emissions @ (weights * labels)
            - params[-4:] @ observed_counts
        )
        residuals = weights * (marginals - labels)
        gradient = np.concatenate(
            [
                residuals @ context_features,
                [residuals.sum()],
                expected_counts.ravel() - observed_counts,
            ]
        )
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    solution = minimise_lbfgs(loss_and_gradient, 3 * n_features + 5)
    return QualityModel(
        mean,
        std,
        solution[:-5].reshape(3, -1),
        solution[-5],
        solution[-4:].reshape(2, 2),
    )


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    bounds: np.ndarray,
    weights: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's P(good), the expected transition counts and the log partition function.

    ``emissions`` holds each line's score for the good label; the bad label scores 0. ``weights``
    scales each line's contribution to the transition counts and the log partition function.
    """
    counts = np.diff(bounds)
    n_before = ranges(0, counts)
    n_after = np.repeat(counts, counts) - n_before - 1
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE))
    # potentials[a, b, i] is the potential of label b on line i given previous label a.
    potentials = np.where(n_before > 0, np.exp(transitions)[:, :, None], 1.0)
    potentials[:, 1] *= odds

    forward = _prefix_matrix_products(potentials, n_before)[0]
    forward /= forward.sum(axis=0)
    suffix_products = _prefix_matrix_products(
        potentials.transpose(1, 0, 2)[..., ::-1], n_after[::-1]
    )[..., ::-1]
    backward = np.where(
        n_after > 0, np.roll(suffix_products.sum(axis=0), -1, axis=1), 1.0
    )

    forward_potentials = np.roll(forward, 1, axis=1)[:, None] * potentials
    pair_marginals = forward_potentials * backward
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    log_partition = (weights * np.log(forward_potentials.sum(axis=(0, 1)))).sum()
    return (
        pair_marginals[:, 1].sum(axis=0),
        pair_marginals @ (weights * (n_before > 0)),
        log_partition,
    )


def _prefix_matrix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute normalised prefix products of the per-line 2x2 matrices within each document.

    The range covered by each product doubles on every pass, so long documents need few passes.
    """
    products = matrices / matrices.sum(axis=(0, 1))
    stride = 1
    line_indices = np.flatnonzero(positions)
    while len(line_indices):
        left = products.take(line_indices - stride, axis=2)
        right = products.take(line_indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[..., line_indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        line_indices = line_indices[positions[line_indices] >= stride]
    return products


def _add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate previous, current and next line features, zero-padded at document boundaries."""
    previous = np.roll(features, 1, axis=0)
    following = np.roll(features, -1, axis=0)
    previous[bounds[:-1]] = following[bounds[1:] - 1] = 0
    return np.hstack([previous, features, following])


def _pack_features(block: TextBlock) -> pa.Array:
    features, _, bounds = extract_line_features(block)
    return pack_binary_array(features.astype(np.float32), bounds * _N_FEATURES)
