"""Toxicity classification by compression distance, with one zstandard dictionary per class.

Each text is split into short word windows, and each window is compressed with both the non-toxic
and the toxic dictionary. A window's gain is the number of bytes saved by the toxic dictionary. A
calibration model converts the window counts at each gain threshold, and the maximum gains over runs
of consecutive windows, into a probability.

Toxic text consists mostly of non-toxic words, so frequency-based training produces nearly identical
dictionaries whose random differences outweigh the signal. These dictionaries are trained
contrastively instead: besides a shared set of common words, each holds the byte n-grams that are
far more frequent in its own class than in the other.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from springshed.llm.arrays import (
    counts_to_bounds,
    group_sums,
    bounds_to_group_ids,
    pack_binary_array,
    ranges,
    struct_array,
    unpack_binary_array,
)
from springshed.llm.tables import Workspace
from springshed.llm.text import (
    ALNUM_WORD_PATTERN,
    TextBlock,
    lower_ascii,
    make_text_udf,
)
from springshed.llm.training import sample_labelled_docs, minimise_lbfgs, sigmoid

WINDOW_WORDS = 16

# Thresholds on bytes saved per window. Calibration learns the weights for each one.
GAIN_THRESHOLDS = (1, 2, 3, 4, 6, 8)

# Run lengths, in windows. Runs detect a toxic passage regardless of document length.
RUN_WINDOWS = (1, 8, 32)
_N_COUNTS = 1 + len(GAIN_THRESHOLDS)

# Calibration augmentation: non-toxic documents added to a diluted copy, and its relative weight.
_DILUTION_FACTORS = (2, 4, 8, 16, 32, 64)
_DILUTED_WEIGHT = 0.5

# The length of dictionary n-grams, and the minimum match length. Words are padded with two spaces
# on each side, so even a three-letter word forms a complete n-gram.
_SEQUENCE_BYTES = 7
_SEPARATOR = b"  "

_N_COMMON_WORDS = 128
_MAX_SEQUENCES = 8192

# To be selected for a class, an n-gram needs this frequency ratio over the other class, this share
# of the class's documents, and this log-likelihood ratio against equal frequency in both classes.
_MIN_CONTRAST = 20
_MIN_SUPPORT = 0.01
_MIN_EVIDENCE = 8

# Compressible padding for every window. Without it, zstandard stores short windows uncompressed.
_TRAILING_PADDING = bytes(24)


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic compression dictionaries, and the calibration weights."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, column: str = "toxic", max_rows: int = 3000
) -> ToxicityModel:
    """Train on documents whose ``column`` in ``labels`` is 1 (toxic) or 0 (non-toxic).

    Samples at most ``max_rows`` whole documents per label. Texts stay on the executors; only the
    dictionaries and one row of window counts per document are collected to the driver. If there are
    no labelled documents, the model scores everything 0.5.
    """
    with Workspace() as workspace:
        sample = workspace.store(sample_labelled_docs(docs, labels, column, max_rows))
        word_counts = workspace.store(_count_words_by_label(sample))
        n_docs = dict(sample.groupBy("label").count().collect())
        non_toxic, toxic = _train_dictionaries(
            word_counts, [n_docs.get(label, 0) for label in (0, 1)]
        )

        def pack_window_counts(block: TextBlock) -> pa.Array:
            counts = compute_window_counts(block, non_toxic, toxic)
            return pack_binary_array(
                counts, np.arange(block.size + 1) * counts.shape[1]
            )

        counts = make_text_udf(pack_window_counts, "binary")("text").alias("counts")
        table = (
            sample.select("draw", "label", "weight", counts).toArrow().sort_by("draw")
        )
    counts = unpack_binary_array(table["counts"], np.int64)[0].reshape(
        -1, _N_COUNTS + len(RUN_WINDOWS)
    )
    weights = _calibrate(counts, table["label"].to_numpy(), table["weight"].to_numpy())
    return ToxicityModel(non_toxic, toxic, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``n_windows`` and ``n_gaining`` columns, without a shuffle.

    ``score`` is the probability that the text is toxic, and ``n_gaining`` counts the windows that
    the toxic dictionary compresses better. Null or empty texts are scored as having zero windows,
    and long texts are never truncated. Only the text is read, so ids may be null or duplicated.
    Empty input gives empty output. Existing columns with these three names are overwritten; all
    others pass through.
    """

    def score_block(block: TextBlock) -> pa.StructArray:
        counts = compute_window_counts(block, model.ordinary, model.toxic)
        score = sigmoid(_extract_features(counts) @ model.weights)
        return struct_array(score=score, n_windows=counts[:, 0], n_gaining=counts[:, 1])

    scored = make_text_udf(
        score_block, "score double, n_windows bigint, n_gaining bigint"
    )("text")
    return docs.withColumns(
        {name: scored[name] for name in ("score", "n_windows", "n_gaining")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows scoring below ``threshold``, leaving their columns unchanged.

    A model trained without any labels drops nothing.
    """
    if not model.weights.any():
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(rows, model).filter(F.col("score") < threshold).select("row.*")
    )


def compute_window_counts(
    block: TextBlock, non_toxic: bytes, toxic: bytes
) -> np.ndarray:
    """Return each text's window count, counts at each gain threshold, and maximum run gains."""
    words = block.lower().words(ALNUM_WORD_PATTERN)
    joined, offsets = words.joined()
    text = _SEPARATOR + joined.replace(b" ", _SEPARATOR)
    offsets += np.arange(len(offsets))
    n_windows = -(-words.counts // WINDOW_WORDS)
    starts = np.repeat(words.bounds[:-1], n_windows) + WINDOW_WORDS * ranges(
        0, n_windows
    )
    ends = np.minimum(starts + WINDOW_WORDS, np.repeat(words.bounds[1:], n_windows))
    spans = zip(offsets[starts].tolist(), (offsets[ends] + len(_SEPARATOR)).tolist())
    windows = [text[start:end] + _TRAILING_PADDING for start, end in spans]
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(map(len, map(_make_compressor(content), windows)), np.int64)
        for content in (non_toxic, toxic)
    )
    gains = non_toxic_sizes - toxic_sizes
    bounds = counts_to_bounds(n_windows)
    threshold_counts = [
        group_sums(gains >= threshold, bounds) for threshold in GAIN_THRESHOLDS
    ]
    prefix_sums = counts_to_bounds(np.maximum(gains, 0))
    text_ids = bounds_to_group_ids(bounds)
    max_run_gains = np.zeros((len(RUN_WINDOWS), block.size), np.int64)
    for max_gains, run_length in zip(max_run_gains, RUN_WINDOWS):
        run_ends = np.minimum(np.arange(len(gains)) + run_length, bounds[text_ids + 1])
        np.maximum.at(max_gains, text_ids, prefix_sums[run_ends] - prefix_sums[:-1])
    return np.column_stack([n_windows, *threshold_counts, *max_run_gains])


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # These parameters disable entropy coding of literals, so only dictionary matches change sizes.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_SEQUENCE_BYTES,
        window_log=17,
        hash_log=17,
        chain_log=6,
        search_log=1,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Return each ``word`` with the ``counts`` of non-toxic and toxic documents containing it.

    Occurrences are deduplicated by label, word and adjacent words, keeping the first document, so
    duplicate documents and shared passages do not inflate the counts.
    """
    words = F.regexp_extract_all(lower_ascii("text"), F.lit(ALNUM_WORD_PATTERN), 0)
    occurrences = sample.select("label", "draw", words.alias("words")).selectExpr(
        "label",
        "draw",
        """inline(transform(words, (word, i) -> named_struct(
               'word', word, 'neighbours', hash(get(words, i - 1), get(words, i + 1)))))""",
    )
    deduped = occurrences.groupBy("label", "word", "neighbours").agg(
        F.min("draw").alias("draw")
    )
    docs_by_word = deduped.select("label", "word", "draw").distinct().groupBy("word")
    return docs_by_word.agg(
        F.expr("array(count_if(label = 0), count_if(label = 1)) AS counts")
    )


def _train_dictionaries(word_counts: DataFrame, n_docs: Sequence[int]) -> list[bytes]:
    """Build one dictionary per label: the common words, then its discriminative n-grams."""
    totals = word_counts.selectExpr("sum(counts[0])", "sum(counts[1])").first()
    common = word_counts.orderBy(F.array_min("counts").desc(), "word").limit(
        _N_COMMON_WORDS
    )
    prefix = _SEPARATOR.join(
        row.word.encode() for row in common.collect() if min(row.counts)
    )
    padded = word_counts.select(
        "counts", F.expr("binary(concat('  ', word, '  ')) AS padded")
    )
    ngrams_sql = f"""array_distinct(transform(sequence(1, length(padded) - {_SEQUENCE_BYTES - 1}),
                                         start -> substring(padded, start, {_SEQUENCE_BYTES})))"""
    ngram_counts = (
        padded.filter(F.length("padded") >= _SEQUENCE_BYTES)
        .withColumn("sequence", F.explode(F.expr(ngrams_sql)))
        .groupBy("sequence")
        .agg(F.expr("array(sum(counts[0]), sum(counts[1])) AS counts"))
    )

    def select_ngrams(label: int) -> list[bytes]:
        if not all(totals):
            return []
        count = F.col("counts")[label]
        other_count = F.col("counts")[1 - label]
        prior = totals[label] / sum(totals)
        llr = count * F.log(count / (count + other_count) / prior)
        llr += F.coalesce(
            other_count * F.log(other_count / (count + other_count) / (1 - prior)),
            F.lit(0),
        )
        candidates = ngram_counts.filter(
            (count >= _MIN_SUPPORT * n_docs[label])
            & (count / prior >= _MIN_CONTRAST * other_count / (1 - prior))
            & (llr >= _MIN_EVIDENCE)
        )
        top_ngrams = candidates.orderBy(llr.desc(), "sequence").limit(_MAX_SEQUENCES)
        return [bytes(row.sequence) for row in top_ngrams.collect()]

    segments = [
        b"\1".join(_merge_overlapping_sequences(select_ngrams(label)))
        for label in (0, 1)
    ]
    # Pad to equal length so that a match in the shared prefix costs the same in both dictionaries.
    width = max(map(len, segments)) + 16
    return [prefix + b"\1" + content.ljust(width, b"\1") for content in segments]


def _merge_overlapping_sequences(ngrams: Sequence[bytes]) -> list[bytes]:
    """Chain n-grams that overlap in all but one byte into segments, using each n-gram once."""
    suffixes = {ngram[1:] for ngram in ngrams}
    unused_by_prefix = defaultdict(list)
    for ngram in ngrams:
        unused_by_prefix[ngram[:-1]].append(ngram)
    segments = []
    for segment in sorted(ngrams, key=lambda ngram: ngram[:-1] in suffixes):
        if segment in unused_by_prefix[segment[:-1]]:
            unused_by_prefix[segment[:-1]].remove(segment)
            while successors := unused_by_prefix[segment[1 - _SEQUENCE_BYTES :]]:
                segment += successors.pop(0)[-1:]
            segments.append(segment)
    return segments


def _extract_features(counts: np.ndarray) -> np.ndarray:
    """Build features: window density and count per threshold, run gains, length and a bias."""
    n_windows, threshold_counts, run_gains = np.hsplit(counts, [1, _N_COUNTS])
    density = 4 * np.sqrt(threshold_counts / (n_windows + 2))
    bias = np.full(n_windows.shape, 4)
    return np.hstack(
        [
            density,
            np.log1p(threshold_counts),
            np.sqrt(run_gains),
            np.log1p(n_windows),
            bias,
        ]
    )


def _dilute_counts(counts: np.ndarray, non_toxic_counts: np.ndarray) -> np.ndarray:
    """Return the counts that each text would have with several non-toxic texts appended."""
    n_added = np.resize(_DILUTION_FACTORS, len(counts))
    added = non_toxic_counts[np.arange(n_added.sum()) % len(non_toxic_counts)]
    offsets = counts_to_bounds(n_added)[:-1]
    sums = counts + np.add.reduceat(added, offsets)
    maxima = np.maximum(counts, np.maximum.reduceat(added, offsets))
    return np.hstack([sums[:, :_N_COUNTS], maxima[:, _N_COUNTS:]])


def _calibrate(
    counts: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, with sample weights that restore the true class balance.

    Labelled texts tend to be either entirely toxic or entirely non-toxic. Augmenting with diluted
    copies teaches the model that surrounding non-toxic text does not change the label.
    """
    if (labels == 0).any():
        counts = np.vstack([counts, _dilute_counts(counts, counts[labels == 0])])
        labels, weights = np.tile(labels, 2), np.append(
            weights, _DILUTED_WEIGHT * weights
        )
    features = _extract_features(counts)
    l2_penalty = 0.1
    weights = weights * len(weights) / max(weights.sum(), 1)

    def loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefs
        log_loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        gradient = (weights * (sigmoid(log_odds) - labels)) @ features
        return (
            log_loss + l2_penalty * (coefs @ coefs) / 2,
            gradient + l2_penalty * coefs,
        )

    return minimise_lbfgs(loss, features.shape[1])
