"""An n-gram language model with Good-Turing discounting and Katz backoff.

An n-gram seen ``r`` times gets a discounted count, which is less than ``r`` when ``r`` is small.
The probability mass reserved by discounting is redistributed to words never seen after that
context, in proportion to their probability under the next lower order::

    P(w | h) = discounted(count(h w)) / count(h)    if count(h w) > 0
             = backoff(h) * P(w | h without its first word)    otherwise

``backoff(h)`` normalises the probabilities after ``h`` to sum to exactly 1. At the unigram level,
the reserved mass is the probability of an unknown word. A context whose counts are all too large to
be discounted gets one pseudocount, so that no word has zero probability.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from springshed.llm.arrays import counts_to_bounds, decompress_binary_array, group_sums
from springshed.llm.ngram_tables import (
    ENTRIES_SCHEMA,
    SHARD_TOKENS,
    NgramLayout,
    NgramTable,
    lookup_ngrams,
    map_rows,
    sum_shards,
)
from springshed.llm.tables import store_result
from springshed.llm.vocabulary import (
    UNKNOWN_TOKEN,
    EncodedCorpus,
    Vocabulary,
    WordCounts,
)

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "counts array<bigint>, sizes array<bigint>, discounts array<array<double>>, n_shards int"


@dataclass(frozen=True)
class KatzModel:
    """A trained model. Its tables live in the shared directory until persisted by :func:`save_katz`.

    ``discounts[n - 1][r]`` is the amount subtracted from a count of ``r`` at order ``n``; the last
    entry, 0, applies to all larger counts. For each order from 2 up, ``tables`` holds the n-gram
    counts followed by the total count and backoff weight of each context.
    """

    vocabulary: Vocabulary
    discounts: tuple[np.ndarray, ...]
    tables: tuple[NgramTable, ...] = ()

    @property
    def order(self) -> int:
        return len(self.discounts)


def train_katz(
    corpus: EncodedCorpus, order: int = 2, max_discounted: int = 5
) -> KatzModel:
    """Train a model on all n-grams in the corpus's training documents, without pruning.

    Counts above ``max_discounted`` are considered reliable and are not discounted. Duplicate rows
    are counted each time. With no training documents, every token is unknown and has probability 1.
    """
    word_counts = corpus.vocabulary.counts
    count_of_counts = dict(zip(word_counts.counts.tolist(), word_counts.sizes.tolist()))
    model = KatzModel(
        corpus.vocabulary, (good_turing_discounts(count_of_counts, max_discounted),)
    )
    parallelism = corpus.blocks.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(corpus.n_tokens / SHARD_TOKENS), parallelism)
    while model.order < order:
        count_layout, context_layout = _build_layouts(
            model.order + 1, word_counts, n_shards
        )
        counts = _count_ngrams(corpus, count_layout)
        discounts = good_turing_discounts(
            _count_of_counts(counts, max_discounted + 1), max_discounted
        )
        tables = (
            *model.tables,
            counts,
            _compute_backoff_weights(counts, discounts, model, context_layout),
        )
        model = KatzModel(model.vocabulary, (*model.discounts, discounts), tables)
    return model


def score_katz(corpus: EncodedCorpus, model: KatzModel) -> DataFrame:
    """Score a corpus that was encoded with the model's vocabulary.

    Returns one row per encoded row, regardless of its id, with ``doc_id``, ``n_tokens``,
    ``n_known``, the log10 probability ``score``, and ``base_score``, a unigram baseline with
    add-one smoothing. Null or empty text has a single end-of-text token.
    """
    if corpus.vocabulary is not model.vocabulary:
        raise ValueError("encode the documents with the model's vocabulary")
    word_counts = model.vocabulary.counts
    order = model.order
    baseline_log_probs = np.log10(
        (word_counts.counts + 1) / (word_counts.n_tokens + word_counts.n_distinct + 1)
    )

    def score_documents(
        block: pa.Table, ngrams: np.ndarray, probabilities: np.ndarray
    ) -> pa.Table:
        tokens = ngrams[:, -1]
        bounds = counts_to_bounds(_doc_lengths(block))
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": np.diff(bounds),
                "n_known": group_sums(tokens != UNKNOWN_TOKEN, bounds),
                "base_score": np.add.reduceat(
                    baseline_log_probs[word_counts.class_of(tokens)], bounds[:-1]
                ),
                "score": np.add.reduceat(np.log10(probabilities), bounds[:-1]),
            }
        )

    return _evaluate(
        model,
        corpus.blocks,
        corpus.n_tokens,
        lambda block: _extract_ngrams(block, order, word_counts),
        score_documents,
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
    )


def save_katz(model: KatzModel, path: str) -> None:
    """Write a model to a new directory as Parquet."""
    model.vocabulary.table.write.parquet(f"{path}/vocabulary")
    for i, table in enumerate(model.tables):
        table.rows.write.parquet(f"{path}/table_{i}")
    counts, sizes = (values.tolist() for values in model.vocabulary.counts)
    n_shards = model.tables[0].layout.n_shards if model.tables else 0
    summary = (
        counts,
        sizes,
        [discounts.tolist() for discounts in model.discounts],
        n_shards,
    )
    spark = model.vocabulary.table.sparkSession
    spark.createDataFrame([summary], _SUMMARY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/summary"
    )


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model written by :func:`save_katz`."""
    counts, sizes, discounts, n_shards = spark.read.parquet(f"{path}/summary").first()
    word_counts = WordCounts(np.array(counts), np.array(sizes))
    layouts = [
        layout
        for n in range(2, len(discounts) + 1)
        for layout in _build_layouts(n, word_counts, n_shards)
    ]
    tables = tuple(
        NgramTable(spark.read.parquet(f"{path}/table_{i}"), layout)
        for i, layout in enumerate(layouts)
    )
    vocabulary = Vocabulary(spark.read.parquet(f"{path}/vocabulary"), word_counts)
    return KatzModel(vocabulary, tuple(map(np.array, discounts)), tables)


def good_turing_discounts(
    count_of_counts: dict[int, int], max_discounted: int
) -> np.ndarray:
    """Return discounts indexed by count, given the number of n-grams with each count (Katz 1987).

    If the frequencies are too irregular to give discount ratios strictly between 0 and 1, the
    cutoff is lowered. If no cutoff works, fall back to an absolute discount of 0.5 on small counts.
    """
    for cutoff in range(max_discounted, 1, -1):
        counts = np.arange(1, cutoff + 2)
        mass = counts * np.array([count_of_counts.get(count, 0) for count in counts])
        if mass.all() and mass[-1] < mass[0]:
            discount_ratios = (1 - mass[1:] / mass[:-1]) / (1 - mass[-1] / mass[0])
            if ((discount_ratios > 0) & (discount_ratios < 1)).all():
                return np.pad(counts[:-1] * discount_ratios, 1)
    log.warning(
        "counts are too irregular for Good-Turing discounts; each small one loses a half"
    )
    return np.pad(np.full(max_discounted, 0.5), 1)


def _build_layouts(
    order: int, word_counts: WordCounts, n_shards: int
) -> tuple[NgramLayout, NgramLayout]:
    """Return the layouts of the count table and the context table for an n-gram order."""
    count_layout = NgramLayout(order, word_counts.dtype, n_shards, np.int64, n_values=1)
    return count_layout, NgramLayout(
        order - 1, word_counts.dtype, n_shards, np.float64, n_values=2
    )


def _count_ngrams(corpus: EncodedCorpus, layout: NgramLayout) -> NgramTable:
    word_counts = corpus.vocabulary.counts

    def count_block(block: pa.Table) -> pa.Table:
        is_training = np.repeat(
            block["learn"][0].values.to_numpy(False), _doc_lengths(block)
        )
        keys = layout.keys(_extract_ngrams(block, layout.order, word_counts))[
            is_training
        ]
        return layout.entries(keys, np.ones((len(keys), 1), np.int64))

    counts = sum_shards(map_rows(corpus.blocks, count_block, ENTRIES_SCHEMA), layout)
    return NgramTable(store_result(counts), layout)


def _count_of_counts(counts: NgramTable, max_count: int) -> dict[int, int]:
    """Return the number of n-grams with each count up to ``max_count``."""
    layout = counts.layout

    def build_histogram(shard: pa.Table) -> pa.Table:
        histogram = np.bincount(
            np.minimum(layout.read_values(shard).ravel(), max_count + 1)
        )[: max_count + 1]
        return pa.table({"count": np.arange(len(histogram)), "size": histogram})

    histograms = map_rows(
        counts.rows.select("values"), build_histogram, "count bigint, size bigint"
    )
    return dict(histograms.groupBy("count").sum("size").collect())


def _compute_backoff_weights(
    counts: NgramTable,
    discounts: np.ndarray,
    lower_model: KatzModel,
    context_layout: NgramLayout,
) -> NgramTable:
    """Compute each context's total count and backoff weight by aggregating its observed n-grams."""
    layout = counts.layout
    sum_layout = replace(context_layout, n_values=3)

    def read_ngrams(shard: pa.Table) -> np.ndarray:
        return layout.ngrams(layout.read_keys(shard))

    def key_by_context(
        shard: pa.Table, _: np.ndarray, lower_probabilities: np.ndarray
    ) -> pa.Table:
        count = layout.read_values(shard).ravel()
        values = np.column_stack(
            [count, discounts.take(count, mode="clip"), lower_probabilities]
        )
        return sum_layout.entries(sum_layout.keys(read_ngrams(shard)[:, :-1]), values)

    def compute_weights(sums: np.ndarray) -> np.ndarray:
        total, reserved_mass = _reserve_backoff_mass(sums[:, 0], sums[:, 1])
        lower_unseen_mass = np.maximum(1 - sums[:, 2], np.finfo(float).eps)
        return np.column_stack([total, reserved_mass / total / lower_unseen_mass])

    shards = counts.rows.withColumnRenamed("shard", "block")
    n_tokens = lower_model.vocabulary.counts.n_tokens
    sums = _evaluate(
        lower_model,
        shards,
        n_tokens,
        lambda shard: read_ngrams(shard)[:, 1:],
        key_by_context,
        ENTRIES_SCHEMA,
    )
    return NgramTable(
        store_result(sum_shards(sums, sum_layout, compute_weights)), context_layout
    )


def _evaluate(
    model: KatzModel,
    blocks: DataFrame,
    n_tokens: int,
    get_ngrams: Callable[[pa.Table], np.ndarray],
    finalize: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``finalize`` with each block, its n-grams and the probability of each n-gram's last token."""
    word_counts = model.vocabulary.counts
    discounts = model.discounts
    orders = range(2, model.order + 1)

    def build_lookup_keys(block: pa.Table) -> list[np.ndarray]:
        ngrams = get_ngrams(block)
        return [keys for n in orders for keys in (ngrams[:, -n:], ngrams[:, -n:-1])]

    def evaluate_block(block: pa.Table, lookup_results: list[np.ndarray]) -> pa.Table:
        ngrams = get_ngrams(block)
        return finalize(
            block,
            ngrams,
            _backoff_probabilities(
                ngrams[:, -1], lookup_results, discounts, word_counts
            ),
        )

    return lookup_ngrams(
        blocks, n_tokens, model.tables, build_lookup_keys, evaluate_block, schema
    )


def _backoff_probabilities(
    tokens: np.ndarray,
    lookup_results: Sequence[np.ndarray],
    discounts: Sequence[np.ndarray],
    word_counts: WordCounts,
) -> np.ndarray:
    """Recursively compute each token's probability from its n-gram and context lookup results."""
    if not lookup_results:
        unigram_discounts = discounts[0].take(word_counts.counts, mode="clip")
        total, reserved_mass = _reserve_backoff_mass(
            word_counts.n_tokens, unigram_discounts @ word_counts.sizes
        )
        discounted_counts = np.where(
            word_counts.counts > 0,
            word_counts.counts - unigram_discounts,
            reserved_mass,
        )
        return (discounted_counts / total)[word_counts.class_of(tokens)]
    count, (total, backoff) = lookup_results[-2].ravel(), lookup_results[-1].T
    probabilities = _backoff_probabilities(
        tokens, lookup_results[:-2], discounts[:-1], word_counts
    )
    np.multiply(probabilities, backoff, out=probabilities, where=total > 0)
    discounted_counts = count - discounts[-1].take(count, mode="clip")
    return np.divide(discounted_counts, total, out=probabilities, where=count > 0)


def _reserve_backoff_mass(
    total: np.ndarray, reserved_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)


def _doc_lengths(block: pa.Table) -> np.ndarray:
    return block["lengths"][0].values.to_numpy()


def _extract_ngrams(block: pa.Table, order: int, word_counts: WordCounts) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each document with start tokens."""
    columns = [decompress_binary_array(block["tokens"], word_counts.dtype)[0]]
    doc_starts = counts_to_bounds(_doc_lengths(block))[:-1]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_starts] = word_counts.start
    return np.column_stack(columns)
