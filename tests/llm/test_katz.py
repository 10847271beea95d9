"""Test the Katz backoff model against a dictionary-based reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from springshed.llm import ngram_tables, queries, vocabulary
from springshed.llm.katz import (
    good_turing_discounts,
    load_katz,
    save_katz,
    score_katz,
    train_katz,
)
from springshed.llm.vocabulary import encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    spaced_words,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df

START, END, UNKNOWN = "<s>", "</s>", "<unk>"


class ReferenceKatzModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.after[context[start:]][token] += 1
        self.after = dict(self.after)
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            counts_of_counts[len(context)].update(counts.values())
        self.losses = [
            good_turing_discounts(histogram, 5) for histogram in counts_of_counts
        ]
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + spaced_words(text, lower=True) + [END]
        ngrams = zip(*(tokens[shift:] for shift in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def distribution(self, context: tuple) -> dict:
        backoff_probs = self.distribution(context[1:]) if context else {UNKNOWN: 1.0}
        if context not in self.after:
            return backoff_probs
        counts = self.after[context]
        discounts = self.losses[len(context)]
        discounted_counts = {
            token: n - discounts[min(n, len(discounts) - 1)]
            for token, n in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        unseen_probs = {
            token: p for token, p in backoff_probs.items() if token not in counts
        }
        backoff_weight = (1 - sum(discounted_counts.values()) / total) / sum(
            unseen_probs.values()
        )
        return {t: p * backoff_weight for t, p in unseen_probs.items()} | {
            t: n / total for t, n in discounted_counts.items()
        }

    def scores(self, text: str | None) -> tuple:
        ngrams = self.events(text)
        unigram_counts = self.after[()]
        base_score = sum(
            log10(
                (unigram_counts[t] + 1)
                / (unigram_counts.total() + len(unigram_counts) + 1)
            )
            for _, t in ngrams
        )
        score = sum(
            log10(self.distribution(h)[t if t in unigram_counts else UNKNOWN])
            for h, t in ngrams
        )
        return (
            len(ngrams),
            sum(token in unigram_counts for _, token in ngrams),
            base_score,
            score,
        )


def skewed_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"W{rank}" for rank in range(900)]
    weights = [1 / (rank + 1) for rank in range(900)]
    return [" ".join(rng.choices(words, weights, k=i % 40)) for i in range(count)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(vocabulary, "BLOCK_TOKENS", 500)
    texts = (
        skewed_texts(order, 120)
        + EDGE_CASE_TEXTS * 2
        + ["always together"] * 12
        + ["always apart"]
    )
    is_train = (F.col("doc_id") % 4 != 0) & (F.col("doc_id") < len(texts) - 1)
    corpus = encode(
        with_conflicting_columns(documents(spark, texts), ["learn", "block", "score"]),
        is_train,
    )
    reference = ReferenceKatzModel(
        [text for i, text in enumerate(texts[:-1]) if i % 4], order
    )
    actual = collect_sorted_by_id(score_katz(corpus, train_katz(corpus, order)))
    assert [row[1:] for row in actual] == [
        pytest.approx(reference.scores(text)) for text in texts
    ]


def test_saved_model_scores_new_documents_with_limited_fan_out(
    spark, monkeypatch, target
):
    monkeypatch.setattr(ngram_tables, "MAX_FAN_OUT", 2)
    train_texts = skewed_texts(7, 60)
    texts = [*skewed_texts(8, 30), None, make_multi_block_text()]
    save_katz(train_katz(encode(documents(spark, train_texts))), target)
    model = load_katz(spark, target)
    monkeypatch.setattr(ngram_tables, "SHARD_TOKENS", 4000)
    rows = [(None, texts[3]), (0, texts[0]), *enumerate(texts)]
    corpus = encode(
        make_df(spark, "doc_id bigint, text string", rows), vocabulary=model.vocabulary
    )
    reference = ReferenceKatzModel(train_texts, 2)
    actual = collect_sorted_by_id(score_katz(corpus, model))
    assert [row[1:] for row in actual] == [
        pytest.approx(reference.scores(text)) for _, text in rows
    ]


def test_discounts_match_good_turing_and_sum_to_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(counts_of_counts, 5)
    assert 1 - discounts[1] == pytest.approx((2 * 300 / 1000 - 0.216) / (1 - 0.216))
    assert sum(
        discounts[count] * counts_of_counts[count] for count in counts_of_counts
    ) == pytest.approx(1000)
    assert len(good_turing_discounts(counts_of_counts | {6: 90}, 5)) == 6
    assert good_turing_discounts({2: 5}, 2).tolist() == [0, 0.5, 0.5, 0]


def test_handles_empty_corpus_and_empty_training_set(spark):
    corpus = encode(documents(spark, []))
    assert score_katz(corpus, train_katz(corpus)).collect() == []
    corpus = encode(documents(spark, ["a b"]), learn=False)
    assert score_katz(corpus, train_katz(corpus)).collect() == [(0, 3, 0, 0.0, 0.0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    rows = queries.language_model_scores(spark, small).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_blocks_have_contiguous_ids_and_are_partitioned_evenly(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "GROUPS_PER_TASK", 2)
    blocks_df = encode(documents(spark, skewed_texts(5, 200)).repartition(20)).blocks
    assert sorted(row.block for row in blocks_df.select("block").collect()) == list(
        range(20)
    )

    def get_partition_ids(left, right):
        return pa.table({"task": [TaskContext.get().partitionId()] * len(right)})

    left, right = (
        ngram_tables.group_round_robin(blocks_df, "block", 20) for _ in range(2)
    )
    tasks_df = left.cogroup(right).applyInArrow(get_partition_ids, "task bigint")
    assert sorted(row.task for row in tasks_df.collect()) == sorted([*range(10)] * 2)
    assert "hashpartitioning" not in get_executed_plan(tasks_df)
