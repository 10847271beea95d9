"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest

from springshed.llm import queries, substring_dedup
from springshed.llm.de_bruijn import compact_unitigs
from springshed.llm.substring_dedup import remove_repeated_passages
from springshed.llm.text import TextBlock
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_corpus_sql,
    documents,
    random_words,
    spaced_words,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def reference_substring_dedup(texts: list, window: int) -> list[list[bytes]]:
    seen, results = set(), []
    for words in map(spaced_words, texts):
        ngrams = [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        results.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(ngrams)
    return results


@pytest.mark.parametrize("window", [4, 50])
def test_removes_exactly_the_duplicate_windows(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "_SPANS_PER_ROW", 3)
    rng = random.Random(window)
    passage = random_words(0, 6 * window)

    def sample_excerpt() -> list[str]:
        start = rng.randrange(4 * window)
        return passage[start : start + rng.choice([window - 1, window, 2 * window])]

    texts = [
        rng.choice(" \n\t").join(
            sample_excerpt() + random_words(i, i % 3) + sample_excerpt()
        )
        for i in range(1, 40)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(5)]
    texts += [
        "la " * 200,
        "la " * 60 + "di",
        "do re " * 90,
        "re do " * 40,
        texts[0].upper(),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[7]] * 20,
        make_multi_block_text(),
        "new " + make_multi_block_text()[5000:9000],
    ]
    actual = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), window)
    )
    expected = reference_substring_dedup(texts, window)
    assert [spaced_words(row.text) for row in actual] == expected
    for row, text, retained_words in zip(actual, texts, expected):
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(spaced_words(text)),
            len(retained_words),
        )
        assert row.n_removed or row.text == text
        for start, end, source_id, source_start in row.spans:
            source_words = spaced_words(texts[source_id])[
                source_start : source_start + end - start
            ]
            assert (
                source_id < row.doc_id and spaced_words(text)[start:end] == source_words
            )


def test_unitigs_end_at_branches_and_source_changes(spark):
    # Nodes 1 to 5 form a path in document 0. Document 7 branches at node 3 and continues from node 5.
    edges = [(1, 2, 1, 0, 0), (2, 3, 4, 0, 1), (3, 4, 1, 0, 5), (4, 5, 1, 0, 6)]
    edges += [(3, 8, 1, 7, 2), (8, 9, 1, 7, 3), (5, 6, 1, 7, 20)]
    schema = "head bigint, tail bigint, length int, source_id bigint, source_start int"
    actual = {
        row[:2]: row.unitig
        for row in compact_unitigs(make_df(spark, schema, edges)).collect()
    }
    assert actual == {
        (1, 2): 0,
        (2, 3): 0,
        (3, 4): 5,
        (4, 5): 5,
        (3, 8): 2,
        (8, 9): 2,
        (5, 6): 20,
    }


def test_keeps_span_when_source_digest_does_not_match():
    candidate_span = {
        "start": 0,
        "end": 2,
        "source_id": 0,
        "source_start": 0,
        "digest": bytes(32),
    }
    result = substring_dedup._verify_and_remove_spans(
        TextBlock.of(pa.array(["a b"])), pa.array([[candidate_span]])
    )
    assert result.to_pylist() == [
        {"text": None, "n_words": 2, "n_removed": 0, "spans": []}
    ]


def test_handles_whitespace_null_and_duplicate_ids_and_column_conflicts(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a"),
        (2, "x\ta  b\nc y\n z"),
        (None, "a b c"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["claims", "spans"]
    )
    actual = collect_sorted_by_id(remove_repeated_passages(docs, window=3))
    assert [(row.doc_id, row.text, row.claims, row.spans) for row in actual] == [
        (None, "a b c", "mine", []),
        (1, "a b c", "mine", []),
        (2, "x\ty\n z", "mine", [(1, 4, 1, 0)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_equivalent_sql(spark, small):
    expected = run_corpus_sql(small, queries.equivalent_sql(queries.substring_dedup))
    assert_same_rows(queries.substring_dedup(spark, small), expected)
