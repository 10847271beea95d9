"""Test benchmark decontamination against a brute-force n-gram search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from springshed.errors import DataError
from springshed.llm import queries
from springshed.llm.arrays import counts_to_bounds
from springshed.llm.decontamination import (
    build_benchmark_automaton,
    drop_contaminated,
    find_contamination,
)
from springshed.llm.word_automaton import WordAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_corpus_sql,
    documents,
    random_words,
    plain_words,
    random_text,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_ITEMS = [
    (1, "Who wrote the fourth letter of the set?", "Ünï çode"),
    (10, "the fourth letter of the year", None),
    (9, "la la la la la", ""),
    (9, "X", "?!"),
    (None, "nameless item", None),
]
BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"


def find_benchmark_matches(text: str | None, window: int) -> tuple[set[int], list[str]]:
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for field_words in filter(None, map(plain_words, fields)):
            width = min(window, len(field_words))
            ngrams = [
                field_words[i : i + width] for i in range(len(field_words) - width + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + width] in ngrams
            ):
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return matched_positions, sorted(matched_ids - {"None"})


def test_reports_hit_counts_item_ids_and_offsets(spark):
    rng = random.Random(0)
    phrases = [
        "WHO wrote",
        "the fourth",
        "letter-of",
        "the set",
        "the year",
        "la la",
        "é😀",
        "box",
    ]
    texts = [", ".join(rng.choices(phrases, k=12)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "la la",
        "la la",
        "a Nameless_item",
        make_multi_block_text() + " Ünï  çODE",
    ]
    texts += ["😀 Who wrote the fourth letter of the year?"]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        ["question", "answer"],
        window=4,
    )
    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        matched_positions, matched_ids = find_benchmark_matches(text, 4)
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(plain_words(text)),
            len(matched_positions),
            matched_ids,
        )
        assert {
            pos for a, b in row.spans for pos in range(a.word, b.word)
        } == matched_positions
        for start, end in row.spans:
            assert (
                plain_words(text[start.char : end.char])
                == plain_words(text)[start.word : end.word]
            )
    assert row.spans == [((1, 2), (9, 41))]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=14), max_size=5),
    st.lists(st.text("abcd", max_size=12), max_size=3),
    st.integers(1, 6),
)
def test_automaton_finds_all_benchmark_ngrams(items, texts, window):
    def encode_as_words(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        char_codes = [*"".join(strings).encode()]
        return np.array(char_codes, np.uint64), np.array([*map(len, strings)], int)

    texts = [*texts, "".join(items) * 4]
    automaton, (hashes, counts) = WordAutomaton.of(
        *encode_as_words(items), window
    ), encode_as_words(texts)
    starts, ends, patterns = automaton.matches(hashes, counts_to_bounds(counts))
    item_indices, item_counts = automaton.holders(patterns)
    assert sorted(
        zip(starts.repeat(item_counts), ends.repeat(item_counts), item_indices)
    ) == sorted(
        (offset + start, offset + start + width, item_index)
        for text, offset in zip(texts, counts_to_bounds(counts))
        for item_index, item in enumerate(items)
        if (width := min(window, len(item)))
        for start in range(len(text) - width + 1)
        if text[start : start + width] in item
    )


def test_20_mb_benchmark_uses_compact_automaton_and_single_scan(spark):
    vocabulary = np.array(random_words(7, 50_000), object)
    ranks = np.random.default_rng(0).zipf(1.2, (1800, 1500)) % len(vocabulary)
    items = [" ".join(words) for words in vocabulary[ranks]]
    benchmark_bytes = len("".join(items).encode())
    automaton_bytes = sum(
        np.asarray(field).nbytes
        for field in build_benchmark_automaton(pa.array(items), 10)
    )
    assert benchmark_bytes > 20e6 and automaton_bytes < 6 * benchmark_bytes

    passages = [
        " ".join(items[n].split()[250:end]) for n, end in ((1799, 262), (5, 259))
    ]
    texts = [items[1], *passages, *(random_text(seed, 40) for seed in range(10, 29))]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, texts).mapInArrow(
        count_rows, "doc_id bigint, text string"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", enumerate(items))
    result = collect_sorted_by_id(find_contamination(docs_df, benchmark_df))
    assert [row.n_hit for row in result] == [1500, 12] + [0] * 20
    assert [row["items"] for row in result[:3]] == [["1"], ["1799"], []]
    assert rows_read.value == len(texts)


def test_drop_contaminated_preserves_columns_duplicates_and_null_ids(spark):
    rows = [(1, "clean"), (1, "clean"), (None, None), (2, "a leak"), (2, "a leak")]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["spans", "row", "found"]
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, "Leak")])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("NOT doc_id <=> 2")
    )
    assert_same_rows(drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []
    with pytest.raises(DataError, match="5 bytes"):
        drop_contaminated(docs_df, benchmark_df, max_benchmark_bytes=4)


def test_report_matches_equivalent_sql(spark, small):
    report_df = queries.benchmark_contamination(spark, small)
    assert_same_rows(
        report_df,
        run_corpus_sql(small, queries.equivalent_sql(queries.benchmark_contamination)),
    )
    assert not report_df.filter("contaminated").isEmpty()
