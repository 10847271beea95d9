"""Test tokenizer alignment against a pure-Python reference built on library-encoded full texts."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from springshed.llm import queries
from springshed.llm.bitmaps import SEGMENT_SLOTS, Bitmaps
from springshed.llm.token_alignment import align_tokenizers
from springshed.llm.token_groups import TokenAligner
from springshed.llm.tokenizer_files import load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.llm.libraries import (
    RANK_FILES,
    byte_library,
    piece_library,
    rank_library,
    make_fuzz_texts,
)
from tests.support import get_executed_plan, make_df, read_rows


@pytest.fixture(scope="module")
def tokenizers():
    return [
        load_tokenizer(name)
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    ]


def piece_bytes(number: int) -> bytes:
    piece = piece_library().id_to_piece(number)
    if piece_library().is_byte(number):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace("▁", " ").encode()


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    b_ids = piece_library().encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return []
    a_encoding = byte_library(special_as_text=True).encode(
        f" {text}", add_special_tokens=False
    )
    a_ends = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_ends = dict(
        zip(accumulate(len(piece_bytes(token_id)) for token_id in b_ids), b_ids)
    )
    groups = [([], [])]
    for end in sorted(a_ends | b_ends):
        for ids, ends in zip(groups[-1], (a_ends, b_ends)):
            ids.extend([ends[end]] if end in ends else [])
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def count_alignment_links(groups: list) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        a_counts, b_counts = Counter(a_ids), Counter(b_ids)
        links.update(
            {(a, b): m * n for a, m in a_counts.items() for b, n in b_counts.items()}
        )
    return links


def expected_scores(texts: list) -> list[tuple]:
    groups = [get_alignment_groups(text) for text in texts]
    links = [count_alignment_links(doc_groups) for doc_groups in groups]
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            sum(len(a) * len(b) for a, b in doc_groups),
            sum(
                n
                for pair, n in doc_links.items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(n * counts[pair] for pair, n in doc_links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in doc_groups
            ),
        )
        for doc_groups, doc_links in zip(groups, links)
    ]


def test_scores_match_brute_force(spark, tokenizers):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(3000),
        "a▁b c",
        "ends in a blank ",
        make_multi_block_text(),
    ]
    index = align_tokenizers(documents(spark, texts), *tokenizers, segment_bytes=5000)
    assert index.documents.select("segment").distinct().count() > 3
    assert [row[1:] for row in collect_sorted_by_id(index.scores())] == expected_scores(
        texts
    )


def test_span_without_shared_token_boundaries_is_not_expanded(spark, tokenizers):
    texts = ["er" * 70_000, "x" + "er" * 500, "a" * 50_000]
    expected = expected_scores(texts)
    assert max(row[3] for row in expected) > 2**32
    scores_df = align_tokenizers(documents(spark, texts), *tokenizers).scores()
    assert [row[1:] for row in collect_sorted_by_id(scores_df)] == expected


def test_handles_partition_with_more_documents_than_slots(spark, tokenizers):
    n_docs = SEGMENT_SLOTS + 700
    docs_df = spark.range(n_docs, numPartitions=1).selectExpr(
        "id AS doc_id", "'the the' AS text"
    )
    scores_df = align_tokenizers(docs_df, *tokenizers).scores()
    assert scores_df.groupBy("n_best", "count_sum").count().collect() == [
        (2, 2 * n_docs, n_docs)
    ]


def test_pairs_and_postings_count_documents_and_links(spark, tokenizers):
    texts = [random_text(seed % 30, 40) + " the" * seed for seed in range(70)]
    links = [count_alignment_links(get_alignment_groups(text)) for text in texts]
    index = align_tokenizers(documents(spark, texts), *tokenizers)
    postings = [
        (*pair, doc_id, n)
        for doc_id, doc_links in enumerate(links)
        for pair, n in doc_links.items()
    ]
    assert sorted(index.postings(F.lit(True)).collect()) == sorted(postings)
    n_documents = Counter(pair for doc_links in links for pair in doc_links)
    n_links = sum(links, Counter())
    assert {
        (row.a, row.b): (row.n_documents, row.n_links) for row in index.pairs.collect()
    } == {pair: (n_documents[pair], n_links[pair]) for pair in n_links}


def test_report_matches_brute_force_without_broadcast(spark, small):
    docs = sorted(read_rows(small, "documents"), key=lambda row: row["doc_id"])
    report_df = queries.tokenizer_alignment(spark, small)
    assert collect_sorted_by_id(report_df) == [
        (doc["doc_id"], *counts, groups and sha256(groups.encode()).hexdigest())
        for doc, (*counts, groups) in zip(
            docs, expected_scores([doc["text"] for doc in docs])
        )
    ]
    assert report_df.columns[-3:] == ["n_best", "count_sum", "groups_sha256"]
    assert "Broadcast" not in get_executed_plan(report_df)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, tokenizers):
    rows = [(None, "one two"), ("x", "one"), ("x", "one")]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id string, text string", rows), ["a", "slot", "groups"]
    )
    expected = expected_scores([text for _, text in rows])
    assert Counter(
        align_tokenizers(docs_df, *tokenizers).scores().collect()
    ) == Counter((doc_id, *scores) for (doc_id, _), scores in zip(rows, expected))
    assert align_tokenizers(documents(spark, []), *tokenizers).scores().collect() == []
    blank_scores_df = align_tokenizers(
        documents(spark, [None, ""]), *tokenizers
    ).scores()
    assert [row[1:] for row in blank_scores_df.collect()] == [
        (0, 0, 0, 0, 0, 0, "")
    ] * 2


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40), st.integers(1, 2**40)))
)
def test_bitmap_union_round_trips(entries):
    halves = (
        [entry for entry in entries if entry[1] % 2 == parity] for parity in (0, 1)
    )
    bitmaps = [
        Bitmaps.of(*np.array(half, np.int64).reshape(-1, 3).T) for half in halves
    ]
    keys, n_documents, n_links, cells = Bitmaps.union(bitmaps).by_key()
    expected, actual = Counter(), Counter()
    for key, slot, occurrences in entries:
        expected[key, slot] += occurrences
    for rows, slots, weights in Bitmaps.from_cells(cells).postings():
        for key, slot, occurrences in zip(keys[rows], slots, weights):
            actual[key, slot] += occurrences
    assert actual == expected
    assert dict(zip(keys, n_documents)) == Counter(key for key, _ in expected)
    assert n_links.sum() == expected.total()


def test_merging_by_token_id_matches_library_ids():
    tokenizer = load_tokenizer(queries.BYTE_TOKENIZER)
    texts = [
        *make_fuzz_texts(3000),
        *(f"a{chr(code_point)}'s" for code_point in range(0xE000, 0x34000, 11)),
    ]
    texts.append(" " * 1_100_000 + "a")
    assert tokenizer.ids_are_ranks
    encoded_by_rank = list(tokenizer.encoder()(texts))
    tokenizer.ids_are_ranks = False
    assert encoded_by_rank == list(tokenizer.encoder()(texts))


def test_rank_file_alignment_matches_library_ids():
    texts = [f" {text}" for text in make_fuzz_texts(2000)]
    groups = TokenAligner(*map(load_tokenizer, RANK_FILES)).groups(pa.array(texts))
    decoded = []
    for name, side in zip(RANK_FILES, (groups.a, groups.b)):
        library = rank_library(name)
        ids_by_text = np.split(side.ids, side.bounds[groups.bounds[1:-1]])
        assert [ids.tolist() for ids in ids_by_text] == [*map(library.encode, texts)]
        ids_by_group = np.split(side.ids, side.bounds[1:-1])
        decoded.append([library.decode_bytes(ids.tolist()) for ids in ids_by_group])
    assert decoded[0] == decoded[1] and len(decoded[0]) > 5 * len(texts)
