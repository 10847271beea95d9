"""Test token counts against the tokenizer libraries, and BPE merges against a naive rescan."""

import json
from base64 import b64encode
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from springshed.llm import chunks, queries
from springshed.llm.token_alignment import align_tokenizers
from springshed.llm.token_counts import (
    make_chunk_counter,
    count_merges,
    count_tokens,
    build_merge_table,
)
from springshed.llm.tokenizer_files import load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.llm.libraries import (
    RANK_FILES,
    WORD_TOKENIZER,
    byte_library,
    piece_library,
    rank_library,
    make_fuzz_texts,
    word_library,
)
from tests.support import get_executed_plan, make_df, read_rows

REFERENCE_TOKENIZERS = {
    queries.BYTE_TOKENIZER: lambda text: byte_library().encode(
        text, add_special_tokens=False
    ),
    queries.PIECE_TOKENIZER: lambda text: piece_library().encode(text),
    WORD_TOKENIZER: lambda text: word_library().encode(text, add_special_tokens=False),
    **{
        name: lambda text, name=name: rank_library(name).encode(text)
        for name in RANK_FILES
    },
}
MERGE_PAIRS = list(product(["a", "b", "aa", "ab", "ba", "aab"], repeat=2))


@given(st.text("ab", max_size=30), st.lists(st.sampled_from(MERGE_PAIRS), unique=True))
def test_heap_merge_matches_naive_lowest_rank_rescan(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    merge_table = build_merge_table(
        (int(a, 16), int(b, 16), ranks[a, b], int(a + b, 16)) for a, b in merges
    )
    assert len(word) - count_merges(
        [int(letter, 16) for letter in word], merge_table
    ) == len(symbols)


def test_counts_match_library_across_unicode_ranges():
    count_chunk = make_chunk_counter(load_tokenizer(queries.BYTE_TOKENIZER))
    for code_point in (
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x34000, 7),
    ):
        text = f"{chr(code_point)}'s"
        assert count_chunk(text.encode()) == len(
            REFERENCE_TOKENIZERS[queries.BYTE_TOKENIZER](text)
        ), hex(code_point)


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
def test_counts_match_library(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(3000),
        "a▁ b",
        make_multi_block_text(),
        "ab" * 60_000,
    ]
    texts += ["ΟΔΟΣ Σ İ", "e \u0301", "a<|startoftext|>B <|ENDOFTEXT|>"]
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), load_tokenizer(name))
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [row.n_tokens for row in rows] == [
        len(REFERENCE_TOKENIZERS[name](text or "")) for text in texts
    ]


def test_report_counts_every_document_without_shuffle(spark, medium):
    report_df = queries.token_counts(spark, medium)
    encode = REFERENCE_TOKENIZERS[queries.BYTE_TOKENIZER]
    docs = read_rows(medium, "documents")
    expected_counts = {row["doc_id"]: len(encode(row["text"] or "")) for row in docs}
    assert report_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {row.doc_id: row[2:] for row in report_df.collect()} == {
        doc_id: (n_tokens, n_tokens > 1024)
        for doc_id, n_tokens in expected_counts.items()
    }
    assert "Exchange" not in get_executed_plan(report_df)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    tokenizer = load_tokenizer(queries.BYTE_TOKENIZER)
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, "é")]
    )
    counts_df = count_tokens(
        with_conflicting_columns(docs_df, ["n_tokens", "n_bytes", "row"]), tokenizer
    )
    assert [
        (row.doc_id, row.n_tokens, row.n_bytes, row.row)
        for row in collect_sorted_by_id(counts_df)
    ] == [
        (None, 1, 2, "mine"),
        (1, 2, 3, "mine"),
        (1, 2, 3, "mine"),
    ]
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize("name", ["uncut.json", "vocabulary.txt"])
def test_rejects_unsupported_tokenizers(name, tmp_path):
    config = json.loads(word_library().to_str())
    del config["pre_tokenizer"]["pretokenizers"][0]
    (tmp_path / name).write_text(json.dumps(config))
    with pytest.raises(ValueError):
        load_tokenizer(name, str(tmp_path))


def test_alignment_rejects_tokenizer_that_drops_whitespace(spark):
    word_tokenizer = load_tokenizer(WORD_TOKENIZER)
    token_bytes, (ids,) = word_tokenizer.token_bytes(), word_tokenizer.encoder()(
        ["Two  Wörds"]
    )
    assert b"".join(token_bytes[token_id] for token_id in ids).decode() == "twowörds"
    with pytest.raises(ValueError, match="spell the text"):
        align_tokenizers(
            documents(spark, ["a"]),
            load_tokenizer(queries.PIECE_TOKENIZER),
            word_tokenizer,
        )


def test_rank_file_encodes_word_unreachable_by_merges_and_requires_every_byte(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"xyz"]
    lines = [b"%s %d" % (b64encode(token), rank) for rank, token in enumerate(tokens)]
    (tmp_path / "whole.tiktoken").write_bytes(b"\n".join(lines))
    (tmp_path / "lacking.tiktoken").write_bytes(b"\n".join(lines[1:]))
    tokenizer = load_tokenizer("whole.tiktoken", str(tmp_path))
    assert [*map(make_chunk_counter(tokenizer), [b"xyz", b"xyzz"])] == [1, 4]
    assert [*tokenizer.encoder()(["xyz", "xyzz"])] == [[256], [*b"xyzz"]]
    with pytest.raises(ValueError, match="every byte"):
        load_tokenizer("lacking.tiktoken", str(tmp_path))


def test_chunk_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 1000)
    computed = []
    length_cache = chunks.ChunkCache(
        lambda misses: computed.extend(misses) or map(len, misses)
    )
    batches = [[b"a"], [b"a", b"b" * 999], [b"a"]]
    assert [length_cache(batch) for batch in batches] == [[1], [1, 999], [1]]
    assert computed == [b"a", b"b" * 999, b"a"]
