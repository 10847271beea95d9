"""Tests for text block tokenization, hashes and offsets against Python's string functions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from springshed.llm.text import (
    BLOCK_BYTES,
    ALNUM_WORD_PATTERN,
    WHITESPACE_WORD_PATTERN,
    TextBlock,
    block_slices,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaaaaaaB0 \n\t\x00\x1c_-é😀\xa0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY, st.sampled_from([ALNUM_WORD_PATTERN, WHITESPACE_WORD_PATTERN]))
@settings(deadline=None)
def test_words_offsets_and_hashes_match_regex_tokenization(texts, pattern):
    block = TextBlock.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = block.words(pattern)
    matches = [
        (n, match)
        for n, text in enumerate(texts)
        for match in re.finditer(pattern, text or "")
    ]
    expected = [match[0].encode() for _, match in matches]
    assert words.to_arrow().to_pylist() == expected
    assert words.joined()[0] == b"".join(word + b" " for word in expected)

    text_indices = words.text_of(np.arange(len(expected)))
    offsets = block.code_points(text_indices, np.stack([words.starts, words.ends]))
    assert list(zip(text_indices, *offsets)) == [
        (n, *match.span()) for n, match in matches
    ]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_blocks_are_bounded_and_cover_every_row():
    texts = pa.array(
        ["a" * (BLOCK_BYTES // 2)] * 3 + ["b" * (2 * BLOCK_BYTES)] + [None] * 600
    )
    assert [row_slice.stop for row_slice in block_slices(texts)] == [2, 3, 4, 516, 604]
