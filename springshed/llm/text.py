"""Vectorized word splitting for batches of UTF-8 texts, without a Python object per word."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.llm.arrays import (
    counts_to_bounds,
    mix64,
    pack_binary_array,
    ranges,
    unpack_binary_array,
)

# Supported word patterns. All delimiters are ASCII, so both behave the same on bytes and strings.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Block size limits, which bound task memory. A text over the byte limit gets its own block.
BLOCK_BYTES = 2**19
BLOCK_ROWS = 512

_WORD_BYTE_TABLES = {
    pattern: bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
    for pattern in (WHITESPACE_WORD_PATTERN, ALNUM_WORD_PATTERN)
}
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges of ``data``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        chunk_hashes = mix64(uint64_view[self.starts[word_indices] + offsets] & masks)
        np.add.at(hashes, word_indices, mix64(chunk_hashes + offsets.view(np.uint64)))
        return hashes

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with a space after each, and their offsets in the result."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        keep_mask = self._inside()
        keep_mask[self.ends] = True
        return buffer[keep_mask].tobytes(), counts_to_bounds(
            self.ends - self.starts + 1
        )

    def to_arrow(self) -> pa.BinaryArray:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside()]
        return pack_binary_array(word_bytes, counts_to_bounds(self.ends - self.starts))

    def _inside(self) -> np.ndarray:
        is_boundary = np.zeros(len(self.data), bool)
        is_boundary[self.starts] = is_boundary[self.ends] = True
        return np.logical_xor.accumulate(is_boundary)


class TextBlock(NamedTuple):
    """A batch of newline-terminated texts in one buffer. Null texts are treated as empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        data, bounds = unpack_binary_array(texts, np.uint8)
        view, offsets = memoryview(data), bounds.tolist()
        text_views = [view[start:end] for start, end in zip(offsets, offsets[1:])]
        return cls(b"\n".join([*text_views, b""]), bounds + np.arange(len(bounds)))

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(self.data.lower(), self.bounds)

    def words(self, pattern: str = WHITESPACE_WORD_PATTERN) -> Words:
        is_word_byte = np.frombuffer(
            b"\0" + self.data.translate(_WORD_BYTE_TABLES[pattern]), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets from the start of each text."""
        if not offsets.size:
            return offsets
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        starts = self.bounds[text_indices]
        n_skipped = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, starts
        )
        return offsets - starts - n_skipped


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters in a text column, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split an array of texts into consecutive blocks of bounded size."""
    _, bounds = unpack_binary_array(texts, np.uint8)
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(bounds, bounds[start] + BLOCK_BYTES, "right")) - 1
        end = min(max(max_end, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        start = end


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each block of texts and any extra columns."""

    def process_blocks(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            func(TextBlock.of(texts[rows]), *(column[rows] for column in extra_columns))
            for rows in block_slices(texts)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(process_blocks, return_type)


def map_blocks(
    docs: DataFrame, func: Callable[[pa.RecordBatch, TextBlock], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each block of documents."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in block_slices(batch["text"]):
                yield pa.record_batch(
                    func(batch[rows], TextBlock.of(batch["text"][rows]))
                )

    return docs.mapInArrow(process_blocks, schema)
