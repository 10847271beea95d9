"""Split texts at safe token boundaries so that repeated words are tokenized only once.

A new chunk starts at every space that follows a non-whitespace character. For the tokenizers in
:mod:`springshed.llm.tokenizer_files`, a text's tokens are the concatenated tokens of its chunks.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from springshed.llm.arrays import pack_binary_array, unpack_binary_array

# The character SentencePiece uses to represent a space.
SENTENCEPIECE_SPACE = "▁"

# Approximate per-task cache limit. Usage is estimated from the entry count and the chunk sizes.
MEMO_BYTES = 2**27
_ENTRY_OVERHEAD_BYTES = 120
_CACHE_BYTES_PER_INPUT_BYTE = 4


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of whether a character may be whitespace, given its last two bytes."""
    table = np.zeros((256, 256), bool)
    for character in [
        *filter(str.isspace, map(chr, range(2**16))),
        SENTENCEPIECE_SPACE,
    ]:
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks: ``uses`` holds each occurrence's index into ``distinct``."""

    distinct: list[bytes]
    uses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        data, text_offsets = unpack_binary_array(texts, np.uint8)
        space_positions = np.flatnonzero(data == ord(" "))
        preceding_bytes = tuple(
            data[np.maximum(space_positions - lag, 0)] for lag in (2, 1)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions[~_WHITESPACE_SUFFIX_TABLE[preceding_bytes]]] = (
            is_boundary[text_offsets]
        ) = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pack_binary_array(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct,
            chunks.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )


class ChunkCache:
    """Memoize a batch function per chunk, clearing the cache when it exceeds its size limit."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable]):
        self._compute = compute
        self._known: dict[bytes, object] = {}
        self._size = 0

    def __call__(self, chunks: Sequence[bytes]) -> list:
        if self._size > MEMO_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        misses = [chunk for chunk in chunks if chunk not in cache]
        cache.update(zip(misses, self._compute(misses)))
        self._size += _ENTRY_OVERHEAD_BYTES * len(
            misses
        ) + _CACHE_BYTES_PER_INPUT_BYTE * sum(map(len, misses))
        return [cache[chunk] for chunk in chunks]
