"""Compressed bit-sliced index of which documents contain each key, and how many times.

Documents are indexed by ``slot`` within a segment. Each key has several bitmaps over the slots,
called bit planes. Plane 0 marks the documents that contain the key. Plane k stores bit k - 1 of
``occurrences - 1``, so a key that occurs at most once per document needs only plane 0.

Each bitmap is split into 16-bit words, and only non-zero words are stored. A word is serialized as
a four-byte cell containing the plane, the word index and the word's bits.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from springshed.llm.arrays import (
    changes,
    group_sums,
    bounds_to_group_ids,
    pack_binary_array,
    unpack_binary_array,
)

_BITS_PER_WORD = 16
_WORD_INDEX_BITS = 10
_PLANE_BITS = 6
_POSITION_BITS = _PLANE_BITS + _WORD_INDEX_BITS

SEGMENT_SLOTS = _BITS_PER_WORD << _WORD_INDEX_BITS
KEY_BITS = 63 - _POSITION_BITS


class Bitmaps(NamedTuple):
    """Non-zero bitmap words sorted by ``places``, the bit-packed (key, plane, word index)."""

    places: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> "Bitmaps":
        """Build bitmaps from occurrence counts, summing duplicate (key, slot) pairs."""
        postings, counts = _reduce_by_key(keys * SEGMENT_SLOTS + slots, counts, np.add)
        keys, slots = np.divmod(postings, SEGMENT_SLOTS)
        places = keys << _POSITION_BITS | slots // _BITS_PER_WORD
        bits = (1 << slots % _BITS_PER_WORD).astype(np.uint16)
        planes = [cls(places, bits)]
        extra_counts = counts - 1
        while len(nonzero := np.flatnonzero(extra_counts)):
            places = places[nonzero] + (1 << _WORD_INDEX_BITS)
            bits = bits[nonzero]
            extra_counts = extra_counts[nonzero]
            set_indices = np.flatnonzero(extra_counts & 1)
            planes.append(cls(places[set_indices], bits[set_indices]))
            extra_counts = extra_counts >> 1
        return cls.union(planes)

    @classmethod
    def union(cls, bitmaps: Sequence["Bitmaps"]) -> "Bitmaps":
        """OR-merge bitmaps built from disjoint sets of documents in the same segment."""
        places, words = map(np.concatenate, zip(*bitmaps))
        return cls(*_reduce_by_key(places, words, np.bitwise_or, kind="stable"))

    @classmethod
    def from_cells(cls, column: pa.Array | pa.ChunkedArray) -> "Bitmaps":
        """Deserialize bitmaps from a column of cells, using each row's index as its key."""
        cells, bounds = unpack_binary_array(column, np.uint32)
        return cls(
            bounds_to_group_ids(bounds) << _POSITION_BITS | cells >> _BITS_PER_WORD,
            cells.astype(np.uint16),
        )

    def by_key(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.BinaryArray]:
        """Return the distinct keys with their document counts, occurrence counts and cells."""
        keys = self.places >> _POSITION_BITS
        bounds = np.append(np.flatnonzero(changes(keys)), len(keys))
        planes = self._planes()
        popcounts = np.bitwise_count(self.words)
        cells = self.places.astype(np.uint32) << _BITS_PER_WORD | self.words
        return (
            keys[bounds[:-1]],
            group_sums(popcounts * (planes == 0), bounds),
            group_sums(popcounts * _plane_weights(planes), bounds),
            pack_binary_array(cells, bounds),
        )

    def postings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the key, slot and occurrence weight of every set bit, in batches."""
        keys = self.places >> _POSITION_BITS
        weights = _plane_weights(self._planes())
        words = self.words
        base_slots = self.places % (1 << _WORD_INDEX_BITS) * _BITS_PER_WORD
        while len(words):
            remaining_bits = words & (words - 1)
            yield keys, base_slots + np.bitwise_count(
                (words ^ remaining_bits) - 1
            ), weights
            nonzero = np.flatnonzero(remaining_bits)
            keys = keys[nonzero]
            base_slots = base_slots[nonzero]
            weights = weights[nonzero]
            words = remaining_bits[nonzero]

    def _planes(self) -> np.ndarray:
        return self.places >> _WORD_INDEX_BITS & (1 << _PLANE_BITS) - 1


def _plane_weights(planes: np.ndarray) -> np.ndarray:
    return 1 << np.maximum(planes - 1, 0)


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc, kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's values aggregated with ``reducer``."""
    order = np.argsort(keys, kind=kind)
    keys = keys[order]
    group_starts = np.flatnonzero(changes(keys))
    return keys[group_starts], reducer.reduceat(values[order], group_starts)
