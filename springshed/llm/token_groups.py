"""Align the tokens that two tokenizers, A and B, produce for a block of texts.

A text is split into groups at the byte offsets where both tokenizers end a token. Within a group,
every A token is linked to every B token.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from springshed.llm.arrays import (
    counts_to_bounds,
    changes,
    group_sums,
    bounds_to_group_ids,
    pack_binary_array,
    ranges,
    unpack_binary_array,
)
from springshed.llm.bitmaps import KEY_BITS
from springshed.llm.chunks import Chunks, ChunkCache
from springshed.llm.tokenizer_files import TokenizerFile

# An id pair is packed into one integer, with the A id in the high bits and the B id in the low bits.
ID_BITS = KEY_BITS // 2


class GroupedTokens(NamedTuple):
    """One tokenizer's ``ids`` for all texts, the group ``bounds``, and an id-to-string lookup."""

    ids: np.ndarray
    bounds: np.ndarray
    numerals: pa.StringArray

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and occurrence count of each distinct id per group."""
        keys = np.sort(
            bounds_to_group_ids(self.bounds) << ID_BITS | self.ids, kind="stable"
        )
        run_starts = np.flatnonzero(changes(keys))
        return *np.divmod(keys[run_starts], 1 << ID_BITS), np.diff(
            run_starts, append=len(keys)
        )

    def listed(self) -> pa.Array:
        return _join_groups(self.numerals.take(self.ids), self.bounds, ",")


class AlignmentGroups(NamedTuple):
    """Alignment groups for a block of texts. Text ``i`` has groups ``bounds[i]:bounds[i + 1]``."""

    a: GroupedTokens
    b: GroupedTokens
    bounds: np.ndarray

    def counts(self) -> dict[str, np.ndarray]:
        return {
            "n_a": np.diff(self.a.bounds[self.bounds]),
            "n_b": np.diff(self.b.bounds[self.bounds]),
            "n_groups": np.diff(self.bounds),
            "n_links": group_sums(
                np.diff(self.a.bounds) * np.diff(self.b.bounds), self.bounds
            ),
        }

    def listed(self) -> pa.Array:
        """Serialize each text's ids in the form ``a1,a2|b1;a3|b2,b3``."""
        groups = pc.binary_join_element_wise(self.a.listed(), self.b.listed(), "|")
        return _join_groups(groups, self.bounds, ";")

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed id pair, text index and link count of each distinct pair per group.

        Duplicate tokens are aggregated first, so a long run of one character produces a few pairs
        rather than a number quadratic in its length.
        """
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            self.a.tally(),
            self.b.tally(),
        )
        n_distinct_b = np.bincount(b_groups)
        a_indices = np.repeat(np.arange(len(a_groups)), n_distinct_b[a_groups])
        b_indices = ranges(
            counts_to_bounds(n_distinct_b)[a_groups], n_distinct_b[a_groups]
        )
        text_indices = bounds_to_group_ids(self.bounds)[a_groups]
        return (
            a_ids[a_indices] << ID_BITS | b_ids[b_indices],
            text_indices[a_indices],
            a_counts[a_indices] * b_counts[b_indices],
        )


class TokenAligner:
    """Aligns the output of two tokenizers, which stay loaded for the lifetime of a task."""

    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        self._encoders = _Encoder(a), _Encoder(b)
        self._memo = ChunkCache(self._packed_ids)

    def groups(self, texts: pa.Array) -> AlignmentGroups:
        """Return the alignment groups. A text that either tokenizer fails to round-trip has none."""
        chunks = Chunks.of(texts)
        packed, bounds = unpack_binary_array(
            pa.array(self._memo(chunks.distinct), pa.binary()), np.int32
        )
        counts = np.diff(bounds)[chunks.uses]
        is_lossless = group_sums(counts == 0, chunks.bounds) == 0
        all_ids = packed[
            ranges(
                bounds[chunks.uses],
                counts * is_lossless[bounds_to_group_ids(chunks.bounds)],
            )
        ]
        text_ends = counts_to_bounds(
            np.diff(unpack_binary_array(texts, np.uint8)[1]) * is_lossless
        )

        ids = all_ids[all_ids >= 0], ~all_ids[all_ids < 0]
        ends = [
            np.cumsum(encoder.lengths[token_ids])
            for encoder, token_ids in zip(self._encoders, ids)
        ]
        end_counts = np.zeros(text_ends[-1] + 1, np.int8)
        for token_ends in ends:
            end_counts[token_ends] += 1
        is_boundary = end_counts == 2
        bounds = (
            np.append(0, np.flatnonzero(is_boundary[token_ends]) + 1)
            for token_ends in ends
        )
        grouped_tokens = map(
            GroupedTokens, ids, bounds, (encoder.numerals for encoder in self._encoders)
        )
        return AlignmentGroups(
            *grouped_tokens,
            np.searchsorted(np.flatnonzero(is_boundary), text_ends, "right"),
        )

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        """Pack each chunk's A ids, then its bit-inverted B ids; empty if either round trip fails."""
        original_bytes = pa.array(chunks, pa.binary())
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        (a_ids, a_decoded), (b_ids, b_decoded) = (
            encoder.encode(texts) for encoder in self._encoders
        )
        id_arrays = (
            pack_binary_array(a_ids.values.to_numpy(), a_ids.offsets.to_numpy()),
            pack_binary_array(~b_ids.values.to_numpy(), b_ids.offsets.to_numpy()),
        )
        is_lossless = pc.and_(
            pc.equal(a_decoded, original_bytes), pc.equal(b_decoded, original_bytes)
        )
        packed = pc.if_else(
            is_lossless, pc.binary_join_element_wise(*id_arrays, b""), b""
        )
        return packed.to_numpy(zero_copy_only=False).tolist()


class _Encoder:
    def __init__(self, tokenizer: TokenizerFile):
        self._bytes = pa.array(tokenizer.token_bytes())
        self._library = tokenizer.encoder()
        self.lengths = pc.binary_length(self._bytes).to_numpy()
        self.numerals = pa.array(np.arange(len(self._bytes))).cast(pa.string())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.BinaryArray]:
        """Return each text's token ids and the bytes that they decode to."""
        ids = pa.array(self._library(texts), pa.list_(pa.int32()))
        return ids, _join_groups(
            self._bytes.take(ids.values), ids.offsets.to_numpy(), b""
        )


def _join_groups(
    values: pa.Array, bounds: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(bounds, values), separator)
