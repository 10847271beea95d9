"""Document fingerprints based on locally consistent parsing.

A text is parsed level by level, starting with its UTF-8 bytes as symbols. Runs of the same symbol
are collapsed. Deterministic coin tossing then assigns each symbol one of six colours, using only
that symbol and the four to its left, and a phrase starts at each local maximum of the colours. Each
phrase is hashed from its symbols, and these hashes (the phrase "names") are the next level's
symbols. Because every boundary depends only on a small neighbourhood, a passage produces the same
phrases wherever it occurs, except for a few per level at either end.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.llm.arrays import GOLDEN_GAMMA, changes, mix64, ranges
from springshed.llm.tables import bind_once
from springshed.llm.text import TextBlock, map_blocks, make_text_udf

SKETCH_SIZE = 64

# Shorter phrases are often shared by unrelated texts in the same language.
MIN_PHRASE_BYTES = 12

# Rounds needed to reduce 64-bit hashes to six colours: 128, 14, 8, 6.
_COIN_TOSS_ROUNDS = 4


class _ParseLevel(NamedTuple):
    """Text index, hash and byte range of each phrase in a level. A root spans its entire text."""

    text: np.ndarray
    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_root: np.ndarray


def fingerprint(
    text: Column | str, size: int = SKETCH_SIZE, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Compute a text's fingerprint: its root phrase hash and a bottom-k sketch, joined by a colon.

    The sketch lists, in hexadecimal, the ``size`` smallest hashes among the root and all phrases of
    at least ``min_bytes``. Equal texts have equal fingerprints, and null text is treated as empty.
    Only the text column is read, and no shuffle is needed.
    """

    def fingerprint_block(block: TextBlock) -> pa.Array:
        root_hashes = np.zeros(block.size, np.uint64)
        entries = []
        for level in _parse_levels(block):
            root_hashes[level.text[level.is_root]] = level.names[level.is_root]
            selected = np.flatnonzero(
                level.is_root | (level.ends - level.starts >= min_bytes)
            )
            entries.append(
                level.text[selected].view(np.uint64) << 32 | level.names[selected] >> 32
            )
        entries = np.sort(np.concatenate(entries))
        entries = entries[changes(entries)]
        bounds = np.searchsorted(
            entries, np.arange(block.size + 1, dtype=np.uint64) << 32
        ).tolist()
        hashes = entries.astype(">u4")
        return pa.array(
            f"{root_hash:016x}:{hashes[start:end][:size].tobytes().hex('-', 4)}"
            for root_hash, start, end in zip(root_hashes.tolist(), bounds, bounds[1:])
        )

    return make_text_udf(fingerprint_block, "string")(text)


def with_fingerprints(docs: DataFrame, **options) -> DataFrame:
    """Add or replace the ``fingerprint`` column.

    Ids may be null or duplicated, long text is never truncated, and empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text", **options))


def estimate_jaccard(
    first: Column | str, second: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints."""

    def compute_similarity(sketches: Column) -> Column:
        left, right = sketches[0], sketches[1]
        union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
        intersection = F.array_intersect(left, right)
        return bind_once(
            union_sketch,
            lambda hashes: F.size(F.array_intersect(hashes, intersection))
            / F.size(hashes),
        )

    sketches = (
        F.split(F.substring_index(column, ":", -1), "-") for column in (first, second)
    )
    return bind_once(F.array(*sketches), compute_similarity)


def extract_phrase_hashes(
    docs: DataFrame, min_bytes: int = MIN_PHRASE_BYTES
) -> DataFrame:
    """Return one row per root and per phrase of at least ``min_bytes``, for matching passages.

    Columns: ``doc_id``, ``level`` (1-based), ``name`` (the phrase hash, used as the join key), and
    ``start`` and ``end`` as UTF-8 byte offsets.
    """

    def extract_from_block(batch: pa.RecordBatch, block: TextBlock) -> dict:
        levels = list(_parse_levels(block))
        level_numbers = np.repeat(
            np.arange(1, len(levels) + 1), [len(level.text) for level in levels]
        )
        text_idx, hashes, starts, ends, is_root = map(np.concatenate, zip(*levels))
        selected = is_root | (ends - starts >= min_bytes)
        text_start = block.bounds[text_idx[selected]]
        newline_pos = block.bounds[text_idx[selected] + 1] - 1
        return {
            "doc_id": batch["doc_id"].take(text_idx[selected]),
            "level": level_numbers[selected].astype(np.int32),
            "name": hashes[selected].view(np.int64),
            "start": starts[selected] - text_start,
            "end": np.minimum(ends[selected], newline_pos) - text_start,
        }

    schema = "doc_id bigint, level int, name bigint, start bigint, end bigint"
    return map_blocks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), extract_from_block, schema
    )


def _parse_levels(block: TextBlock) -> Iterator[_ParseLevel]:
    """Yield the parse levels of a block, dropping each text once it is reduced to one phrase."""
    symbols = np.frombuffer(block.data, np.uint8)
    starts = np.arange(len(symbols))
    active_texts = np.arange(block.size)
    is_first = np.zeros(len(symbols), bool)
    is_first[block.bounds[:-1]] = True
    while len(symbols):
        run_starts = np.flatnonzero(is_first | changes(symbols))
        run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
        symbols = symbols[run_starts]
        is_first = is_first[run_starts]
        phrase_starts = np.flatnonzero(
            _find_phrase_starts(_coin_toss_colours(symbols, is_first), is_first)
        )
        positions = ranges(0, np.diff(phrase_starts, append=len(symbols))).view(
            np.uint64
        )
        symbols = np.add.reduceat(
            mix64(symbols + (run_lengths << 8 | positions) * GOLDEN_GAMMA),
            phrase_starts,
        )
        starts = starts[run_starts[phrase_starts]]
        is_first = is_first[phrase_starts]

        is_last = np.roll(is_first, -1)
        ends = np.roll(starts, -1)
        ends[is_last] = block.bounds[active_texts + 1]
        is_root = is_first & is_last
        phrase_counts = np.diff(np.flatnonzero(is_first), append=len(symbols))
        yield _ParseLevel(
            np.repeat(active_texts, phrase_counts), symbols, starts, ends, is_root
        )
        if is_root.any():
            symbols = symbols[~is_root]
            starts = starts[~is_root]
            is_first = is_first[~is_root]
            active_texts = active_texts[phrase_counts > 1]


def _coin_toss_colours(symbols: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Assign colours 0 to 5 by deterministic coin tossing, keeping unequal neighbours distinct.

    Each round replaces a value with the index of the lowest bit that differs from its left
    neighbour, followed by its own bit at that index. The first symbol of a text uses index 0.
    """
    text_starts = np.flatnonzero(is_first)
    colours = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    return colours


def _find_phrase_starts(colours: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Flag text starts, and local maxima where a split leaves at least two symbols on each side."""
    is_peak = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    return is_first | (is_peak & ~np.roll(is_first, 1) & ~np.roll(is_first, -1))
