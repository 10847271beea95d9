"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

The similarity is defined by Moulton and Jiang (2018), and the signature that estimates it by Ertl
(2020). When no shingle repeats within a text, the similarity equals the standard Jaccard index.
"""

from typing import NamedTuple

import numpy as np

from springshed.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_bounds,
    changes,
    mix64,
    bounds_to_group_ids,
    ranges,
    rolling_hashes,
)
from springshed.llm.text import TextBlock


class Shingles(NamedTuple):
    """Distinct shingles and their counts for a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, width: int) -> "Shingles":
        """Build lowercase shingles of ``width`` words. Shorter or empty texts yield one shingle."""
        words = block.lower().words()
        offsets = words.bounds[:-1] + width * np.arange(block.size)
        padded = np.zeros(len(words.starts) + width * block.size, np.uint64)
        padded[ranges(offsets, words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, 1)
        hashes = mix64(rolling_hashes(padded, width)[ranges(offsets, counts)])
        bounds = counts_to_bounds(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        group_starts = np.flatnonzero(changes(hashes, bounds_to_group_ids(bounds)))
        weights = np.diff(group_starts, append=len(hashes))
        return cls(hashes[group_starts], weights, np.searchsorted(group_starts, bounds))

    def of_text(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Return a ProbMinHash signature of ``n_slots`` 32-bit values for each text.

    Two signatures match in a slot with probability equal to the similarity of their texts.

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a
    random slot, and each slot keeps the shingle that arrives first. A process stops once it passes
    the latest arrival stored in its text's slots, since it can no longer update any of them. All
    processes advance together, a few arrivals at a time, so the cost per text is roughly its number
    of shingles plus ``n_slots * log(n_slots)``.
    """
    n_texts = len(shingles.bounds) - 1
    # Each entry packs the arrival time (high 32 bits) and the shingle fingerprint (low 32 bits).
    min_entries = np.full(n_texts * n_slots, np.iinfo(np.uint64).max)
    seeds = shingles.hashes
    rates = shingles.weights
    text_ids = bounds_to_group_ids(shingles.bounds)
    elapsed, n_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_indices = np.arange(
            n_draws, n_draws + max(n_draws // 2, 1), dtype=np.uint64
        )
        random_bits = mix64(seeds + GOLDEN_GAMMA * draw_indices[:, None])
        intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
        intervals[0] += elapsed
        arrivals = np.cumsum(intervals, axis=0)
        times = (arrivals / rates).astype(np.float32).view(np.uint32)
        entries = times.astype(np.uint64) << 32 | seeds >> 32
        slots = (
            (random_bits & 0xFFFFFFFF).view(np.int64) * n_slots >> 32
        ) + text_ids * n_slots
        np.minimum.at(min_entries, slots.ravel(), entries.ravel())
        active = np.flatnonzero(
            entries[-1] < min_entries.reshape(-1, n_slots).max(axis=1)[text_ids]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_ids = text_ids[active]
        elapsed = arrivals[-1, active]
        n_draws = n_draws + len(draw_indices)
    return min_entries.astype(np.uint32).reshape(n_texts, n_slots)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets.

    This is the sum, over shared shingles ``i``, of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for j)``.
    With the shared shingles sorted by ``x / y``, the maximum is the first term from ``i`` onwards
    and the second term before ``i``, so all inner sums can be computed from cumulative sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    indices = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[indices] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[indices[is_shared]]
    right_only_weight = right_weights.sum() - y.sum()
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left_weights.sum() - np.cumsum(x) + x
    y_prefix_sum = right_only_weight + np.cumsum(y) - y
    return float((x * y / (x_suffix_sum * y + y_prefix_sum * x)).sum())
