"""An Aho-Corasick automaton over word ids, stored in flat arrays.

The patterns are all sliding word windows (n-grams) of a set of items. An explicit trie would need a
node for every word of every window, so the trie is implicit in the items' ``words`` array: a state
is the position of its word sequence's first occurrence, plus the sequence's length (its depth). The
next word at that position is an implicit transition; only the other transitions, the branches, are
stored. Each window adds at most one branch, so the automaton takes about 35 bytes per item word,
regardless of window size.

Every suffix of a window prefix is also in the trie, so a state's failure link leads to the same
sequence without its first word. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from springshed.llm.arrays import counts_to_bounds, changes, bounds_to_group_ids, ranges

# Sentinel for item separators and out-of-vocabulary words. Position 0 holds one and is the root.
_NO_WORD = -1

# Long runs of in-vocabulary words are split into lanes of this size, scanned in lockstep.
_LANE_WORDS = 64


class WordAutomaton(NamedTuple):
    """Array representation of the automaton.

    The first ``shared[p]`` words at position ``p`` also occur at the prior position ``earlier[p]``.
    ``branches`` holds sorted (state, word) keys, and ``targets`` their destination positions.
    ``accepting`` holds the sorted keys of accepting states, repeated for each of the ``items`` that
    contain the pattern.
    """

    window: int
    shortest: int
    vocabulary: np.ndarray
    words: np.ndarray
    shared: np.ndarray
    earlier: np.ndarray
    branches: np.ndarray
    targets: np.ndarray
    accepting: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, window: int) -> "WordAutomaton":
        """Build the automaton from the items' concatenated word hashes and their word counts.

        An item shorter than ``window`` forms a single pattern.
        """
        vocabulary, ids = np.unique(hashes, return_inverse=True)
        item_starts = counts_to_bounds(counts + 1)[:-1] + 1
        words = np.full(len(hashes) + len(counts) + 1, _NO_WORD, np.int32)
        positions = ranges(item_starts, counts).astype(np.int32)
        words[positions] = ids
        shared = np.zeros(len(words), np.min_scalar_type(window))
        earlier = np.zeros_like(words)
        widths = np.minimum(counts, window)
        shortest = int(widths[counts > 0].min(initial=window))
        automaton = cls(
            window,
            shortest,
            vocabulary,
            words,
            shared,
            earlier,
            *[np.zeros(0, int)] * 4
        )

        # Insert all positions level by level. The first to need a branch creates it and drops out.
        branches = [np.array([np.iinfo(np.int64).max])]
        targets = [np.zeros(1, np.int32)]
        for depth in range(window):
            positions = positions[words[positions + depth] != _NO_WORD]
            diverging = positions[
                words[positions + depth] != words[earlier[positions] + depth]
            ]
            keys = automaton._branch_key(
                earlier[diverging], depth, words[diverging + depth]
            )
            keys, first_idx, branch_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            branches.append(keys)
            targets.append(diverging[first_idx])
            is_duplicate = targets[-1][branch_idx] != diverging
            earlier[diverging[is_duplicate]] = targets[-1][branch_idx[is_duplicate]]
            positions = positions[~np.isin(positions, targets[-1], kind="table")]
            shared[positions] += 1
        branches, targets = _sort_by_key(
            np.concatenate(branches), np.concatenate(targets)
        )

        n_patterns = (counts - widths + 1) * (counts > 0)
        items = bounds_to_group_ids(counts_to_bounds(n_patterns)).astype(np.int32)
        states = automaton._first_place(ranges(item_starts, n_patterns), widths[items])
        accepting, items = _sort_by_key(
            automaton._state_key(states, widths[items]), items
        )
        is_distinct = changes(accepting, items)
        return cls(
            *automaton[:-4],
            branches,
            targets,
            accepting[is_distinct],
            items[is_distinct]
        )

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and pattern index of every match in a batch of texts."""
        results = [np.zeros((3, 0), np.int64)]
        ends, positions, depths = np.hstack(
            [results[0], *self._scan(self._ids(hashes), bounds)]
        )
        while len(ends):
            keys = self._state_key(positions, depths)
            patterns = np.searchsorted(self.accepting, keys)
            is_accepting = self.accepting.take(patterns, mode="clip") == keys
            results.append(np.stack([ends - depths, ends, patterns])[:, is_accepting])
            active = depths > self.shortest
            ends, (positions, depths) = ends[active], self._fail(
                positions[active], depths[active]
            )
        return tuple(np.hstack(results))

    def holders(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the items containing each pattern, concatenated, and the count per pattern."""
        counts = (
            np.searchsorted(self.accepting, self.accepting[patterns], "right")
            - patterns
        )
        return self.items[ranges(patterns, counts)], counts

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.full(len(hashes), _NO_WORD)
        ids = np.searchsorted(self.vocabulary, hashes)
        return np.where(self.vocabulary.take(ids, mode="clip") == hashes, ids, _NO_WORD)

    def _scan(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (end offset, position, depth) for states deep enough to match."""
        in_vocab = np.append(ids != _NO_WORD, False)
        is_boundary = np.zeros(len(ids) + 1, bool)
        is_boundary[bounds] = True
        boundaries = np.flatnonzero(is_boundary | changes(in_vocab))
        is_run = in_vocab[boundaries[:-1]] & (np.diff(boundaries) >= self.shortest)
        run_starts = boundaries[:-1][is_run]
        run_ends = boundaries[1:][is_run]
        n_lanes = -((run_starts - run_ends) // _LANE_WORDS)
        lane_starts = np.repeat(run_starts, n_lanes) + _LANE_WORDS * ranges(0, n_lanes)
        lane_ends = np.minimum(lane_starts + _LANE_WORDS, np.repeat(run_ends, n_lanes))
        # A state depends only on the last window of words, so start that far back to warm it up.
        cursors = np.maximum(
            lane_starts - self.window + 1, np.repeat(run_starts, n_lanes)
        )
        lanes = np.stack(
            [
                cursors,
                np.zeros_like(cursors),
                np.zeros_like(cursors),
                lane_starts,
                lane_ends,
            ]
        )
        while lanes.size:
            cursors, positions, depths, lane_starts, lane_ends = lanes
            self._read(positions, depths, ids[cursors])
            cursors += 1
            yield lanes[:3, (depths >= self.shortest) & (cursors > lane_starts)]
            lanes = lanes[:, cursors < lane_ends]

    def _read(self, positions: np.ndarray, depths: np.ndarray, ids: np.ndarray) -> None:
        """Advance each state in place by one in-vocabulary word.

        Follows failure links until a transition exists; the root has one for every such word.
        """
        pending = np.arange(len(ids))
        while len(pending):
            position = positions[pending]
            depth = depths[pending]
            word = ids[pending]
            keys = self._branch_key(position, depth, word)
            branch_idx = np.searchsorted(self.branches, keys)
            has_branch = self.branches[branch_idx] == keys
            failed = ~has_branch & (
                (depth == self.window) | (self.words[position + depth] != word)
            )
            positions[pending] = np.where(
                has_branch, self.targets[branch_idx], position
            )
            depths[pending] = depth + 1
            pending = pending[failed]
            positions[pending], depths[pending] = self._fail(
                position[failed], depth[failed]
            )

    def _fail(
        self, positions: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._first_place(positions + 1, depths - 1), depths - 1

    def _first_place(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Move each position, in place, to the first occurrence of its next ``depths`` words."""
        active = np.arange(len(positions))
        while len(active):
            active = active[
                (depths[active] <= self.shared[positions[active]])
                & (positions[active] > 0)
            ]
            positions[active] = self.earlier[positions[active]]
        return positions

    def _state_key(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return positions.astype(np.int64) * (self.window + 1) + depths

    def _branch_key(
        self, positions: np.ndarray, depths: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        return self._state_key(positions, depths) * len(self.vocabulary) + ids


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]
