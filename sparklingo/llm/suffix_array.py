"""A suffix array over the word ids of one shard, with vectorized batch search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from sparklingo.llm.words import concat_ranges, run_start_mask

# Approximate number of occurrences processed per batch, however repetitive the texts are.
_OCCURRENCE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """The sorted suffixes of non-negative `symbols`, which must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.suffixes = _sort_suffixes(symbols)

    def find(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each given substring of `pattern`, return the range of suffixes that start with it."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        active = np.arange(len(starts))
        for depth in range(int(lengths.max(initial=0))):
            active = active[(lengths[active] > depth) & (low[active] < high[active])]
            target = pattern[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, target)
            high[active] = self._bisect(low[active], high[active], depth, target + 1)
        return low, high

    def maximal_matches(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Find all left-maximal occurrences of the given substrings and extend them to the right.

        Yields batches of (start in `pattern`, start in `symbols`, length) rows. `pattern` must
        end with a sentinel that does not occur in `symbols`.
        """
        low, high = self.find(pattern, starts, lengths)
        counts = high - low
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(counts) // _OCCURRENCE_BATCH_SIZE)
        )
        for start, stop in pairwise([*batch_starts, len(starts)]):
            query = np.repeat(np.arange(start, stop), counts[start:stop])
            text_pos = self.suffixes[concat_ranges(low[start:stop], counts[start:stop])]
            left_maximal = pattern[starts[query] - 1] != self.symbols[text_pos - 1]
            pattern_pos = starts[query[left_maximal]]
            text_pos = text_pos[left_maximal]
            length = lengths[query[left_maximal]]
            active = np.arange(len(text_pos))
            while len(active):
                offset = length[active]
                active = active[
                    pattern[pattern_pos[active] + offset]
                    == self.symbols[text_pos[active] + offset]
                ]
                length[active] += 1
            yield np.column_stack([pattern_pos, text_pos, length])

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at `depth` is >= `target`."""
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_less = self.symbols[self.suffixes[mid] + depth] < target[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane)."""
    n = len(symbols)
    suffixes, tied = np.arange(n), np.arange(n)
    ranks = symbols.astype(np.int64)
    radix = max(n, int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * radix + ranks[np.minimum(starts + prefix_length, n - 1)]
        order = np.argsort(keys)
        starts = starts[order]
        is_group_start = run_start_mask(keys[order])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffixes
