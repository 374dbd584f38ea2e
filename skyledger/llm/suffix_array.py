"""A per-shard suffix array with vectorised binary search for all suffixes of a pattern.

Symbols are positive integers. ``END`` terminates each document in the shard. ``NO_SYMBOL`` terminates
each item in a pattern and replaces out-of-vocabulary symbols, so no match crosses either sentinel.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import expand_ranges

END = 0
NO_SYMBOL = -1


class Matches(NamedTuple):
    in_pattern: np.ndarray
    in_shard: np.ndarray
    length: np.ndarray


class _MatchStep(NamedTuple):
    """Pattern suffixes and the suffix array ranges matching ``length`` and ``length + 1`` symbols."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    next_low: np.ndarray
    next_high: np.ndarray


class SuffixArray:
    """A suffix array over ``symbols`` that supports pattern items of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = symbols
        self.order = sort_suffixes(symbols, depth)
        self._before = symbols[self.order - 1]
        self._run = np.cumsum(self._before != np.roll(self._before, 1))

    def maximal_matches(self, pattern: np.ndarray, min_length: np.ndarray) -> Matches:
        """Return all maximal exact matches that meet the ``min_length`` for their start position."""
        match_batches = [np.empty((3, 0), np.int64)]
        for step in self._narrow(pattern):
            eligible = np.flatnonzero(min_length[step.starts] <= step.length)
            # Suffixes dropped from either end of the range match exactly step.length symbols.
            range_idx, ranks = expand_ranges(
                np.concatenate([step.low[eligible], step.next_high[eligible]]),
                np.concatenate([step.next_low[eligible], step.high[eligible]]),
            )
            starts = np.tile(step.starts[eligible], 2)[range_idx]
            positions = self.order[ranks]
            is_left_maximal = pattern[starts - 1] != self._before[ranks]
            matches = np.stack([starts, positions, np.full(len(starts), step.length)])
            match_batches.append(matches[:, is_left_maximal])
        return Matches(*np.hstack(match_batches))

    def longest_matches(self, pattern: np.ndarray) -> Matches:
        """Return the earliest longest match for each pattern suffix that has a match."""
        match_batches = [np.empty((3, 0), np.int64)]
        for step in self._narrow(pattern):
            ended = (step.next_low == step.next_high) & (step.length > 0)
            if ended.any():
                # Ranges for one match length are equal or disjoint, so their bounds partition the array.
                bounds = np.union1d(step.low[ended], step.high[ended])
                min_positions = np.minimum.reduceat(
                    self.order[: bounds[-1]], bounds[:-1]
                )
                positions = min_positions[np.searchsorted(bounds, step.low[ended])]
                lengths = np.full(len(positions), step.length)
                match_batches.append(np.stack([step.starts[ended], positions, lengths]))
        matches = np.hstack(match_batches)
        starts, positions, lengths = matches[:, np.argsort(matches[0])]
        # A pruned suffix's longest match is the previous suffix's match without its first symbol.
        ends = np.minimum(starts + lengths, np.append(starts[1:], len(pattern)))
        match_idx, pattern_positions = expand_ranges(starts, ends)
        offsets = pattern_positions - starts[match_idx]
        return Matches(
            pattern_positions,
            positions[match_idx] + offsets,
            lengths[match_idx] - offsets,
        )

    def _narrow(self, pattern: np.ndarray) -> Iterator[_MatchStep]:
        """Narrow each pattern suffix's search range one symbol at a time until it is empty.

        A suffix is pruned once all its occurrences can be extended to the left, since the previous
        suffix then finds the same matches. This keeps the cost linear in the match length.
        """
        starts = np.flatnonzero(pattern != NO_SYMBOL)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for length in count():
            if not len(starts):
                return
            symbol = pattern[starts + length]
            next_low = self._first_at_least(symbol, length, low, high)
            next_high = self._first_at_least(symbol + 1, length, next_low, high)
            yield _MatchStep(length, starts, low, high, next_low, next_high)
            has_match = next_low < next_high
            starts, low, high = ranges = np.stack([starts, next_low, next_high])[
                :, has_match
            ]
            same_prev_symbol = self._run[low] == self._run[high - 1]
            extends_left = same_prev_symbol & (self._before[low] == pattern[starts - 1])
            starts, low, high = ranges[:, ~extends_left]

    def _first_at_least(
        self, symbol: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of ``symbol`` at ``offset`` in ranges sharing a prefix of that length."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below = self.symbols[self.order[middle] + offset] < symbol[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols.

    Uses Manber-Myers prefix doubling; each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(size, int(rank.max())) + 1
    order = np.arange(size)
    active = np.arange(size)
    starts = np.arange(size)
    prefix_length = 1
    while len(active) and prefix_length < max(depth, 2):
        keys, sort_idx = _sort_with_indices(
            rank[starts] * base + rank[np.minimum(starts + prefix_length, size)]
        )
        order[active] = starts = starts[sort_idx]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[starts] = np.maximum.accumulate(active * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        active = active[tied]
        starts = starts[tied]
        prefix_length = 2 * prefix_length
    return order


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Packing both into an int64 sorts much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        sort_idx = np.argsort(keys, kind="stable")
        return keys[sort_idx], sort_idx
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
