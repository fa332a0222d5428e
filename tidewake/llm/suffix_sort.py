"""Suffix merge sort with logarithmic-time comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search over the length finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. The result is verified against
the raw bytes, and on a hash collision the sort is retried with a different base.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidewake.llm.arrays import (
    HASH_BASE,
    offsets_to_segment_ids,
    get_powers,
    prefix_sums,
)

BASES = tuple(pow(HASH_BASE, exponent, 1 << 64) for exponent in (1, 3, 5, 7))


class HashCollision(Exception):
    """Raised when two different substrings have the same hash."""


@dataclass(frozen=True)
class SuffixArray:
    """Suffix indices in ascending sort ``order``, and the LCP length of each with its predecessor (``common``).

    ``common`` is -1 for the first suffix of each group.
    """

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_bounds: np.ndarray,
    bases: Iterable[int] = BASES,
) -> SuffixArray:
    """Sort the suffixes of ``data`` at ``starts``, truncated to ``lengths``, within each group of ``group_bounds``."""
    for base in bases:
        try:
            return _HashedSuffixes(data, starts, lengths, base).sort(group_bounds)
        except HashCollision:
            continue
    # Fall back to byte comparison: some strings of a thousand bytes or more collide modulo 2**64 for every base.
    return _Suffixes(data, starts, lengths).sort(group_bounds)


class _Suffixes:
    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.lengths = starts, lengths
        self.longest = int(lengths.max(initial=0))
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])

    def sort(self, group_bounds: np.ndarray) -> SuffixArray:
        """Sort all groups at once with a bottom-up merge sort."""
        positions = np.arange(len(self.starts))
        group_ids = offsets_to_segment_ids(group_bounds)
        ranks = positions - group_bounds[group_ids]
        ends = group_bounds[group_ids + 1]
        order, width = positions, 1
        while width <= ranks.max(initial=0):
            next_run = positions - ranks % width + width
            left = np.flatnonzero((ranks // width % 2 == 0) & (next_run < ends))
            order = self._merge(
                order,
                left,
                next_run[left],
                np.minimum(next_run[left] + width, ends[left]),
            )
            width *= 2
        non_first = np.flatnonzero(ranks)
        lcp = np.full(len(order), -1)
        lcp[non_first] = self._verified(order[non_first - 1], order[non_first])
        return SuffixArray(order, lcp)

    def _merge(
        self,
        order: np.ndarray,
        left: np.ndarray,
        right_starts: np.ndarray,
        right_ends: np.ndarray,
    ) -> np.ndarray:
        """Merge adjacent runs: place left-run suffixes by binary search, then fill the gaps from the right runs."""
        low, high = right_starts.copy(), right_ends.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            right_suffixes = order[middle]
            left_suffixes = order[left[active]]
            lcp = self.extension(right_suffixes, left_suffixes)
            is_smaller = self._byte(right_suffixes, lcp) < self._byte(
                left_suffixes, lcp
            )
            low[active[is_smaller]] = middle[is_smaller] + 1
            high[active[~is_smaller]] = middle[~is_smaller]
        targets = left + low - right_starts
        if (np.diff(targets) <= 0).any():
            raise HashCollision
        merged = np.full(len(order), -1)
        merged[targets] = order[left]
        merged[merged < 0] = np.delete(order, left)
        return merged

    def _verified(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        lcp = self._compared(lower, upper)
        if (self._byte(lower, lcp) > self._byte(upper, lcp)).any():
            raise HashCollision
        return lcp

    def _compared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self.data, self.longest + 1)
        is_mismatch = windows[self.starts[left]] != windows[self.starts[right]]
        is_mismatch[:, -1] = True
        return np.minimum(
            is_mismatch.argmax(axis=1),
            np.minimum(self.lengths[left], self.lengths[right]),
        )

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes of each pair of suffixes."""
        return self._compared(left, right)

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.where(
            offsets < self.lengths[suffixes],
            self.data[self.starts[suffixes] + offsets].astype(np.int16),
            -1,
        )


class _HashedSuffixes(_Suffixes):
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        super().__init__(data, starts, lengths)
        powers = get_powers(base, len(data) + 1)
        self.prefixes = prefix_sums(data, powers[:-1])
        self.scales = powers[starts]

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        left_scale = self.scales[left]
        right_scale = self.scales[right]

        def hash_difference(lengths: np.ndarray) -> np.ndarray:
            # Multiply each hash by the other's power of the base to align both to the same position.
            return (
                self.prefixes[left_starts + lengths] * right_scale
                - self.prefixes[right_starts + lengths] * left_scale
            )

        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros(len(left), np.int64)
        expected_difference = hash_difference(lcp)
        for bit in reversed(range(self.longest.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                hash_difference(candidate_lcp) == expected_difference,
                candidate_lcp,
                lcp,
            )
        return lcp
