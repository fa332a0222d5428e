"""Weighted word shingles, probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

The similarity measure is from Moulton and Jiang (2018) and reduces to standard Jaccard when no shingle repeats. The
signatures follow Ertl, "ProbMinHash" (2020).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tidewake.llm.arrays import (
    HASH_BASE,
    combine,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    find_run_offsets,
)
from tidewake.llm.words import Words, grams

# Shingle hashes are truncated to leave the high bits for the text index, so a single sort orders a whole block.
_HASH_BITS = 48

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct shingle hashes for each text in a batch, with weights normalized to sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[str], size: int) -> Self:
        """Extract shingles with log-scaled frequency weights. A text shorter than ``size`` words is one shingle."""
        words = Words.of(texts)
        word_counts = np.diff(words.bounds)
        text_ids = offsets_to_segment_ids(words.bounds)
        hashes = grams(words.hashes, size)
        is_valid = np.arange(size, len(hashes) + size) <= np.repeat(
            words.bounds[1:], word_counts
        )
        for length in np.unique(word_counts[(word_counts > 0) & (word_counts < size)]):
            starts = words.bounds[:-1][word_counts == length]
            hashes[starts], is_valid[starts] = (
                combine(words.hashes[starts + np.arange(length)[:, None]]),
                True,
            )
        packed_keys = np.sort(
            (
                text_ids << _HASH_BITS
                | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            )[is_valid]
        )
        run_offsets = find_run_offsets(packed_keys)
        distinct_keys = packed_keys[run_offsets[:-1]]
        weights = 1 + np.log(np.diff(run_offsets))
        offsets = np.searchsorted(
            distinct_keys, np.arange(len(word_counts) + 1) << _HASH_BITS
        )
        weights /= np.repeat(segment_sums(weights, offsets), np.diff(offsets))
        return cls(distinct_keys & ((1 << _HASH_BITS) - 1), weights, offsets)

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[segment], self.weights[segment]


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature per text. Two texts match in a slot with probability equal to their similarity.

    Each shingle generates arrivals from a Poisson process, with its weight as the rate and its hash as the seed. Every
    arrival goes to a random slot, and each slot keeps the shingle with the earliest arrival. Sampling for a shingle
    stops once its arrival time exceeds the maximum across its text's slots, so most shingles need only one draw.
    """
    num_texts = len(shingles.bounds) - 1
    # Each slot packs the arrival time into its high 32 bits and the truncated shingle hash into its low 32 bits.
    # Positive floats sort in the same order as their bit patterns.
    slots = np.full(num_texts * num_slots, np.iinfo(np.uint64).max, np.uint64)
    seeds = shingles.hashes.view(np.uint64)
    text_ids = offsets_to_segment_ids(shingles.bounds)
    mean_intervals = (1 / shingles.weights).astype(np.float32)
    last_times = np.zeros(len(seeds), np.float32)
    num_draws = 0
    while len(seeds):
        # Later rounds take more draws at once for short texts, whose few shingles need many arrivals to fill the slots.
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        draws = mix64(seeds + (draw_indices * np.uint64(HASH_BASE))[:, None])
        uniform = (
            (draws >> np.uint64(41)).astype(np.float32) + np.float32(0.5)
        ) * np.float32(2**-23)
        times = -np.log(uniform) * mean_intervals
        for arrival in times:
            arrival += last_times
            last_times = arrival
        slot_indices = text_ids * num_slots + (
            (draws & _LOW_32_MASK) * np.uint64(num_slots) >> _HALF_WORD_BITS
        ).view(np.int64)
        packed_arrivals = times.view(np.uint32).astype(np.uint64) << _HALF_WORD_BITS | (
            seeds & _LOW_32_MASK
        )
        np.minimum.at(slots, slot_indices.ravel(), packed_arrivals.ravel())
        active = np.flatnonzero(
            packed_arrivals[-1]
            < slots.reshape(num_texts, num_slots).max(axis=1)[text_ids]
        )
        seeds = seeds[active]
        text_ids = text_ids[active]
        mean_intervals = mean_intervals[active]
        last_times = last_times[active]
        num_draws += len(draw_indices)
    return (slots & _LOW_32_MASK).reshape(num_texts, num_slots)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two ``(hashes, weights)`` pairs.

    For weights x and y, this is the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]). With
    shingles sorted by x / y, the maximum is the y term for j < i and the x term for j >= i.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices], kind="stable")
    x = left[1][left_indices[order]]
    y = right[1][right_indices[order]]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
