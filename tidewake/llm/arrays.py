"""NumPy utilities for hashing and for ragged arrays, stored as a flat array plus segment ``offsets``."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

_POWER_CACHE_SIZE = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence of hashes along the first axis into a single hash."""
    combined = np.zeros(hashes.shape[1:], np.uint64)
    for component in hashes:
        combined *= np.uint64(HASH_BASE)
        combined += component
    return mix64(combined)


def get_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, modulo 2**64."""
    return (
        _cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else _compute_powers(base, count)
    )


def _compute_powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


@lru_cache(maxsize=2)
def _cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _POWER_CACHE_SIZE)


def prefix_sums(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted prefix sums modulo 2**64, starting with the empty prefix."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, weights, out=sums[1:])
    return np.cumsum(sums, out=sums)


class PrefixHashes:
    """Polynomial prefix hashes of an array, for hashing any slice in constant time."""

    def __init__(self, values: np.ndarray):
        self._prefixes = prefix_sums(values, get_powers(HASH_BASE, len(values) + 1)[1:])
        self._unshift = get_powers(pow(HASH_BASE, -1, 1 << 64), len(values))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the leftmost."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def shift_array(values: np.ndarray, steps: int, fill_value: int = 0) -> np.ndarray:
    """Shift values right by ``steps`` (left if negative), padding with ``fill_value``."""
    shifted = np.full_like(values, fill_value)
    if steps > 0:
        shifted[steps:] = values[:-steps]
    else:
        shifted[:steps] = values[-steps:]
    return shifted


def search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a non-empty sorted array, returning their indices and a mask of the keys found."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


class HashIndex:
    """An inverted index from well-mixed hashes to their entries. A bitmap prefilter rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self._entries = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._entries]
        bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the index entry for every match, ordered by position."""
        candidates = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self._hashes, hashes[candidates])
        counts = np.searchsorted(self._hashes, hashes[candidates], "right") - starts
        return (
            np.repeat(candidates, counts),
            self._entries[concat_ranges(starts, counts)],
        )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow string or binary array, along with its value offsets."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a flat array in an Arrow binary array without copying the data."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
