"""Cache the token ids of words within a fixed byte budget, regardless of word length."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewake.llm.arrays import (
    PrefixHashes,
    binary_array,
    get_binary_buffers,
    search_sorted,
)


class WordCache:
    """Stores each word followed by its packed token ids in one buffer. Lookups match by hash, then verify the bytes.

    Words must not be empty: the first entry is the empty word, used as the sentinel for cache misses. In addition to
    the buffer, the index takes 20 bytes per word.
    """

    def __init__(self, capacity: int):
        self._buffer = np.empty(capacity, np.uint8)
        self._bounds = np.zeros(3, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._entries = np.zeros(1, np.int32)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        hashes, order = _sorted_hashes(words)
        positions, is_found = search_sorted(self._hashes, hashes)
        entries = np.empty(len(words), np.int32)
        entries[order] = self._entries[positions] * is_found
        stored = binary_array(self._buffer, self._bounds)
        return stored.take(
            pc.if_else(pc.equal(stored.take(entries), words), entries + 1, None)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache new words and their token ids, unless the batch alone exceeds the capacity."""
        interleaved_indices = np.arange(2 * len(words)).reshape(2, len(words)).T.ravel()
        data, bounds = get_binary_buffers(
            pa.concat_arrays([words, ids]).take(interleaved_indices)
        )
        remaining_capacity = len(self._buffer) - len(data)
        if remaining_capacity < 0:
            return
        if self._bounds[-1] > remaining_capacity:
            self._shrink(min(remaining_capacity, len(self._buffer) * 7 // 8))
        used_bytes = int(self._bounds[-1])
        first_entry = len(self._bounds) - 1
        self._buffer[used_bytes : used_bytes + len(data)] = data
        self._bounds = np.concatenate(
            [self._bounds, used_bytes + bounds[1:]], dtype=np.int32
        )
        hashes, order = _sorted_hashes(words)
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._entries = np.insert(self._entries, positions, first_entry + 2 * order)

    def _shrink(self, max_bytes: int) -> None:
        """Evict entries to fit in ``max_bytes``, newest first, since frequent words tend to be cached early."""
        end = 2 * (int(np.searchsorted(self._bounds[::2], max_bytes, "right")) - 1)
        keep_mask = self._entries < end
        self._bounds, self._hashes, self._entries = (
            self._bounds[: end + 1],
            self._hashes[keep_mask],
            self._entries[keep_mask],
        )


def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in ascending order, and the original word index of each."""
    data, bounds = get_binary_buffers(words)
    hashes = PrefixHashes(data).of(bounds[:-1], bounds[1:])
    order = np.argsort(hashes)
    return hashes[order], order
