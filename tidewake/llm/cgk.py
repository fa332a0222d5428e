"""Approximate matching of items in texts by word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word, and a random bit derived from the word and step decides whether to advance. Walks over similar sequences
resynchronize after an edit, which maps edit distance to Hamming distance. Sampling a few steps then gives a
locality-sensitive hash (LSH).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidewake.llm.arrays import HashIndex, combine, find_run_offsets
from tidewake.llm.words import Words, grams

MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, edits: INT, item_words: INT, start: BIGINT, end: BIGINT>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "edits": pa.int32(),
        "item_words": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

# Items whose lengths are within this factor share a window size.
_SIZE_RATIO = 1.25

_SAMPLED_STEPS = 3
_TABLES_PER_WALK = 4
_MAX_WALKS = 256
_CALIBRATION_TRIALS = 500

# Number of embedding elements held in memory per batch.
_EMBED_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Item:
    """An item's word hashes and the maximum number of ``edits`` allowed in a match."""

    item_id: int | None
    words: np.ndarray
    edits: int


def embed(windows: np.ndarray, walks: np.ndarray) -> np.ndarray:
    """Return the CGK embeddings: the word emitted at each step of each walk over each window.

    A walk is defined by one odd multiplier per step. Windows are padded with the word 0, which no walk advances past.
    """
    padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(
        np.arange(len(windows)) * (windows.shape[1] + 1), (len(walks), 1)
    )
    embeddings = np.empty((walks.shape[1], *positions.shape), np.uint64)
    for words, multipliers in zip(embeddings, walks.T):
        padded.take(positions, out=words, mode="clip")
        positions += (words * multipliers[:, None] >> np.uint64(63)).view(np.int64)
    return embeddings


def find_best_match(pattern: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``pattern``. Ties go to the first."""
    # Each cell encodes edits * scale + start, so a single minimum tracks both.
    scale = len(words) + 1
    row = np.arange(scale)
    insertion_costs = np.arange(scale) * scale
    for substitution_costs in ((words != word) * scale for word in pattern):
        next_row = row + scale
        np.minimum(next_row[1:], row[:-1] + substitution_costs, out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), scale), end


def apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    result = words.tolist()
    draws = (
        rng.integers(3, size=num_edits),
        rng.random(num_edits),
        rng.integers(1, 2**63, num_edits),
    )
    for edit_type, relative_position, word in zip(*draws):
        position = int(relative_position * len(result))
        result[position : position + (edit_type > 0)] = [int(word)] * int(edit_type < 2)
    return result


class _SizeClass:
    """LSH tables for items of similar length. The window size is the length of the shortest item."""

    def __init__(self, items: list[Item], recall: float, rng: np.random.Generator):
        self.items, self.size = items, len(items[0].words)
        self.edits = max(item.edits for item in items)
        self.pairs = HashIndex(
            np.unique(np.concatenate([grams(item.words, 2)[:-1] for item in items]))
        )
        num_steps = 2 * self.size
        self.walks = rng.integers(
            2**64, size=(_MAX_WALKS, num_steps), dtype=np.uint64
        ) | np.uint64(1)
        # Use stratified sampling along the walk, since adjacent steps often emit the same word.
        samples = np.arange(_SAMPLED_STEPS)[:, None, None] + rng.random(
            (_SAMPLED_STEPS, _MAX_WALKS, _TABLES_PER_WALK)
        )
        self.sampled = (samples * num_steps / _SAMPLED_STEPS).astype(np.intp)
        prefixes = np.array([item.words[: self.size] for item in items])
        self.walks = self.walks[: self._walks_needed(prefixes, recall, rng)]
        self.index = HashIndex(self._keys(prefixes, self.walks).ravel())

    def _walks_needed(
        self, prefixes: np.ndarray, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the number of walks needed to reach ``recall`` on items with the maximum allowed random edits."""
        sample_indices = rng.integers(len(prefixes), size=_CALIBRATION_TRIALS)
        edited = [
            apply_random_edits(self.items[i].words, self.items[i].edits, rng)
            + [0] * self.size
            for i in sample_indices
        ]
        missed, edited = prefixes[sample_indices], np.array(
            [words[: self.size] for words in edited], np.uint64
        )
        for count in range(1, _MAX_WALKS + 1):
            keys = [
                self._keys(windows, self.walks[count - 1 : count], count - 1)
                for windows in (missed, edited)
            ]
            is_missed = (keys[0] != keys[1]).all(axis=1)
            missed, edited = missed[is_missed], edited[is_missed]
            if len(missed) <= (1 - recall) * _CALIBRATION_TRIALS:
                return count
        raise ValueError(
            f"{_MAX_WALKS} walks don't reach a recall of {recall}; allow fewer edits"
        )

    def _keys(
        self, windows: np.ndarray, walks: np.ndarray, first_walk: int = 0
    ) -> np.ndarray:
        """Return the LSH keys for the given walks, with one row per window and one column per hash table."""
        sampled = self.sampled[:, first_walk : first_walk + len(walks)]
        batch_size = max(_EMBED_BATCH_SIZE // walks.size, 1)
        keys = [
            combine(
                embed(windows[start : start + batch_size], walks)[
                    sampled, np.arange(len(walks))[:, None]
                ]
            )
            for start in range(0, len(windows), batch_size)
        ]
        table_ids = np.arange(len(walks) * _TABLES_PER_WALK, dtype=np.uint64)
        return np.concatenate(keys, axis=-1).reshape(len(table_ids), -1).T + table_ids

    def candidates(
        self, words: Words, bigrams: np.ndarray
    ) -> list[tuple[Item, int, int, int]]:
        """Return candidates from LSH collisions as ``(item, text index, start, end)``, with the word span to verify."""
        starts = self._possible_starts(bigrams)
        collisions = []
        batch_size = max(_EMBED_BATCH_SIZE // self.walks.size, 1)
        for batch in (
            starts[first : first + batch_size]
            for first in range(0, len(starts), batch_size)
        ):
            positions = batch[:, None] + np.arange(self.size)
            ends = words.bounds[words.text_of(batch) + 1]
            keys = self._keys(
                words.hashes.take(positions, mode="clip") * (positions < ends[:, None]),
                self.walks,
            )
            key_indices, entries = self.index.probe(keys.ravel())
            collisions.append(
                np.unique(
                    entries // keys.shape[1] * len(bigrams)
                    + batch[key_indices // keys.shape[1]]
                )
            )
        if not collisions:
            return []
        item_indices, starts = np.divmod(
            np.sort(np.concatenate(collisions)), len(bigrams)
        )
        text_indices = words.text_of(starts)
        candidate_spans = []
        is_new = (np.diff(item_indices, prepend=-1) != 0) | (
            np.diff(text_indices, prepend=-1) != 0
        )
        for first, end in pairwise(
            find_run_offsets(
                np.cumsum(is_new | (np.diff(starts, prepend=0) > self.size))
            )
        ):
            item = self.items[item_indices[first]]
            text_idx = text_indices[first]
            span = starts[first] - len(item.words), starts[end - 1] + 2 * len(
                item.words
            )
            candidate_spans.append(
                (
                    item,
                    text_idx,
                    *np.clip(span, words.bounds[text_idx], words.bounds[text_idx + 1]),
                )
            )
        return candidate_spans

    def _possible_starts(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that share enough bigrams with the items.

        Each edit breaks at most two bigrams, so this filter has no false negatives.
        """
        min_hits = self.size - 1 - 2 * self.edits
        hit_counts = np.zeros(len(bigrams) + self.size, np.int32)
        hit_counts[self.pairs.probe(bigrams)[0] + 1] = 1
        np.cumsum(hit_counts, out=hit_counts)
        return np.flatnonzero(
            hit_counts[self.size - 1 : -1] - hit_counts[: len(bigrams)] >= min_hits
        )


class ItemIndex:
    """An LSH index of items, probed with a window at every word. Candidates are verified by exact edit distance."""

    def __init__(self, items: list[Item], recall: float, seed: int):
        rng, groups = np.random.default_rng(seed), []
        for item in sorted(
            items, key=lambda item: (len(item.words), item.words.tobytes())
        ):
            if not groups or len(item.words) > _SIZE_RATIO * len(groups[-1][0].words):
                groups.append([])
            groups[-1].append(item)
        self.classes = [_SizeClass(group, recall, rng) for group in groups]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match of every item found in it."""
        words = Words.of(texts)
        bigrams = grams(words.hashes, 2)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for item, text_idx, offset, end in (
            hit for group in self.classes for hit in group.candidates(words, bigrams)
        ):
            edits, start, stop = find_best_match(item.words, words.hashes[offset:end])
            if edits < best_matches[text_idx].get(id(item), (None, item.edits + 1))[1]:
                span = words.span(text_idx, offset + start, offset + stop)
                best_matches[text_idx][id(item)] = (
                    item.item_id,
                    edits,
                    len(item.words),
                    *span,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )
