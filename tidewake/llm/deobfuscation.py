"""Restore words obfuscated by leetspeak ("1d10t"), spacing ("i d i o t") or repetition ("idiooot").

Each text is represented as a lattice in which a character can be kept, replaced by a letter it resembles, or deleted,
at a cost reflecting how unlikely that obfuscation is. Viterbi decoding finds the path that minimizes this cost plus the
code length under a character trigram model. Two consecutive unambiguous characters determine the model state, so only
the spans around ambiguous characters need decoding. All spans in a block are decoded together.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewake.llm.arrays import (
    segment_sums,
    concat_ranges,
    find_run_offsets,
    shift_array,
)
from tidewake.llm.rows import sanitized_text
from tidewake.llm.words import SPACE, Characters
from tidewake.llm.workers import (
    Batches,
    Columns,
    map_batches,
    per_text,
    iter_text_blocks,
)

# Maps leetspeak digits and symbols to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}

# Invisible characters: the soft hyphen, zero-width spaces and joiners.
INVISIBLE_CODE_POINTS = (0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)

# Noisy channel costs, in bits, for replacing a homoglyph with a letter and for deleting a character.
_HOMOGLYPH_BITS = 3.0
_DOUBLED_BITS = 9.0
_STRETCHED_BITS = 1.5
_SPACED_BITS = 0.5
_PUNCTUATED_BITS = 5.0

# Model alphabet: 0 is the word separator, followed by a-z, one symbol for all digits, and buckets for other letters.
_NUM_SYMBOLS = 64
_DIGIT_SYMBOL = 27
_NUM_STATES = _NUM_SYMBOLS**2

# Longer ambiguous spans are decoded in chunks, each taking its initial state from the literal text.
_MAX_STEPS = 128

_ASCII_SIZE = 128
_SKIP = 0


def _build_ascii_tables() -> tuple[np.ndarray, np.ndarray]:
    symbols = np.zeros(_ASCII_SIZE, np.int32)
    substitutions = np.zeros((_ASCII_SIZE, 2), np.uint32)
    symbols[list(string.ascii_lowercase.encode())] = np.arange(1, _DIGIT_SYMBOL)
    symbols[list(string.digits.encode())] = _DIGIT_SYMBOL
    for homoglyph, letters in HOMOGLYPHS.items():
        substitutions[ord(homoglyph), : len(letters)] = list(letters.encode())
    return symbols, substitutions


_ASCII_SYMBOLS, _READINGS = _build_ascii_tables()
_IS_HOMOGLYPH = _READINGS[:, 0] > 0


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    symbols = _ASCII_SYMBOLS.take(code_points, mode="clip")
    non_ascii = np.flatnonzero(code_points >= _ASCII_SIZE)
    symbols[non_ascii] = (
        _DIGIT_SYMBOL + 1 + code_points[non_ascii] % (_NUM_SYMBOLS - _DIGIT_SYMBOL - 1)
    )
    return symbols


def _encode_states(last: np.ndarray, second_last: np.ndarray) -> np.ndarray:
    """Encode the last two symbols as a model state. A word separator resets the context."""
    return np.where(last == 0, 0, second_last * _NUM_SYMBOLS + last)


@dataclass(frozen=True)
class Lattice:
    """Candidate code points and their costs in bits for the positions of a block that need decoding."""

    places: np.ndarray
    readings: np.ndarray
    costs: np.ndarray
    # Independent spans: their offsets into ``places`` and the initial model state of each.
    bounds: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """A character trigram model storing the cost in bits of each symbol given each state."""

    bits: np.ndarray

    @classmethod
    def from_counts(cls, trigram_counts: np.ndarray) -> Self:
        """Build a model by interpolating trigram, bigram and unigram counts with Witten-Bell smoothing."""
        counts = trigram_counts.reshape(
            _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS
        ).astype(np.float64)
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            num_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + num_distinct * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
            )
        bits = -np.log2(probs).ravel()
        # Consecutive separators count as one, so the extra ones have zero cost.
        bits[0] = 0
        return cls(bits.astype(np.float32))

    def restore(self, texts: pa.Array | list[str]) -> Characters:
        """Return the most likely decoding of each text, lowercased and with single spaces between words."""
        characters, lattice = build_lattice(texts)
        characters.points[lattice.places] = self.decode(lattice)
        return characters.only(characters.points != _SKIP).squeezed()

    def restored_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.restore(texts).texts(), pa.string())

    def decode(self, lattice: Lattice) -> np.ndarray:
        """Return the code points along the Viterbi path. Each step keeps the lowest-cost path per span and state."""
        lengths = np.diff(lattice.bounds)
        span_ids = np.arange(len(lengths))
        states = lattice.states
        costs = np.zeros(len(lengths), np.float32)
        backpointers = []
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths[span_ids] > step)
            paths, arcs = np.nonzero(
                np.isfinite(lattice.costs[lattice.bounds[span_ids[active]] + step])
            )
            parents = active[paths]
            span_ids = span_ids[parents]
            states = states[parents]
            positions = lattice.bounds[span_ids] + step
            candidates = lattice.readings[positions, arcs]
            symbols = _to_symbols(candidates)
            emits = candidates != _SKIP
            costs = (
                costs[parents]
                + lattice.costs[positions, arcs]
                + emits * self.bits[states * _NUM_SYMBOLS + symbols]
            )
            states = np.where(
                emits, _encode_states(symbols, states % _NUM_SYMBOLS), states
            )
            is_last = lengths[span_ids] == step + 1
            group_keys = span_ids * _NUM_STATES + states * ~is_last
            # Non-negative floats sort in the same order as their bit patterns.
            order = np.argsort(group_keys << 31 | costs.view(np.int32), kind="stable")
            best = order[find_run_offsets(group_keys[order])[:-1]]
            span_ids = span_ids[best]
            states = states[best]
            costs = costs[best]
            backpointers.append(
                (
                    parents[best],
                    positions[best],
                    candidates[best],
                    np.flatnonzero(is_last[best]),
                )
            )
        decoded = np.zeros(len(lattice.places), np.uint32)
        paths = np.zeros(0, np.intp)
        for parents, positions, candidates, finished_paths in reversed(backpointers):
            paths = np.concatenate([paths, finished_paths])
            decoded[positions[paths]] = candidates[paths]
            paths = parents[paths]
        return decoded


def build_lattice(texts: pa.Array | list[str]) -> tuple[Characters, Lattice]:
    """Return the normalized literal characters of the texts and a lattice of alternatives for the ambiguous ones."""
    raw = Characters.of(texts)
    folded = raw.folded(signs="".join(HOMOGLYPHS))
    keep_mask = folded.is_needed()
    is_blank = folded.points == SPACE
    is_mark = (
        keep_mask & is_blank & (raw.points > SPACE) & ~shift_array(is_blank, 1, True)
    )
    marks = raw.points[is_mark]
    is_mark = is_mark[keep_mask]
    is_invisible = is_mark.copy()
    is_invisible[is_mark] = np.isin(marks, INVISIBLE_CODE_POINTS)
    characters = folded.only(keep_mask)
    code_points = characters.points
    symbols = _to_symbols(code_points)
    is_sep = code_points == SPACE

    is_inner_sep = (
        is_sep & ~shift_array(is_sep, 1, True) & ~shift_array(is_sep, -1, True)
    )
    is_inner_sep[characters.bounds[1:] - 1] = False
    is_char_sep = (
        is_inner_sep & shift_array(is_sep, 2, True) & shift_array(is_sep, -2, True)
    )
    is_spacing = (
        is_char_sep & (shift_array(is_char_sep, 2) | shift_array(is_char_sep, -2))
        | is_inner_sep & is_invisible
    )

    # Leave numbers and symbol-only runs unchanged: an obfuscated word must contain at least one actual letter.
    is_homoglyph = _IS_HOMOGLYPH.take(code_points, mode="clip")
    run_offsets = find_run_offsets(is_sep & ~is_spacing)
    in_word = (
        np.repeat(
            segment_sums(~(is_sep | is_homoglyph), run_offsets), np.diff(run_offsets)
        )
        & ~is_sep
    )
    is_homoglyph &= in_word
    is_repeat = in_word & (code_points == shift_array(code_points, 1))
    is_stretched = is_repeat & (shift_array(is_repeat, 1) | shift_array(is_repeat, -1))
    is_punctuation = is_inner_sep & is_mark

    is_ambiguous = is_homoglyph | is_repeat | is_spacing | is_punctuation
    follows_sep = shift_array(is_sep & ~is_ambiguous, 1, True)
    has_ambiguous_context = (
        shift_array(is_ambiguous, 1) | shift_array(is_ambiguous, 2)
    ) & ~follows_sep
    positions = np.flatnonzero(is_ambiguous | has_ambiguous_context)
    starts = np.flatnonzero(~has_ambiguous_context[positions])
    chunk_counts = -(-np.diff(starts, append=len(positions)) // _MAX_STEPS)
    starts = (
        np.repeat(starts, chunk_counts)
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _MAX_STEPS
    )

    letters = (
        _READINGS.take(code_points[positions], axis=0, mode="clip")
        * is_homoglyph[positions, None]
    )
    code_points[symbols == 0] = SPACE
    skip_masks = [
        mask[positions]
        for mask in (is_spacing, is_punctuation, is_stretched, is_repeat)
    ]
    skip_bits = np.select(
        skip_masks,
        [_SPACED_BITS, _PUNCTUATED_BITS, _STRETCHED_BITS, _DOUBLED_BITS],
        np.inf,
    )
    candidates = np.column_stack(
        [code_points[positions], letters, np.full(len(positions), _SKIP, np.uint32)]
    )
    costs = np.column_stack(
        [
            np.zeros(len(positions)),
            np.where(letters, _HOMOGLYPH_BITS, np.inf),
            skip_bits,
        ]
    )
    # A block ends with a separator, so negative indices wrap around to give the first text a word boundary as context.
    states = _encode_states(
        symbols[positions[starts] - 1], symbols[positions[starts] - 2]
    )
    return characters, Lattice(
        positions,
        candidates,
        costs.astype(np.float32),
        np.append(starts, len(positions)),
        states,
    )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character trigram model on the full text of all documents. Tasks sum their counts in a fixed-size array."""
    partial_counts_df = map_batches(
        docs.select(sanitized_text()), _count_trigrams, "trigram BIGINT, count BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("trigram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trigram_counts = np.zeros(_NUM_SYMBOLS**3, np.int64)
    trigram_counts[totals["trigram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel.from_counts(trigram_counts)


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``: the most likely decoding of each text, lowercased and single-spaced, or empty for null text."""
    return docs.withColumn(
        "restored",
        per_text(docs.sparkSession, sanitized_text(), model.restored_texts, "STRING"),
    )


def count_trigrams(texts: pa.Array | list[str]) -> np.ndarray:
    symbols = _to_symbols(Characters.of(texts).folded().points)
    trigrams = (
        _encode_states(shift_array(symbols, 1), shift_array(symbols, 2)) * _NUM_SYMBOLS
        + symbols
    )
    return np.bincount(trigrams[trigrams > 0], minlength=_NUM_SYMBOLS**3)


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    counts = sum(
        (count_trigrams(block["text"]) for block in iter_text_blocks(batches)),
        np.zeros(_NUM_SYMBOLS**3, np.int64),
    )
    yield {"trigram": np.flatnonzero(counts), "count": counts[counts > 0]}
