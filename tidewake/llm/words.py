"""Vectorized tokenization of text blocks into flat arrays. A word is a lowercase run of letters, marks and digits."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidewake.llm.arrays import (
    PrefixHashes,
    lengths_to_offsets,
    combine,
    mix64,
    shift_array,
)

SPACE = ord(" ")

# Unicode has no letter or digit beyond this code point.
_MAX_LETTER_CODE_POINT = 0x33479


@cache
def folding(categories: str = "LMN", signs: str = "") -> np.ndarray:
    """Build a case-folding lookup table. Code points not in the Unicode ``categories`` or ``signs`` map to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code_point in range(_MAX_LETTER_CODE_POINT + 1):
        character = chr(code_point)
        if unicodedata.category(character)[0] in categories or character in signs:
            folded = character.casefold()
            table[code_point] = ord(
                folded if len(folded) == 1 else character.lower()[0]
            )
    return table


@dataclass(frozen=True)
class Characters:
    """Texts stored as a flat array of code points. Each text has one trailing space, included in its ``bounds``."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[str]) -> Self:
        texts = texts if isinstance(texts, list) else texts.to_pylist()
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(code_points, lengths_to_offsets([len(text) + 1 for text in texts]))

    def folded(self, categories: str = "LMN", signs: str = "") -> "Characters":
        return Characters(folding(categories, signs).take(self.points), self.bounds)

    def only(self, mask: np.ndarray) -> "Characters":
        """Filter characters by a boolean mask, which must keep the trailing space of each text."""
        dropped_indices = np.flatnonzero(~mask)
        return Characters(
            self.points[mask],
            self.bounds - np.searchsorted(dropped_indices, self.bounds),
        )

    def is_needed(self) -> np.ndarray:
        """Return a mask that drops each text's leading spaces and collapses consecutive spaces."""
        is_space = self.points == SPACE
        mask = ~(is_space & shift_array(is_space, -1))
        mask[self.bounds[1:] - 1] = True
        for text_index in np.flatnonzero(is_space[self.bounds[:-1]]):
            first = self.bounds[text_index]
            last = self.bounds[text_index + 1] - 1
            if first < last:
                mask[first + mask[first:last].argmax()] = False
        return mask

    def squeezed(self) -> "Characters":
        return self.only(self.is_needed())

    def texts(self) -> list[str]:
        joined = self.points.tobytes().decode("utf-32-le")
        return [
            joined[start : end - 1] for start, end in pairwise(self.bounds.tolist())
        ]


class Words:
    """Tokenized case-folded texts: per-word ``hashes``, ``starts`` and ``ends``, and per-text word ``bounds``."""

    def __init__(self, characters: Characters):
        is_word_char = characters.points != SPACE
        boundaries = np.flatnonzero(is_word_char != shift_array(is_word_char, 1))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self._origins = characters.bounds
        self._slices = PrefixHashes(characters.points)
        self.hashes = mix64(self._slices.of(self.starts, self.ends))

    @classmethod
    def of(cls, texts: pa.Array | list[str]) -> Self:
        return cls(Characters.of(texts).folded())

    def per_text(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds)]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the zero-based character offsets of the word range ``[start, end)`` within its text."""
        return int(self.starts[start] - self._origins[text_index]), int(
            self.ends[end - 1] - self._origins[text_index]
        )

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least ``length`` characters.

        Prefix hashes are distinct from whole-word hashes.
        """
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[word_indices]
        return word_indices, mix64(~self._slices.of(starts, starts + length))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word. The last n-grams of a text extend past its end."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    return combine(sliding_window_view(padded, size)[:-1].T)
