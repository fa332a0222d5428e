"""Finding license notices in documents.

Templates are winnowed to a few fingerprints each (Schleimer et al., 2003) and put into an inverted index. Every word
n-gram of a document is looked up there. Hits that lie on nearby diagonals make a candidate, which is aligned with its
template in a band around those diagonals.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewake.llm.arrays import (
    HashIndex,
    bounds_of,
    owners_of,
    run_bounds,
    sliding_argmin,
)
from tidewake.llm.license_templates import TEMPLATES
from tidewake.llm.rows import whole_text
from tidewake.llm.words import Words, grams
from tidewake.llm.workers import per_text

GRAM_WORDS = 3
WINNOW_WIDTH = 4

# In a template shorter than this, one word tells licenses apart, so all of them have to match.
EXACT_BELOW_WORDS = 12

_MATCH, _MISMATCH, _GAP = 2, -1, -1

_NOTICES = (
    "ARRAY<STRUCT<license: STRING, coverage: DOUBLE, start: BIGINT, end: BIGINT>>"
)
_NOTICE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Alignment(NamedTuple):
    """A local alignment: its score, the template's words that it ``matched``, and the stretch of the text's words."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, width: int = WINNOW_WIDTH) -> np.ndarray:
    """The positions of the hashes that are least in some window. Any ``width`` hashes in a row hold one of them."""
    return np.unique(sliding_argmin(hashes, min(width, len(hashes)))).astype(np.int64)


@lru_cache(maxsize=256)
def align(
    template: tuple[int, ...], words: tuple[int, ...], lowest: int, highest: int
) -> Alignment:
    """The best local alignment (Smith-Waterman) in which a word's position less the template's stays within limits."""
    best = Alignment(0, 0, 0, 0)
    # Each cell holds the score, matches and start of the best alignment that ends there, if that score is positive.
    above: dict[int, tuple[int, int, int]] = {}
    for row, wanted in enumerate(template):
        cells: dict[int, tuple[int, int, int]] = {}
        for column in range(max(row + lowest, 0), min(row + highest + 1, len(words))):
            score, matched, start = above.get(column - 1, (0, 0, column))
            is_match = words[column] == wanted
            cell = (
                score + (_MATCH if is_match else _MISMATCH),
                matched + is_match,
                start,
            )
            for neighbour in (above.get(column), cells.get(column - 1)):
                if neighbour and neighbour[0] + _GAP > cell[0]:
                    cell = (neighbour[0] + _GAP, *neighbour[1:])
            if cell[0] > 0:
                cells[column] = cell
                if cell[0] > best.score:
                    best = Alignment(*cell, column + 1)
        above = cells
    return best


class TemplateIndex:
    """The fingerprints of some templates, each with its template and its position there."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_coverage: float, band: int
    ):
        self.min_coverage, self.band = min_coverage, band
        self.names = [name for name, wordings in templates.items() for _ in wordings]
        worded = Words.of(
            [text for wordings in templates.values() for text in wordings]
        ).per_text()
        if not worded or min(map(len, worded)) < GRAM_WORDS:
            raise ValueError(f"need templates, each of at least {GRAM_WORDS} words")
        self.templates = [tuple(words.tolist()) for words in worded]
        hashes = [grams(words, GRAM_WORDS)[: 1 - GRAM_WORDS] for words in worded]
        chosen = [winnow(own) for own in hashes]
        self.fingerprint_counts = [len(own) for own in chosen]
        self.owners = owners_of(bounds_of(self.fingerprint_counts))
        self.positions = np.concatenate(chosen)
        self.index = HashIndex(
            np.concatenate([own[places] for own, places in zip(hashes, chosen)])
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        aligned = [
            (found, template, text)
            for text, template, diagonals in self._candidates(words)
            for found in self._align(words, text, template, diagonals)
        ]
        notices: list[list[tuple]] = [[] for _ in range(len(texts))]
        is_taken = np.zeros(len(words.hashes), bool)
        for found, template, text in sorted(
            aligned, key=lambda entry: (-entry[0].score, entry[1])
        ):
            if not is_taken[found.start : found.end].any():
                is_taken[found.start : found.end] = True
                coverage = found.matched / len(self.templates[template])
                notices[text].append(
                    (
                        self.names[template],
                        coverage,
                        *words.span(text, found.start, found.end),
                    )
                )
        return pa.array(
            [sorted(own, key=lambda notice: notice[2]) for own in notices],
            pa.list_(_NOTICE),
        )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """A text, a template, and nearby diagonals on which enough of the template's fingerprints are."""
        places, entries = self.index.probe(grams(words.hashes, GRAM_WORDS))
        texts = words.text_of(places)
        hits = np.array([places - self.positions[entries], self.owners[entries], texts])
        hits = hits[:, places + GRAM_WORDS <= words.bounds[texts + 1]]
        diagonals, templates, texts = hits[:, np.lexsort(hits)]
        is_new = (np.diff(texts, prepend=-1) != 0) | (
            np.diff(templates, prepend=-1) != 0
        )
        # A changed word spoils GRAM_WORDS n-grams; half of the rest allows for the luck of winnowing.
        share = (1 - GRAM_WORDS * (1 - self.min_coverage)) / 2
        for first, end in pairwise(
            run_bounds(np.cumsum(is_new | (np.diff(diagonals, prepend=0) > self.band)))
        ):
            if end - first >= share * self.fingerprint_counts[templates[first]]:
                yield int(texts[first]), int(templates[first]), np.unique(
                    diagonals[first:end]
                )

    def _align(
        self, words: Words, text: int, template: int, diagonals: np.ndarray
    ) -> Iterator[Alignment]:
        wanted = self.templates[template]
        if len(wanted) < EXACT_BELOW_WORDS:
            bands = [(diagonal, diagonal) for diagonal in diagonals.tolist()]
            needed = len(wanted)
        else:
            bands = [(int(diagonals[0]) - self.band, int(diagonals[-1]) + self.band)]
            needed = self.min_coverage * len(wanted)
        for lowest, highest in bands:
            first = max(lowest, int(words.bounds[text]))
            end = min(highest + len(wanted), int(words.bounds[text + 1]))
            found = align(
                wanted,
                tuple(words.hashes[first:end].tolist()),
                lowest - first,
                highest - first,
            )
            if found.matched >= needed:
                yield found._replace(start=first + found.start, end=first + found.end)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 10,
) -> DataFrame:
    """Add ``licenses``: each notice's ``license``, ``coverage``, ``start`` and ``end`` in characters, in text order.

    Coverage is the share of the template's words that are matched in order; case, punctuation and comment marks don't
    count. Up to ``band`` words in a row may be added or missing. Of overlapping notices the best aligned stays, and on
    a tie that of the earlier template. Each row is judged on its own whole text, without a shuffle, so ids and repeats
    don't matter. A null or empty text has no notices.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    index = TemplateIndex(templates, min_coverage, band)
    return docs.withColumn(
        "licenses", per_text(docs.sparkSession, whole_text(), index.scan, _NOTICES)
    )
