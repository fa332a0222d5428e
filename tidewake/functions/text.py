"""Text normalization and fuzzy name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    flatten,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

# Latin letters, such as those with a stroke, that Unicode doesn't decompose into a base letter and a combining mark.
_NON_DECOMPOSABLE_LETTERS = {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}

# The accented Latin, Greek and Cyrillic letters lie below this code point.
_ACCENTED_CODE_POINT_LIMIT = 0x2000


def _build_unaccent_map() -> dict[str, str]:
    decomposed = {
        char: unicodedata.normalize("NFD", char)
        for char in map(chr, range(_ACCENTED_CODE_POINT_LIMIT))
    }
    return {
        char: parts[0]
        for char, parts in decomposed.items()
        if char.islower() and len(parts) > 1
    } | _NON_DECOMPOSABLE_LETTERS


_UNACCENT_MAP = _build_unaccent_map()


def normalize_words(text: Column | str) -> Column:
    """Tokenize text into sorted lowercase words without accents or punctuation. Return null if there are no words."""
    stripped = regexp_replace(
        lower(upper(text)), r"\p{InCombiningDiacriticalMarks}", ""
    )
    unaccented = translate(
        stripped, "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values())
    )
    words = sort_array(regexp_extract_all(unaccented, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    return nullif(words, array().cast("array<string>"))


def hash_words(words: Column | str, field: str) -> Column:
    """Compute an order-independent hash of a field's words. Hashes of multiple fields can be summed."""
    total = aggregate(
        words, lit(0).cast("long"), lambda acc, word: acc + _hash_word(word, field)
    )
    return coalesce(total, lit(0))


def deletion_hash_deltas(words: Column | str, field: str) -> Column:
    """Return the change in :func:`hash_words` for each possible single-character deletion.

    If two texts differ by one inserted, deleted, substituted or moved character, their hashes match after applying at
    most one delta to each.
    """

    def word_deltas(word: Column) -> Column:
        def deletion_delta(position: Column) -> Column:
            return _hash_word(
                overlay(word, lit(""), position, lit(1)), field
            ) - _hash_word(word, field)

        return transform(sequence(lit(1), length(word)), deletion_delta)

    return coalesce(flatten(transform(words, word_deltas)), array())


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two word arrays as 1 - (Levenshtein distance of their unshared words / length of the longer text)."""
    unshared = [
        array_join(array_except(a, b), " ") for a, b in ((left, right), (right, left))
    ]
    lengths = [length(array_join(words, " ")) for words in (left, right)]
    return 1 - levenshtein(*unshared) / greatest(*lengths, lit(1))


def _hash_word(word: Column, field: str) -> Column:
    """Hash a word to a value small enough to sum a million hashes without overflow. An empty word hashes to 0."""
    return when(word == "", 0).otherwise(shiftright(xxhash64(lit(field), word), 21))
