"""Tokenize texts using a tokenizer file from the ``tokenizers`` library.

The library spends most of its time normalizing and splitting words that it has seen before. To avoid this, texts are
split at boundaries that no token can cross, and each distinct word is encoded once per Python worker. The token ids are
identical to those from encoding the whole text.
"""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tidewake.llm.arrays import binary_array, get_binary_buffers, shift_array
from tidewake.llm.word_cache import WordCache

BLOCK_BYTES = 1 << 21

# Cache size per Python worker, enough for the token ids of about 800,000 typical words.
CACHE_BYTES = 24 << 20

# Pre-tokenizer patterns where whitespace after a visible character, or punctuation after a letter, starts a new word.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
_PUNCTUATION = ".,!?;:#$%&*"

# Separates words that are encoded in one call. It contains a word boundary itself, so it can't occur inside a word.
_SEPARATOR = "\x01x \x02"
_WORDS_PER_CALL = 16

_VISIBLE, _LETTER, _BLANK, _MARK = 1, 2, 4, 8


def _build_byte_classes() -> bytes:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[ord("!") :] = _VISIBLE
    byte_classes[list(string.ascii_letters.encode())] |= _LETTER
    byte_classes[list(b" \n")] |= _BLANK
    byte_classes[list(_PUNCTUATION.encode())] |= _MARK
    return byte_classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's JSON definition, which is serialized to the executors, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | os.PathLike, end_id: int) -> Self:
        """Load a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR`` if it is set."""
        return cls(
            Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8"),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets. ``end_id`` is the only special token added."""
        ids, bounds = _get_word_encoder(self.definition).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _WordEncoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_word_local = _is_word_local(json.loads(definition))
        self.cache = WordCache(CACHE_BYTES)
        if self.is_word_local:
            self.tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.is_word_local:
            encoded = pa.array(self._ids(texts.to_pylist()), pa.list_(pa.uint32()))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        data, text_bounds = get_binary_buffers(texts)
        split_points = _word_bounds(data, text_bounds)
        words = binary_array(data, split_points).dictionary_encode()
        packed_ids, word_bounds = get_binary_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view("<u4"),
            word_bounds[np.searchsorted(split_points, text_bounds)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding and caching any cache misses."""
        cached_ids = self.cache.get(words)
        if not cached_ids.null_count:
            return cached_ids
        missing_words = words.filter(cached_ids.is_null())
        ids = self._encode_words(missing_words.to_numpy(zero_copy_only=False).tolist())
        self.cache.add(missing_words, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        lines = [
            _SEPARATOR.encode().join([*batch, b""]).decode()
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(lines)), "<u4")
        is_separator = ids == self.tokenizer.token_to_id(_SEPARATOR)
        bounds = np.concatenate(
            [[0], np.flatnonzero(is_separator) - np.arange(len(words))]
        )
        return binary_array(ids[~is_separator], bounds)

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> _WordEncoder:
    return _WordEncoder(definition)


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return word offsets: text boundaries, whitespace after a visible character, and punctuation after a letter."""
    byte_classes = np.frombuffer(
        (data.tobytes() + b" ").translate(_BYTE_CLASSES), np.uint8
    )
    is_boundary = (
        (shift_array(byte_classes, 1) * np.uint8(_BLANK // _VISIBLE)) & byte_classes
    ) > 0
    # Characters with these UTF-8 lead bytes may be non-ASCII whitespace.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _is_word_local(definition: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids word by word as for the whole text."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    normalizes_locally = all(
        step["type"] in ("NFC", "Lowercase")
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in get_steps(definition["normalizer"], "normalizers")
    )
    match get_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = pattern in _WORD_PATTERNS
        case _:
            splits_words = False
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(f" \n{_PUNCTUATION}")
        for token in definition["added_tokens"]
    )
    return (
        normalizes_locally
        and splits_words
        and not has_cross_word_tokens
        and not definition["model"].get("dropout")
    )
