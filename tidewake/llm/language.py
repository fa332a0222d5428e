"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with static counts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusion). The predicted language is the one with the
shortest code length.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct, when

from tidewake.llm.arrays import (
    lengths_to_offsets,
    search_sorted,
    segment_sums,
    concat_ranges,
    struct_array,
)
from tidewake.llm.rows import sample_per_label, sanitized_text
from tidewake.llm.words import Characters
from tidewake.llm.workers import (
    Batches,
    Columns,
    iter_block_slices,
    map_batches,
    per_text,
    iter_text_blocks,
)

UNDETERMINED = "und"

# Each distinct n-gram is scored once per block, so larger blocks reduce the total work.
_BLOCK_BYTES = 1 << 21

_PREDICTION_SCHEMA = "lang STRING, score DOUBLE, bits_per_byte DOUBLE"


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. N-grams are packed into integers, with the predicted byte highest."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count, in the next shorter context, of the bytes excluded by an escape from this context.
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language, built from the counts of its distinct n-grams of ``order + 1`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        ngrams = ngrams[sort_idx]
        counts = counts[sort_idx].astype(np.float64)
        self.order, self.levels = order, []
        for length in range(order, -1, -1):
            contexts, context_idx = np.unique(
                ngrams & ((1 << 8 * length) - 1), return_inverse=True
            )
            suffixes, suffix_idx = np.unique(ngrams >> 8, return_inverse=True)
            suffix_counts = np.bincount(suffix_idx, counts)
            totals = np.bincount(context_idx, counts)
            excluded = np.bincount(context_idx, suffix_counts[suffix_idx])
            self.levels.append(
                _ContextLevel(
                    ngrams, counts, contexts, totals, np.bincount(context_idx), excluded
                )
            )
            ngrams, counts = suffixes, suffix_counts

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in zip(range(self.order, -1, -1), self.levels):
            context_idx, has_context = search_sorted(
                level.contexts, ngrams & ((1 << 8 * length) - 1)
            )
            ngram_idx, has_ngram = search_sorted(level.grams, ngrams)
            counts = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            bits[pending] += has_context * np.log2(
                (level.totals[context_idx] + level.escapes[context_idx] - excluded)
                / counts
            )
            excluded = (has_context * level.excluded[context_idx])[~has_ngram]
            ngrams = ngrams[~has_ngram] >> 8
            pending = pending[~has_ngram]
        bits[pending] += np.log2(256 - len(self.levels[-1].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (language, text) matrix of code lengths in bits, and the number of bytes encoded per text."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        dict_idx = encoded.indices.to_numpy().astype(np.intp)
        bits = [
            segment_sums(tree.bits(distinct)[inverse].take(dict_idx), offsets)
            for tree in self.trees.values()
        ]
        return np.array(bits), np.diff(offsets)

    def predict(self, texts: pa.Array) -> pa.Array:
        bits, byte_counts = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        return struct_array(
            lang=pa.array(list(self.trees)).take(bits.argmin(axis=0)),
            score=1 / np.exp2(min_bits - bits).sum(axis=0),
            bits_per_byte=min_bits / byte_counts,
        )


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams (each byte with the preceding ``order`` bytes) and each text's offsets into them.

    Texts are normalized to lowercase letters with one space after each word; digits and punctuation add little signal.
    """
    normalized = (
        text
        for block in iter_block_slices(texts)
        for text in Characters.of(texts[block]).folded("LM").squeezed().texts()
    )
    padded = [f"{' ' * order}{text} ".encode() for text in normalized]
    offsets = lengths_to_offsets([len(text) for text in padded])
    windows = np.ndarray(offsets[-1], "<i8", b"".join([*padded, bytes(8)]), strides=1)
    ngrams = np.delete(
        windows & ((1 << 8 * (order + 1)) - 1),
        concat_ranges(offsets[1:] - order, np.full(len(padded), order)),
    )
    return ngrams, offsets - order * np.arange(len(offsets))


def fit_language_model(
    docs: DataFrame, order: int = 4, sample_size: int = 5_000, max_grams: int = 200_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``sample_size`` distinct full texts per language.

    Rows with a null language or no letters are ignored. Each language keeps its ``max_grams`` most frequent n-grams,
    which caps the model size at about 15 MB per language.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    labelled = docs.select(
        col("lang").cast("string").alias("label"), sanitized_text()
    ).where("label IS NOT NULL")
    sample = sample_per_label(labelled, "text", sample_size)[0].where(
        col("text").rlike(r"\p{L}")
    )
    partial_counts = map_batches(
        sample, partial(_count_ngrams, order), "lang STRING, gram BIGINT, count BIGINT"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = (
        counts.withColumn("rank", rank).where(col("rank") <= max_grams).toArrow()
    )
    trees = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct column with the predicted ``lang``, its probability ``score`` and ``bits_per_byte``.

    Each row is scored independently on its full text, without a shuffle. Ties are broken alphabetically. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    language = expr(
        f"struct('{UNDETERMINED}' AS lang, 0D AS score, double(NULL) AS bits_per_byte)"
    )
    if model.trees:
        prediction = per_text(
            docs.sparkSession,
            sanitized_text(),
            model.predict,
            _PREDICTION_SCHEMA,
            _BLOCK_BYTES,
        )
        language = when(col("text").rlike(r"\p{L}"), prediction).otherwise(language)
    return docs.withColumn("language", language)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, whose language is in ``wanted`` (by default, any language in the model).

    A row is dropped if its text has no letters, scores below ``min_score``, or exceeds ``max_bits_per_byte``, as with
    an unknown script. If the model has no languages, every row whose text contains a letter is kept.
    """
    if not model.trees:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored = identify_language(docs.select(struct("*").alias("row"), "text"), model)
    is_wanted = col("language.lang").isin(*(model.trees if wanted is None else wanted))
    is_confident = (col("language.score") >= min_score) & (
        col("language.bits_per_byte") <= max_bits_per_byte
    )
    return scored.where(is_wanted & is_confident).select("row.*")


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["label"].unique():
            for block in iter_text_blocks(
                [batch.filter(pc.equal(batch["label"], lang))], _BLOCK_BYTES
            ):
                ngrams, counts = np.unique(
                    extract_byte_ngrams(block["text"], order)[0], return_counts=True
                )
                yield {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
