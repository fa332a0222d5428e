"""Score documents for toxicity after deobfuscating their text.

The score is a logistic function of the densities of selected words and word prefixes in the deobfuscated text. These
features (*cues*) are learned from labelled examples. Their weights are sparse and non-negative, so benign words can't
cancel them out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, xxhash64

from tidewake.llm.arrays import (
    HashIndex,
    list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    struct_array,
)
from tidewake.llm.deobfuscation import CharacterModel
from tidewake.llm.rows import sample_per_label, sanitized_text
from tidewake.llm.words import Words
from tidewake.llm.workers import (
    BLOCK_ROWS,
    Batches,
    Columns,
    map_batches,
    per_text,
    iter_text_blocks,
)
from tidewake.session import materialize_with_metrics

# Word prefixes approximate stems.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Feature density is the count per this many words, smoothed by adding as many words to the text length, then capped.
_DENSITY_WORDS = 100
_MAX_DENSITY = 1.0

# Feature selection thresholds: minimum number of toxic examples, and minimum ratio of toxic to clean frequency.
_MIN_TOXIC_EXAMPLES = 2
_MIN_LIFT = 3

_L1_PENALTY = 0.03
_L2_PENALTY = 0.001
_NUM_ITERATIONS = 60


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts an indexed set of features from texts."""

    characters: CharacterModel
    index: HashIndex

    def densities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, feature ids and densities of the features present in each text, sorted by row."""
        words = Words(self.characters.restore(texts))
        pairs = []
        for positions, hashes in _hash_features(words):
            hits, feature_ids = self.index.probe(hashes)
            pairs.append(words.text_of(positions[hits]) << 32 | feature_ids)
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        rates = (
            counts
            * _DENSITY_WORDS
            / (np.diff(words.bounds)[pairs >> 32] + _DENSITY_WORDS)
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(rates, _MAX_DENSITY)

    def listed(self, texts: pa.Array) -> pa.Array:
        rows, feature_ids, densities = self.densities(texts)
        return list_array(
            struct_array(cue=feature_ids, density=densities),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: FeatureExtractor
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        rows, feature_ids, densities = self.cues.densities(texts)
        return pa.array(
            _logistic(
                self.bias
                + np.bincount(rows, self.weights[feature_ids] * densities, len(texts))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    characters: CharacterModel,
    sample_size: int = 5_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the full texts of about ``sample_size`` documents per class (0 or 1) of ``labels.toxic``.

    Labels with a null ``doc_id`` or value are ignored, duplicate texts count once, and a text with both labels counts
    for both classes. Spark selects the ``max_features`` most informative features, and only their densities in the
    sample are collected for fitting. With fewer than two classes, the model predicts the smoothed fraction of toxic
    labels for every text.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("label")
    ).dropna()
    sampled_labels, label_counts = sample_per_label(valid_labels, "doc_id", sample_size)
    # Broadcast the sampled labels to avoid shuffling the texts. The sample size bounds the broadcast.
    sample = (
        docs.select("doc_id", sanitized_text())
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", "text")
        .distinct()
    )
    sample, n_toxic, n_clean = materialize_with_metrics(
        sample, "examples", count_if("label"), count_if(~col("label"))
    )
    prior = np.log((label_counts.get(True, 0) + 0.5) / (label_counts.get(False, 0) + 1))
    if not n_toxic or not n_clean:
        return ToxicityModel(
            FeatureExtractor(characters, HashIndex(np.zeros(0, np.uint64))),
            np.zeros(0),
            prior,
        )

    partial_counts = map_batches(
        sample,
        partial(_count_features, characters),
        "feature BIGINT, toxic BIGINT, clean BIGINT",
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = (col("toxic") / n_toxic) / ((col("clean") + 0.5) / n_clean)
    candidates = counts.where(
        (col("toxic") >= _MIN_TOXIC_EXAMPLES) & (lift >= _MIN_LIFT)
    )
    top_features = (
        candidates.orderBy((col("toxic") * log(lift)).desc(), "feature")
        .limit(max_features)
        .toArrow()
    )
    extractor = FeatureExtractor(
        characters, HashIndex(top_features["feature"].to_numpy().view(np.uint64))
    )

    features_col = per_text(
        sample.sparkSession,
        col("text"),
        extractor.listed,
        "ARRAY<STRUCT<cue: BIGINT, density: DOUBLE>>",
    )
    table = sample.select(
        xxhash64("text").alias("order"), "label", features_col.alias("cues")
    ).toArrow()
    table = table.sort_by([("order", "ascending"), ("label", "ascending")])
    weights, bias = _fit_weights(
        table["cues"].combine_chunks(), table["label"].to_numpy(), len(top_features)
    )
    return ToxicityModel(extractor, weights, bias + prior - np.log(n_toxic / n_clean))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that each text is toxic.

    Each row is scored independently on its full text, without a shuffle, so ids and duplicates have no effect. A null
    or empty text has no features and gets the model's minimum score.
    """
    return docs.withColumn(
        "toxicity", per_text(docs.sparkSession, sanitized_text(), model.score, "DOUBLE")
    )


def _hash_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and hashes of words and their prefixes. The low bits are reserved for the row index."""
    for positions, hashes in (
        (np.arange(len(words.hashes)), words.hashes),
        *map(words.prefixes, _PREFIX_LENGTHS),
    ):
        yield positions, hashes & ~np.uint64(BLOCK_ROWS - 1)


def _count_features(characters: CharacterModel, batches: Batches) -> Iterator[Columns]:
    """Count the toxic and clean texts that contain each feature, per batch."""
    for batch in batches:
        counts = pa.concat_tables(
            _count_block_features(characters, block)
            for block in iter_text_blocks([batch])
        )
        totals = counts.group_by("feature", use_threads=False).aggregate(
            [("toxic", "sum"), ("clean", "sum")]
        )
        for chunk in totals.to_batches():
            yield {
                "feature": chunk["feature"],
                "toxic": chunk["toxic_sum"],
                "clean": chunk["clean_sum"],
            }


def _count_block_features(
    characters: CharacterModel, block: pa.RecordBatch
) -> pa.Table:
    words = Words(characters.restore(block["text"]))
    rows = offsets_to_segment_ids(words.bounds)
    packed_keys = np.sort(
        np.concatenate(
            [
                hashes.view(np.int64) | rows[positions]
                for positions, hashes in _hash_features(words)
            ]
        )
    )
    packed_keys = packed_keys[find_run_offsets(packed_keys)[:-1]]
    features = packed_keys & -BLOCK_ROWS
    is_toxic = np.asarray(block["label"])[packed_keys & (BLOCK_ROWS - 1)]
    bounds = find_run_offsets(features)
    toxic_counts = np.bincount(
        offsets_to_segment_ids(bounds)[is_toxic], minlength=len(bounds) - 1
    )
    return pa.table(
        {
            "feature": features[bounds[:-1]],
            "toxic": toxic_counts,
            "clean": np.diff(bounds) - toxic_counts,
        }
    )


def _fit_weights(
    examples: pa.Array, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights using coordinate descent."""
    feature_ids, densities = (
        column.to_numpy() for column in examples.flatten().flatten()
    )
    order = np.argsort(feature_ids, kind="stable")
    rows, densities = (
        examples.value_parent_indices().to_numpy()[order],
        densities[order],
    )
    bounds = np.searchsorted(feature_ids[order], np.arange(n_features + 1))
    columns = [
        (rows[start:end], densities[start:end]) for start, end in pairwise(bounds)
    ]
    weights = np.zeros(n_features)
    bias = np.log(labels.mean() / (1 - labels.mean()))
    margins = np.full(len(labels), bias)
    for iteration in range(_NUM_ITERATIONS):
        # Most weights stay zero, so only revisit those every tenth iteration.
        for feature_id in np.flatnonzero((weights > 0) | (iteration % 10 == 0)):
            feature_rows, values = columns[feature_id]
            probs = _logistic(margins[feature_rows])
            gradient = (
                values @ (labels[feature_rows] - probs)
                - _L1_PENALTY
                - _L2_PENALTY * weights[feature_id]
            )
            hessian = values**2 @ (probs * (1 - probs)) + _L2_PENALTY
            # Clip the Newton step, which can overshoot where the curvature is low.
            step = max(
                np.clip(gradient / hessian, -2 / values.mean(), 2 / values.mean()),
                -weights[feature_id],
            )
            weights[feature_id] += step
            margins[feature_rows] += step * values
        probs = _logistic(margins)
        step = np.clip(
            (labels - probs).sum() / ((probs * (1 - probs)).sum() + 1), -1, 1
        )
        bias, margins = bias + step, margins + step
    return weights, float(bias)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
