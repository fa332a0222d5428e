"""Benchmark decontamination: detect exact and approximate matches of benchmark items in training documents.

The benchmark is indexed in blocks of bounded size, and each block's index is broadcast. The documents are scanned once
per block and never shuffled.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tidewake.llm.cgk import MATCHES_SCHEMA, Item, ItemIndex
from tidewake.llm.rows import sanitized_text
from tidewake.llm.words import Words
from tidewake.llm.workers import iter_block_slices, per_text
from tidewake.session import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.98,
    min_words: int = 5,
    block_bytes: int = 4 * 1024**2,
    seed: int = 1,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items (``item_id``, ``text``) found in each document, sorted by ID.

    An item matches if inserting, deleting or substituting at most ``max_edit_rate`` of its words gives a span of the
    document, ignoring case and punctuation. Each leak contains ``item_id``, ``edits``, ``item_words``, and the
    ``start`` and ``end`` character offsets of the best match. Exact matches are always found; those at the edit limit
    are found with a probability of roughly ``recall`` or higher. Every leak is verified by exact edit distance.

    Rows are processed independently, so document IDs and duplicates have no effect, and null or empty text has no
    leaks. Items that are null or shorter than ``min_words`` are skipped, as they are not evidence of contamination.
    Benchmark rows are deduplicated.
    """
    if not (0 <= max_edit_rate < 0.5 and 0 < recall <= 1 and min_words >= 2):
        raise ValueError(
            "need 0 <= max_edit_rate < 0.5, 0 < recall <= 1 and min_words >= 2"
        )
    scanned_df = docs.withColumn("leaks", array().cast(MATCHES_SCHEMA))
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, max_edit_rate, min_words, block_bytes)
    ):
        if block_idx:
            # Materialize between blocks so that tasks hold only one index in memory at a time.
            scanned_df = materialize(scanned_df, "scanned")
        matches = per_text(
            docs.sparkSession,
            sanitized_text(),
            ItemIndex(items, recall, seed).matches,
            MATCHES_SCHEMA,
        )
        scanned_df = scanned_df.withColumn(
            "leaks", sort_array(concat("leaks", matches))
        )
    return scanned_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    scanned_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return scanned_df.where("size(leaks) = 0").select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_edit_rate: float, min_words: int, block_bytes: int
) -> Iterator[list[Item]]:
    distinct_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitized_text()
    ).distinct()
    num_blocks = math.ceil(
        (distinct_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
    )
    for block_idx in range(num_blocks):
        rows = distinct_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).toArrow()
        texts = rows["text"].combine_chunks()
        word_hashes = [
            hashes
            for block in iter_block_slices(texts)
            for hashes in Words.of(texts[block]).per_text()
        ]
        yield [
            Item(item_id, hashes, math.floor(max_edit_rate * len(hashes) + 1e-9))
            for item_id, hashes in zip(rows["item_id"].to_pylist(), word_hashes)
            if len(hashes) >= min_words
        ]
