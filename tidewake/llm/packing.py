"""Pack documents into fixed-capacity training sequences with little splitting or padding.

Chunks are hash-partitioned evenly into shards of bounded size. Bin packing runs on each shard's length histogram alone
and returns ranked slots. A join then assigns the n-th chunk of each length to the n-th slot of that length.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tidewake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from tidewake.llm.bin_completion import complete_bins
from tidewake.llm.rows import sanitized_text
from tidewake.llm.tokenizing import BLOCK_BYTES, Encoder
from tidewake.llm.workers import (
    Batches,
    Columns,
    grouped,
    map_batches,
    iter_text_blocks,
    rebatch_by_key,
)
from tidewake.session import materialize_with_metrics

DEFAULT_SEQUENCE_LENGTH = 2048

_CHUNKS_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLOTS_SCHEMA = (
    "shard BIGINT, length BIGINT, rank INT, sequence_id BIGINT, offset BIGINT"
)

# Number of low bits of a sequence id that hold its index within the shard. The high bits hold the shard id.
_SEQUENCE_BITS = 32


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize whole documents and split them into chunks of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (token ids as little-endian uint32). Null or empty text yields one chunk containing the end token. Each row
    is chunked independently, even if its id is null or duplicated. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), sanitized_text())
    return map_batches(
        texts, partial(_chunk_batches, encoder, capacity), _CHUNKS_SCHEMA
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    shard_size: int = 100_000,
    max_steps: int = 5_000,
) -> DataFrame:
    """Bin-pack rows by ``length`` into contiguous sequences, adding ``sequence_id`` and ``offset`` columns.

    Every row, including duplicates, is placed exactly once and keeps its other columns. Chunks of equal length are
    interchangeable and fill their slots in input order. Each shard has about ``shard_size`` chunks and never uses more
    sequences than best-fit decreasing would; ``max_steps`` limits backtracking per shard.

    Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    indexed = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        col("length").cast("long").alias("length"),
        monotonically_increasing_id().alias("n"),
    )
    invalid_count_expr = count_if(
        ~coalesce(col("length").between(1, capacity), lit(False))
    )
    materialized, num_chunks, num_invalid = materialize_with_metrics(
        indexed, "pieces", count("*"), invalid_count_expr
    )
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length between 1 and {capacity}"
        )

    sharded = materialized.withColumn(
        "shard", pmod(xxhash64("n"), lit(max(math.ceil(num_chunks / shard_size), 1)))
    )
    histograms = grouped(sharded.groupBy("shard", "length").count(), "shard")
    slots = map_batches(
        histograms, partial(_plan_slots, capacity, max_steps), _SLOTS_SCHEMA
    )
    ranked = sharded.withColumn(
        "rank", row_number().over(Window.partitionBy("shard", "length").orderBy("n"))
    )
    # Force a sort-merge join. The planner estimates the size of the slots from the small histograms and would
    # broadcast them, but there is one slot per chunk.
    return ranked.join(slots.hint("merge"), ["shard", "length", "rank"]).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its total ``length``, concatenated ``ids`` and chunk positions (``pieces``)."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
        )
    )


def _chunk_batches(
    encoder: Encoder, capacity: int, batches: Batches
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        token_ids, doc_offsets = encoder.encode(block["text"])
        doc_chunk_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        rows = offsets_to_segment_ids(doc_chunk_offsets)
        chunk_indices = np.arange(doc_chunk_offsets[-1])
        starts = np.maximum(
            doc_offsets[rows + 1]
            - (doc_chunk_offsets[rows + 1] - chunk_indices) * capacity,
            doc_offsets[rows],
        )
        split_offsets = np.append(starts, len(token_ids))
        yield {
            "doc_id": block["doc_id"].take(rows),
            "piece": chunk_indices - doc_chunk_offsets[rows],
            "start": starts - doc_offsets[rows],
            "length": np.diff(split_offsets),
            "ids": binary_array(token_ids, split_offsets),
        }


def _plan_slots(capacity: int, max_steps: int, batches: Batches) -> Iterator[Columns]:
    for histograms in rebatch_by_key(batches, "shard"):
        shards, lengths, counts = (
            histograms[name].to_numpy() for name in ("shard", "length", "count")
        )
        for start, end in pairwise(find_run_offsets(shards)):
            length_counts = np.zeros(capacity + 1, np.int64)
            length_counts[lengths[start:end]] = counts[start:end]
            sequences = complete_bins(length_counts.tolist(), max_steps)
            sequence_offsets = lengths_to_offsets(
                [len(sequence) for sequence in sequences]
            )
            slot_lengths = np.array(
                [length for sequence in sequences for length in sequence]
            )
            sequence_indices = offsets_to_segment_ids(sequence_offsets)
            token_offsets = lengths_to_offsets(slot_lengths)
            yield {
                "shard": np.full(len(slot_lengths), shards[start]),
                "length": slot_lengths,
                "rank": np.argsort(np.argsort(slot_lengths, kind="stable"))
                - lengths_to_offsets(length_counts)[slot_lengths]
                + 1,
                "sequence_id": (shards[start] << _SEQUENCE_BITS) + sequence_indices,
                "offset": token_offsets[:-1]
                - token_offsets[sequence_offsets[sequence_indices]],
            }
