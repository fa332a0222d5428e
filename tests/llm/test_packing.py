"""Test bin completion against exhaustive search, and sequence packing as a lossless round trip."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    sorted_rows,
)
from tidewake.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from tidewake.llm.packing import assemble_sequences, tokenize_and_chunk, pack_sequences
from tidewake.llm.tokenizing import Encoder


def histogram(lengths: list[int], capacity: int) -> list[int]:
    return [lengths.count(length) for length in range(capacity + 1)]


@cache
def fewest_bins(lengths: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Return the optimal bin count, computed as the next-fit minimum over all item orderings."""
    remaining_by_length = {
        length: lengths[:n] + lengths[n + 1 :] for n, length in enumerate(lengths)
    }
    return min(
        (
            (n > room)
            + fewest_bins(remaining, capacity, (capacity if n > room else room) - n)
            for n, remaining in remaining_by_length.items()
        ),
        default=0,
    )


@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
@settings(deadline=None, max_examples=300)
def test_bin_completion_is_optimal_with_large_step_limit(lengths):
    counts = histogram(lengths, 30)
    bins = complete_bins(counts, max_steps=10**6)
    assert Counter(length for items in bins for length in items) == Counter(lengths)
    assert all(sum(items) <= 30 for items in bins)
    assert lower_bound(counts) <= len(bins) == fewest_bins(tuple(sorted(lengths)), 30)


def test_bin_completion_beats_best_fit_and_is_no_worse_when_stopped_early():
    counts = histogram([4, 4, 3, 3, 3, 3] * 50, 10)
    assert (len(best_fit_decreasing(counts)), len(complete_bins(counts, 1000))) == (
        117,
        100,
    )
    assert len(complete_bins(counts, 0)) <= 117


def test_edge_case_documents_have_every_token_packed_exactly_once(spark):
    encoder = Encoder.from_file("byte_bpe_50k.json", 0)
    tokenizer = Tokenizer.from_str(encoder.definition)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, " a" * 63),
        (5, " a" * 64),
    ]
    rows += [
        (6, generate_text(0, 20_000)),
        *((10 + n, generate_text(n, n % 40)) for n in range(200)),
    ]
    packed_df = pack_sequences(
        tokenize_and_chunk(create_documents_df(spark, rows), encoder, 64),
        64,
        shard_size=400,
    )

    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunk_ends = range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        expected += [
            (doc_id, i, token_ids[max(end - 64, 0) : end])
            for i, end in enumerate(chunk_ends)
        ]
    actual = []
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= 64
        actual += [
            (
                chunk.doc_id,
                chunk.piece,
                token_ids[chunk.offset : chunk.offset + chunk.length],
            )
            for chunk in sequence.pieces
        ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert len(sequences) <= 1.01 * sum(sequence.length for sequence in sequences) / 64


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    packed_df = pack_sequences(
        create_documents_df(spark, [(5, 9)] * 4, "length INT, offset INT"), capacity=10
    )
    assert packed_df.columns == [
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ] and "Broadcast" not in get_executed_plan(packed_df)
    assert sorted_rows(packed_df.select("sequence_id", "offset").collect()) == [
        (0, 0),
        (0, 5),
        (1, 0),
        (1, 5),
    ]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            create_documents_df(spark, [(None,), (0,), (11,), (10,)], "length INT"),
            capacity=10,
        )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        pack_sequences(
            tokenize_and_chunk(no_documents, Encoder.from_file("byte_bpe_50k.json", 0))
        ).collect()
        == []
    )
