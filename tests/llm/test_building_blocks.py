"""Tests for the array, word and batch helpers used by the operators."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_connected_components
from tidewake.llm.arrays import HashIndex, get_binary_buffers, mix64, sliding_argmin
from tidewake.llm.linking import merge_labels
from tidewake.llm.words import Characters, Words
from tidewake.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    iter_block_slices,
    limit_arrow_batch_size,
    rebatch_by_key,
)

TEXTS = st.lists(st.text("aB1é .\n", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_lowercased_and_respect_text_boundaries(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert Characters.of(texts).folded().squeezed().texts() == [
        " ".join(text_words) for text_words in expected
    ]
    words = Words.of(texts)
    assert [len(text_words) for text_words in words.per_text()] == [
        len(text_words) for text_words in expected
    ]
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


@given(TEXTS, st.integers(1, 20))
@settings(deadline=None)
def test_blocks_cover_all_texts_and_only_single_text_blocks_exceed_limit(
    texts, max_bytes
):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    blocks = [array[block_slice] for block_slice in iter_block_slices(array, max_bytes)]
    assert [text for block in blocks for text in block.to_pylist()] == texts
    assert all(
        len(block) == 1 or len(get_binary_buffers(block)[0]) <= max_bytes
        for block in blocks
    )


@given(
    st.lists(st.integers(0, 5), min_size=1).map(sorted),
    st.integers(1, 4),
    st.integers(1, 40),
)
@settings(deadline=None)
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, target_size):
    batches = [
        pa.record_batch({"k": keys[start : start + batch_rows]})
        for start in range(0, len(keys), batch_rows)
    ]
    keys_per_batch = [
        batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k", target_size)
    ]
    assert sum(keys_per_batch, []) == keys and all(keys_per_batch)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(
        list(groupby(keys))
    )


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_arrow_batch_size_uses_session_config_or_library_default(spark, chosen):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})

    spark.conf.unset(BATCH_BYTES_SETTING)
    if chosen:
        spark.conf.set(BATCH_BYTES_SETTING, chosen)
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    try:
        limit_arrow_batch_size(spark)
        row_counts, sizes = zip(
            *texts_df.mapInArrow(measure_batches, "rows BIGINT, size BIGINT").collect()
        )
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert sum(row_counts) == 300
    assert max(sizes) == pytest.approx(chosen or BATCH_BYTES, abs=110_000)


@given(st.lists(st.integers(0, 3), min_size=7), st.integers(1, 7))
@settings(deadline=None)
def test_sliding_argmin_returns_first_minimum(values, width):
    expected = [
        start + int(np.argmin(values[start : start + width]))
        for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width).tolist()
        == expected
    )


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
@settings(deadline=None)
def test_hash_index_probe_returns_all_matches(entries, probes):
    matches = HashIndex(mix64(np.array(entries, np.uint64))).probe(
        mix64(np.array(probes, np.uint64))
    )
    assert list(zip(*matches)) == [
        (p, e) for p, x in enumerate(probes) for e, y in enumerate(entries) if x == y
    ]


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
@settings(deadline=None)
def test_merge_labels_assigns_minimum_label_per_component(edges):
    assert merge_labels(
        np.arange(12), *np.array(edges).T
    ).tolist() == reference_connected_components(12, edges)
