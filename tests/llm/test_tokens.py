"""Test token IDs against the tokenizers library and verify their round trip through Parquet."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    sorted_rows,
)
from tidewake.llm import plans, tokenizing
from tidewake.llm.token_files import (
    TokenFileLayout,
    read_shards,
    read_tokens,
    write_tokens,
)
from tidewake.llm.tokenizing import Encoder
from tidewake.llm.word_cache import WordCache

FRAGMENTS = [
    *"aZ1.,!$'s \n\t\x00é中Σİ\U0001f600\u0301\xa0\x85\u2028\u3000",
    "<|endoftext|>",
    "\x01x \x02",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def codec(request) -> tuple[Encoder, Tokenizer]:
    encoder = Encoder.from_file(request.param, end_id=1)
    return encoder, Tokenizer.from_str(encoder.definition)


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def expected_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_per_word_encoding_matches_full_text_encoding(codec):
    encoder, tokenizer = codec

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            expected_token_ids(tokenizer, text) for text in texts
        ]

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(codec, monkeypatch):
    monkeypatch.setattr(
        tokenizing._get_word_encoder(codec[0].definition), "cache", WordCache(1_000)
    )
    for seed in range(6):
        assert encode_to_lists(codec[0], [generate_text(seed, 20 * seed)]) == [
            expected_token_ids(codec[1], generate_text(seed, 20 * seed))
        ]


@given(
    st.lists(
        st.sets(st.text("ab\x00", min_size=1, max_size=4).map(str.encode), max_size=8)
    ),
    st.integers(0, 120),
)
@settings(deadline=None, max_examples=300)
def test_cache_respects_byte_capacity_and_handles_hash_collisions(batches, capacity):
    # Words that differ only in trailing zero bytes have the same hash.
    cache = WordCache(capacity)
    all_words = sorted(set().union(*batches))
    for words in map(sorted, batches):
        cache.add(
            pa.array(words, pa.binary()),
            pa.array([word * 2 for word in words], pa.binary()),
        )
        lookups = zip(
            all_words, cache.get(pa.array(all_words, pa.binary())).to_pylist()
        )
        hits = {word: ids for word, ids in lookups if ids is not None}
        assert all(ids == word * 2 for word, ids in hits.items())
        assert 3 * sum(map(len, hits)) <= capacity


def test_full_cache_evicts_newest_entries_and_rejects_oversized_words():
    cache = WordCache(20)
    words = [b"first", b"second", b"third", b"long" * 10]
    for index, word in enumerate(words):
        cache.add(pa.array([word]), pa.array([b"id%d" % index]))
    assert cache.get(pa.array(words)).to_pylist() == [b"id0", None, b"id2", None]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Encoder.from_file("byte_bpe_50k.json", 1).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition), 1)
    texts = ["One, two.\nThree", ""]
    assert encode_to_lists(encoder, texts) == [
        expected_token_ids(Tokenizer.from_str(encoder.definition), text)
        for text in texts
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order_with_configured_layout(
    spark, tmp_path, encoding, stored_as
):
    encoder = Encoder.from_file("word_bpe_49k.json", 1)
    tokenizer = Tokenizer.from_str(encoder.definition)
    path = str(tmp_path / "out")
    rows = [
        (None, "no id"),
        (7, None),
        (7, ""),
        *[(-1, "twice")] * 2,
        (8, generate_text(0, 100_000)),
    ]
    rows += [(500 - n, generate_text(n, 200)) for n in range(300)]
    write_tokens(
        create_documents_df(spark, rows),
        path,
        encoder,
        TokenFileLayout(encoding, 20_000, 4_000, 8),
        shards=3,
    )

    actual = read_tokens(spark, path).orderBy("start").collect()
    assert sorted_rows((row.doc_id, row.ids) for row in actual) == sorted_rows(
        (doc_id, expected_token_ids(tokenizer, text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert sum(shard.n_tokens for shard in read_shards(spark, path).collect()) == sum(
        row.n_tokens for row in actual
    )

    footer = pq.read_metadata(max((tmp_path / "out" / "tokens").glob("*.parquet")))
    ids_column = footer.row_group(0).column(4)
    assert (
        footer.num_row_groups > 1
        and stored_as in ids_column.encodings
        and ids_column.has_offset_index
    )
    assert footer.row_group(0).column(1).has_column_index
    filtered_plan = get_executed_plan(
        read_tokens(spark, path).where("doc_id = 300").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,300)" in filtered_plan and "ids" not in filtered_plan


def test_empty_input_writes_empty_token_files(spark, no_documents, tmp_path):
    write_tokens(
        no_documents, str(tmp_path / "out"), Encoder.from_file("word_bpe_49k.json", 1)
    )
    assert read_tokens(spark, str(tmp_path / "out")).collect() == []


def test_plan_checksums_match_reference_tokenizer(spark, data_root):
    tokenizer = Tokenizer.from_str(Encoder.from_file("word_bpe_49k.json", 1).definition)
    start, expected = 0, []
    for row in (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array(expected_token_ids(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(
        plans.token_output(spark, str(data_root / "sf0.001")).collect()
    ) == sorted_rows(expected)
