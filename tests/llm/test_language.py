"""Test language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    sorted_rows,
)
from tidewake.llm import plans
from tidewake.llm.language import (
    ContextTree,
    LanguageModel,
    extract_byte_ngrams,
    fit_language_model,
    identify_language,
    filter_by_language,
)

OTHER_SYLLABLES = "sch ung ei ü ach tz pf ör".split()
SENTENCES = st.lists(
    st.text("abé", min_size=1, max_size=4), min_size=1, max_size=6
).map(" ".join)


def build_context_tree(text: str, order: int) -> ContextTree:
    return ContextTree(
        *np.unique(extract_byte_ngrams(pa.array([text]), order)[0], return_counts=True),
        order,
    )


def reference_code_length(training_text: str, text: str, order: int) -> float:
    def get_context_byte_pairs(sentence: str) -> list[tuple[list[bytes], int]]:
        data = f"{' ' * order}{sentence} ".encode()
        return [
            ([data[pos - n : pos] for n in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for contexts, byte in get_context_byte_pairs(training_text):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context] for context in contexts)
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@given(SENTENCES, st.lists(SENTENCES, min_size=1, max_size=3), st.integers(0, 4))
@settings(deadline=None)
def test_code_lengths_match_reference(training_text, texts, order):
    bits, _ = LanguageModel(
        order, {"xx": build_context_tree(training_text, order)}
    ).code_lengths(pa.array(texts))
    assert bits[0].tolist() == pytest.approx(
        [reference_code_length(training_text, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"ba", b"za", b"zz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    assert np.exp2(
        -build_context_tree(generate_text(1, 50), 2).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_handles_edge_cases_ties_and_rejected_texts(spark):
    training_rows = [
        (generate_text(1, 500), "bb"),
        (generate_text(1, 500), "aa"),
        *[(generate_text(2, 500, OTHER_SYLLABLES), "cc")] * 2,
    ]
    training_rows += [(None, "dd"), ("123", "dd"), (generate_text(3, 50), None)]
    model = fit_language_model(
        create_documents_df(spark, training_rows, "text STRING, lang STRING")
    )
    mixed_text = (
        f"{generate_text(4, 2_000)} {generate_text(5, 400_000, OTHER_SYLLABLES)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        *[(None, generate_text(6, 20).upper())] * 2,
        (4, mixed_text),
    ]
    actual = identify_language(create_documents_df(spark, rows), model).collect()
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        *[(None, "aa", 0.5)] * 2,
        (4, "cc", 1.0),
    ]
    assert sorted_rows(
        (row.doc_id, row.language.lang, round(row.language[1], 6)) for row in actual
    ) == sorted_rows(expected)

    docs = create_documents_df(
        spark,
        [
            *rows[:5],
            (5, "совсем другой язык"),
            (6, generate_text(7, 9, OTHER_SYLLABLES)),
        ],
    )
    filtered_df = filter_by_language(docs, model, min_score=0.6)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [6]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = fit_language_model(
        create_documents_df(spark, [], "text STRING, lang STRING")
    )
    docs = create_documents_df(spark, [(1, "word"), (2, None)])
    assert {row.language.lang for row in identify_language(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]


def test_plan_is_accurate_on_held_out_documents(spark, folder):
    true_labels = dict(
        plans.read_table(spark, folder, "documents").select("doc_id", "lang").collect()
    )
    result_df = plans.language_id(spark, folder)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in result_df.collect()
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert "Exchange" not in get_executed_plan(result_df)
