"""Test decontamination against a reference edit distance, using synthetic benchmark items."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    perturb_text,
    sorted_rows,
)
from tidewake.llm import plans
from tidewake.llm.cgk import Item, ItemIndex, find_best_match, apply_random_edits
from tidewake.llm.decontamination import drop_contaminated, find_contamination
from tidewake.llm.words import Words

ITEMS = [generate_text(n, 8 + 2 * n) for n in range(30)]
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=6),
    st.lists(st.integers(1, 3), max_size=9),
)
@settings(deadline=None)
def test_find_best_match_minimizes_edit_distance(item, words):
    edits, start, end = find_best_match(np.array(item), np.array(words))
    spans = [
        words[a:b] for a in range(len(words) + 1) for b in range(a, len(words) + 1)
    ]
    assert (
        edits
        == edit_distance(item, words[start:end])
        == min(edit_distance(item, span) for span in spans)
    )


def test_recall_meets_target_at_max_edits():
    index = ItemIndex(
        [
            Item(n, hashes, len(hashes) // 5)
            for n, hashes in enumerate(Words.of(ITEMS).per_text())
        ],
        0.98,
        seed=1,
    )
    rng = np.random.default_rng(7)
    contaminated_texts = []
    for trial in range(600):
        words = ITEMS[trial % 30].split()
        edited = [
            words[n] if n < len(words) else f"w{n}"
            for n in apply_random_edits(np.arange(len(words)), len(words) // 5, rng)
        ]
        contaminated_texts.append(
            f"{generate_text(100 + trial, trial % 9)} {' '.join(edited)} {generate_text(900 + trial, trial % 7)}"
        )
    matched_ids = [
        [match["item_id"] for match in matches]
        for matches in index.matches(contaminated_texts).to_pylist()
    ]
    assert all(ids in ([], [trial % 30]) for trial, ids in enumerate(matched_ids))
    assert sum(map(len, matched_ids)) >= 0.97 * len(contaminated_texts)


def test_handles_edge_cases_with_multi_block_benchmark(spark):
    item = ITEMS[6]
    long_text = generate_text(50, 150_000)
    items = [
        *enumerate(ITEMS),
        (6, item),
        (None, generate_text(60, 10)),
        (40, None),
        (41, "ba"),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "ba"),
            (4, perturb_text(item, 1, 5)),
            (5, item[:50]),
            (6, item[50:]),
        ],
        *[(None, f"É: {item.upper()}!")] * 2,
        (7, f"{long_text} {item}"),
        (8, generate_text(60, 10)),
    ]
    actual = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
        block_bytes=4_000,
    ).collect()
    expected = [
        *[(n,) for n in range(1, 7)],
        *[(None, (6, 0, 20, 3, 3 + len(item)))] * 2,
        (7, (6, 0, 20, len(long_text) + 1, len(long_text) + 1 + len(item))),
        (8, (None, 0, 10, 0, len(generate_text(60, 10)))),
    ]
    assert sorted_rows(
        (row.doc_id, *map(tuple, row.leaks)) for row in actual
    ) == sorted_rows(expected)


def test_empty_benchmark_drops_no_documents(spark):
    docs = create_documents_df(spark, [(1, ITEMS[0]), (2, None)]).withColumnRenamed(
        "key", "leaks"
    )
    assert sorted_rows(
        drop_contaminated(
            docs, create_documents_df(spark, [], BENCHMARK_SCHEMA)
        ).collect()
    ) == sorted_rows(docs.collect())


def test_plan_flags_contaminated_documents_without_shuffle(spark, folder):
    items = [
        row.text.lower()
        for row in plans.read_table(spark, folder, "benchmark").collect()
    ]
    docs = plans.read_table(spark, folder, "documents").collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text.lower() for item in items)
    }
    result_df = plans.decontamination(spark, folder)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(expected_ids)
    )
    assert "Exchange" not in get_executed_plan(result_df)
