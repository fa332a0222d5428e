"""Test exact substring deduplication against a brute-force reference."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    perturb_text,
    sorted_rows,
)
from tests.support.faults import written_plans
from tidewake.llm import plans
from tidewake.llm.suffix_dedup import remove_duplicate_substrings
from tidewake.llm.suffix_sort import BASES, sort_suffixes


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[text[pos : pos + min_length]] > 1:
                duplicate_mask[pos : pos + min_length] = b"\1" * min_length
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(text), [(span[0], span[-1] + 1) for span in spans], kept_bytes)
        )
    return sorted_rows(results)


def collect_results(result_df) -> list[tuple]:
    rows = result_df.collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize(
    "bases",
    [BASES, (1, *BASES), (1,)],
    ids=["sound", "collides first", "always collides"],
)
@given(
    data=st.lists(st.integers(0, 2), min_size=1, max_size=40).map(bytes),
    cut=st.integers(0, 40),
)
@settings(deadline=None, max_examples=60)
def test_suffix_sort_is_correct_despite_hash_collisions(bases, data, cut):
    starts = np.arange(len(data))
    group_bounds = np.unique([0, min(cut, len(data)), len(data)])
    result = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, len(data) - starts, group_bounds, bases
    )
    for start, end in pairwise(group_bounds):
        suffixes = sorted(data[pos:] for pos in range(start, end))
        assert [data[pos:] for pos in result.order[start:end]] == suffixes
        assert result.common[start:end].tolist() == [
            -1,
            *map(len, map(os.path.commonprefix, pairwise(suffixes))),
        ]


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 100)
    long_text = generate_text(2, 30_000)
    rows = [
        *[(1, None), (2, ""), (3, "short"), (3, "short")],
        *[(4, generate_text(3, 90))] * 2,
        (None, f"{generate_text(4, 50)} {passage}"),
        (None, f"{passage} {generate_text(5, 50)}"),
        (5, f"<{passage[:399]}>"),
        (5, f"<{passage[:400]}>"),
        (6, f"{long_text} {long_text[60_000:70_000]}"),
        (7, "a" * 400),
        (8, "b" * 401),
        (9, f"x{'éß' * 50_000}y"),
        (10, "cd" * 150),
        (11, "cd" * 150),
        *[(20 + n, perturb_text(generate_text(6, 400), n, 3)) for n in range(5)],
    ]
    result_df = remove_duplicate_substrings(create_documents_df(spark, rows))
    assert collect_results(result_df) == brute_force_dedup(rows, 400)


def test_oversized_groups_are_split_without_changing_result(spark):
    rng = random.Random(1)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    shared_text = generate_text(1, 8)
    rows = [
        (n, generate_noise() + shared_text[: rng.randint(10, 40)] + generate_noise())
        for n in range(150)
    ]
    assert collect_results(
        remove_duplicate_substrings(
            create_documents_df(spark, rows), min_length=24, max_group=6
        )
    ) == brute_force_dedup(rows, 24)


def test_boilerplate_does_not_trigger_second_text_shuffle(spark, tmp_path, as_if_large):
    footer = generate_text(1, 150)
    rows = [(n, f"{generate_text(10 + n, 100)} {footer[n:]}") for n in range(40)]
    rows += [
        *[(None, footer)] * 2,
        (40, None),
        *[(50 + n, generate_text(60 + n, 20) + "ab" * (200 + n)) for n in range(12)],
    ]
    create_documents_df(spark, rows).write.parquet(
        input_path := str(tmp_path / "documents")
    )
    with written_plans() as plans_by_step:
        result_df = remove_duplicate_substrings(
            spark.read.parquet(input_path), max_group=10
        )
    assert collect_results(result_df) == brute_force_dedup(rows, 400)
    text_scan_plans = [plan for plan in plans_by_step.values() if "text#" in plan]
    assert text_scan_plans and not any("Exchange" in plan for plan in text_scan_plans)
    assert "ReusedExchange" in get_executed_plan(result_df)


def test_plan_reports_input_size_and_removes_duplicates_of_at_least_400_bytes(
    spark, tmp_path
):
    at_threshold = generate_text(1, 100)[:400]
    below_threshold = generate_text(2, 100)[:399]
    unique_text = generate_text(3, 100)[:450]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, unique_text),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = plans.suffix_dedup(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans"
    )
    expected = [
        (1, 402, 400, 1),
        (2, 402, 400, 1),
        (3, 401, 0, 0),
        (4, 401, 0, 0),
        (5, 450, 0, 0),
    ]
    assert sorted_rows(result_df.collect()) == expected


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_substrings(no_documents).collect() == []


def test_plan_matches_reference_sql_and_shuffles_texts_once(
    spark, data_root, as_if_large
):
    sf_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    connection.read_parquet(str(sf_dir / "documents.parquet")).create_view("documents")
    result_df = plans.suffix_dedup(spark, str(sf_dir))
    assert sorted_rows(result_df.collect()) == sorted_rows(
        connection.sql(plans.SUFFIX_DEDUP_SQL).fetchall()
    )
    assert "ReusedExchange" in get_executed_plan(result_df)
