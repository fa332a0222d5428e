"""Test license detection on notices embedded in synthetic text."""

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
from tidewake.llm.arrays import mix64
from tidewake.llm.license_templates import TEMPLATES
from tidewake.llm.licenses import TemplateIndex, align, scan_licenses, winnow

INDEX = TemplateIndex(TEMPLATES, min_coverage=0.8, band=10)
WORDS = st.lists(st.integers(1, 3), max_size=10).map(tuple)


def detect_notices(*texts: str) -> list[list[tuple]]:
    results = zip(texts, INDEX.scan(list(texts)).to_pylist())
    return [
        [(n["license"], n["coverage"], text[n["start"] : n["end"]]) for n in notices]
        for text, notices in results
    ]


@given(WORDS, WORDS)
@settings(deadline=None)
def test_wide_band_finds_optimal_local_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, column in np.ndindex(len(template), len(words)):
        diagonal_score = scores[row, column] + (
            2 if template[row] == words[column] else -1
        )
        scores[row + 1, column + 1] = max(
            0, diagonal_score, scores[row, column + 1] - 1, scores[row + 1, column] - 1
        )
    assert align(template, words, -10, 10).score == scores.max()


def test_winnowing_selects_sparse_fingerprints_covering_every_window():
    positions = winnow(mix64(np.arange(1000, dtype=np.uint64)), 4)
    assert (
        np.diff(positions, prepend=-1, append=1000).max() <= 4 and len(positions) < 450
    )


def test_every_template_matches_its_own_license():
    for name, variants in TEMPLATES.items():
        for notices in detect_notices(
            *(
                f"{generate_text(1, 20)}\n{variant}\n{generate_text(2, 20)}"
                for variant in variants
            )
        ):
            assert [notice[:2] for notice in notices] == [(name, 1.0)]


def test_edits_reduce_coverage_until_notice_is_undetected():
    mit_text = TEMPLATES["MIT"][0]
    commented = (
        mit_text.upper()
        .replace("\n", "\n * ")
        .replace("FREE OF", "ENTIRELY AND FOREVER FREE OF")
    )
    (full_match,), (edited_match,), truncated_matches = detect_notices(
        commented, perturb_text(mit_text, 1, 8), mit_text[: len(mit_text) // 2]
    )
    assert (
        full_match[:2] == ("MIT", 1.0)
        and full_match[2].startswith("PERMISSION")
        and full_match[2].endswith("SOFTWARE")
    )
    assert (
        edited_match[0] == "MIT"
        and 0.85 < edited_match[1] < 0.95
        and truncated_matches == []
    )


def test_short_names_must_match_exactly_and_within_one_text():
    assert detect_notices(
        "GNU General Public License, version 1", "All rights", "reserved"
    ) == [[], [], []]
    assert [notice[0] for notice in detect_notices("é CC BY 4.0, CC BY 4.0")[0]] == [
        "CC-BY-4.0"
    ] * 2


def test_edge_case_rows_are_scanned_independently(spark, no_documents):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, "Under the MIT License")] * 2,
        (3, f"{long_text} CC0 1.0"),
    ]
    actual = scan_licenses(
        create_documents_df(spark, rows).withColumnRenamed("key", "licenses")
    ).collect()
    trailing_notice = ("CC0-1.0", 1.0, len(long_text) + 1, len(long_text) + 8)
    expected = [(1,), (2,), *[(None, ("MIT", 1.0, 6, 21))] * 2, (3, trailing_notice)]
    assert sorted_rows(
        (row.doc_id, *map(tuple, row.licenses)) for row in actual
    ) == sorted_rows(expected)
    assert scan_licenses(no_documents).collect() == []


def test_plan_detects_license_mentions_without_shuffle(spark, folder):
    result_df = plans.license_scan(spark, folder)
    license_pattern = "(?i)apache license, version|the mit license|public license, version|cc by-nc 4|all rights reserved"
    expected = (
        plans.read_table(spark, folder, "documents")
        .where(f"text RLIKE '{license_pattern}'")
        .select("doc_id")
        .collect()
    )
    actual = result_df.where("n_notices > 0").select("doc_id").collect()
    assert (
        expected and set(expected) <= set(actual) and len(actual) < 1.2 * len(expected)
    )
    assert "Exchange" not in get_executed_plan(result_df)
