"""Test ProbMinHash against the probability Jaccard definition, and clustering against a pairwise comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    reference_connected_components,
    generate_text,
    perturb_text,
    sorted_rows,
)
from tidewake.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tidewake.llm.probminhash import Shingles, probability_jaccard, compute_signatures


def weights(text: str | None, shingle_size: int) -> dict[tuple, float]:
    words = re.findall(r"\w+", (text or "").lower())
    counts = Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(left: dict, right: dict) -> float:
    weight_pairs = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    if not weight_pairs:
        return 0.0
    x, y = np.array(
        [
            (left.get(shingle, 0), right.get(shingle, 0))
            for shingle in left.keys() | right.keys()
        ]
    ).T
    return sum(
        count / np.maximum(x / x_i, y / y_i).sum()
        for (x_i, y_i), count in weight_pairs.items()
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    doc_weights = [weights(text, 5) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (rows[a][1] or "") == (rows[b][1] or "")
        or reference_similarity(doc_weights[a], doc_weights[b]) >= 0.8 - 1e-9
    ]
    labels = reference_connected_components(len(rows), edges)
    clusters = [
        [doc_id for (doc_id, _), doc_label in zip(rows, labels) if doc_label == label]
        for label in labels
    ]
    canonical_ids = [
        min((n for n in ids if n is not None), default=None) for ids in clusters
    ]
    return sorted_rows(
        (n, canonical_id, len(ids), n == canonical_id)
        for (n, _), canonical_id, ids in zip(rows, canonical_ids, clusters)
    )


@given(
    st.lists(
        st.lists(st.sampled_from("abc"), max_size=20).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
@settings(deadline=None)
def test_probability_jaccard_matches_reference(texts):
    assert probability_jaccard(*Shingles.of(texts, 2)) == pytest.approx(
        reference_similarity(*(weights(t, 2) for t in texts))
    )


@pytest.mark.parametrize(
    "texts",
    [
        [generate_text(1, 900), perturb_text(generate_text(1, 900), 1, 200)],
        ["a " * 50 + "b c", "a b " + "c " * 50],
        ["a", "a b"],
    ],
)
def test_signature_collision_rate_approximates_similarity(texts):
    shingles = Shingles.of(texts, 1)
    left_signature, right_signature = compute_signatures(shingles, 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        probability_jaccard(*shingles), abs=0.03
    )
    assert (
        compute_signatures(Shingles.of(["", generate_text(9, 3), texts[0]], 1), 4096)[2]
        == left_signature
    ).all()


def test_edge_cases_chains_and_large_buckets_match_brute_force(spark):
    chain = [generate_text(1, 300)]
    for step in range(5):
        chain.append(perturb_text(chain[-1], step, 4))
    boilerplate = generate_text(2, 120)
    long_text = generate_text(3, 40_000)
    threshold_text = generate_text(4, 14)
    texts = [
        *[
            None,
            "",
            "!!!",
            "???",
            "Two words",
            "two, WORDS",
            threshold_text,
            threshold_text.rsplit(" ", 2)[0],
        ],
        *reversed(chain),
        *[
            long_text,
            perturb_text(long_text, 1, 100),
            f"{long_text[:20_000]} {generate_text(5, 5_000)}",
        ],
        *(f"{boilerplate} {generate_text(100 + n, 2 + n)}" for n in range(50)),
        *(perturb_text(generate_text(6, 150), n, 1 + n % 4) for n in range(40)),
        *[generate_text(7, 30)] * 50,
    ]
    rows = [
        *enumerate(texts),
        (None, chain[0]),
        (None, generate_text(8, 20)),
        *[(900, generate_text(9, 20))] * 2,
    ]
    assert sorted_rows(
        cluster_near_duplicates(
            create_documents_df(spark, rows), block_size=2
        ).collect()
    ) == brute_force_dedup(rows)


def test_heavily_duplicated_rows_are_kept_at_most_once(spark, as_if_large):
    unique_rows = [(n, generate_text(n, 20)) for n in range(10, 40)]
    rows = [
        *unique_rows,
        *[(1, generate_text(1, 20))] * 30,
        *[(2, generate_text(1, 20))] * 30,
        *[(None, None)] * 2,
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "map('origin', 'test') AS tags"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == sorted_rows(
        [*unique_rows, (1, generate_text(1, 20)), (None, None)]
    )
