"""Test embedding similarity links against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    reference_connected_components,
    sorted_rows,
)
from tidewake.llm import embedding_dedup
from tidewake.llm.embedding_dedup import SearchParams, link_embeddings
from tidewake.llm.workers import grouped

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    noise = rng.standard_normal(len(vector))
    noise -= (noise @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


def test_edge_cases_chains_and_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((150, 16)))
    vectors += (
        [make_vector_at_cosine(vectors[0], 0.975, rng) for _ in range(100)]
        + [vectors[1]] * 40
        + [vectors[1] * 3]
    )
    vectors += [
        make_vector_at_cosine(vectors[2], 0.95 + 1e-9, rng),
        make_vector_at_cosine(vectors[3], 0.95 - 1e-9, rng),
    ]
    for _ in range(6):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.96, rng))
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    labels = reference_connected_components(
        len(normalized), zip(*np.nonzero(adjacency))
    )
    expected = [
        (n, int(adjacency[n].sum()), label, n == label)
        for n, label in enumerate(labels)
    ]

    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 1000),
        (1000, None),
        *[(2000, [1.0, 2.0])] * 2,
        (None, [1e300, 2e300]),
        (None, [5.0]),
    ]
    expected += [(n, 0, n, True) for n in (*range(1000, 1008), 1000)]
    expected += [
        *[(2000, 2, 2000, True)] * 2,
        (None, 2, 2000, False),
        (None, 0, None, True),
    ]

    rows = [
        *((n, vector.tolist()) for n, vector in enumerate(vectors)),
        *edge_case_rows,
    ]
    result_df = link_embeddings(
        create_documents_df(spark, rows, SCHEMA), recall=1 - 1e-6, cell_size=16
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_recall_at_threshold_matches_calibration(spark):
    rng = np.random.default_rng(2)
    pairs = [
        (vector, make_vector_at_cosine(vector, 0.9501, rng))
        for vector in rng.standard_normal((3_000, 64))
    ]
    rows = enumerate(vector.tolist() for pair in pairs for vector in pair)
    actual = link_embeddings(create_documents_df(spark, rows, SCHEMA)).collect()
    assert all(
        row.component_id == (row.vec_id // 2 * 2 if row.n_links else row.vec_id)
        for row in actual
    )
    assert 0.985 <= np.mean([row.n_links for row in actual]) <= 1


def test_vectors_are_shuffled_only_to_tiles_with_candidates(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((2_000, 64)))
    vectors += [make_vector_at_cosine(vector, 0.99, rng) for vector in vectors[:50]]
    shuffled_row_counts = {}

    def grouped_spy(df, key):
        shuffled_row_counts["vector" in df.columns] = df.count()
        return grouped(df, key)

    monkeypatch.setattr(embedding_dedup, "grouped", grouped_spy)
    result_df = link_embeddings(
        create_documents_df(spark, enumerate(v.tolist() for v in vectors), SCHEMA),
        cell_size=50,
    )
    assert result_df.where("n_links = 1").count() == 100
    assert (
        shuffled_row_counts[False] > 5 * len(vectors)
        and 100 <= shuffled_row_counts[True] < 300
    )


def test_search_cost_scales_near_linearly():
    small, large = (
        SearchParams.calibrated(count, 0.95, 0.995, 32, 2_000, seed=1)
        for count in (10**6, 10**9)
    )
    assert large.sign_bits == small.sign_bits + 10 and large.deals < 4 * small.deals
    with pytest.raises(ValueError):
        SearchParams.calibrated(10, 0.95, 1.0, 32, 2_000, seed=1)


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(create_documents_df(spark, [], SCHEMA)).collect() == []
