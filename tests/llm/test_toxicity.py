"""Test deobfuscation against exhaustive search, and toxicity accuracy on held-out data. The insults are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, generate_text
from tidewake.llm import plans
from tidewake.llm.deobfuscation import (
    CharacterModel,
    build_lattice,
    count_trigrams,
    fit_character_model,
    deobfuscate_texts,
)
from tidewake.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["idiot", "stupid", "loser"]
TEXTS = [
    f"{generate_text(n, 40)} {INSULTS[n % 3] if n % 4 == 0 else 'hello'} {generate_text(-n, 10)}"
    for n in range(240)
]
MODEL = CharacterModel.from_counts(count_trigrams(TEXTS))
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("$tup!d, L0S3R!!", "stupid loser"),
        ("bada i d i o t bada", "bada idiot bada"),
        ("s. t. u. p. 1. d", "stupid"),
        ("stu-pid lo\u200bser", "stupid loser"),
        ("iiiidiooooot stuupid", "idiot stupid"),
        ("Hello, 2024: 1337 ... bada!", "hello 2024 1337 bada"),
        ("", ""),
        (" !!! ", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(written, meant):
    assert MODEL.restore(["l o s", written, "e r"]).texts()[1] == meant


@given(st.text("lo1!e .", max_size=7))
@settings(deadline=None, max_examples=60)
def test_decoded_path_has_minimum_cost(text):
    literal, lattice = build_lattice([text])
    arcs = [
        {r: c for r, c in zip(candidates, costs) if np.isfinite(c)}
        for candidates, costs in zip(lattice.readings, lattice.costs)
    ]

    def compute_path_cost(readings) -> float:
        code_points = literal.points.copy()
        code_points[lattice.places] = readings
        counts = count_trigrams(
            ["".join(chr(code_point) for code_point in code_points if code_point)]
        )
        trigram_ids = np.flatnonzero(counts)
        return counts[trigram_ids] @ MODEL.bits[trigram_ids] + sum(
            arc_costs[reading] for arc_costs, reading in zip(arcs, readings)
        )

    assert compute_path_cost(MODEL.decode(lattice)) == pytest.approx(
        min(map(compute_path_cost, product(*arcs))), abs=1e-3
    )


def test_detects_unseen_obfuscations_and_handles_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, [*enumerate(TEXTS), (None, "idiot"), (300, None), (1, TEXTS[1])]
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 1),
        (None, 1),
        (2, None),
        (300, 0),
        (999, 1),
    ]
    character_model = fit_character_model(docs_df)
    model = fit_toxicity(
        docs_df, create_documents_df(spark, labels, LABEL_SCHEMA), character_model
    )
    toxic_texts = [
        f"{generate_text(500, 30)} {word}"
        for word in ("1d10t", "s t u p i d", "loooser")
    ] + ["x" * 600_000 + " idiot"]
    rows = [
        *((1, text) for text in toxic_texts),
        (0, None),
        (0, ""),
        *[(None, generate_text(501, 50))] * 2,
        (0, generate_text(502, 100_000)),
    ]
    scored = deobfuscate_texts(
        score_toxicity(create_documents_df(spark, rows), model), character_model
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        (row.toxicity >= 0.5) == (row.doc_id == 1) and 0 <= row.toxicity <= 1
        for row in scored
    )
    assert all(row.restored == (row.text or "") for row in scored if row.doc_id != 1)


def test_empty_training_set_predicts_non_toxic(spark, no_documents):
    model = fit_toxicity(
        no_documents,
        create_documents_df(spark, [], LABEL_SCHEMA),
        fit_character_model(no_documents),
    )
    assert score_toxicity(no_documents, model).collect() == []
    assert score_toxicity(
        create_documents_df(spark, [(1, "idiot")]), model
    ).first().toxicity == pytest.approx(1 / 3)


def test_plan_meets_f1_threshold_on_held_out_documents(spark, folder):
    held_out_df = (
        plans.toxicity(spark, folder)
        .where("held_out")
        .join(plans.read_table(spark, folder, "labels"), "doc_id")
    )
    labels, predicted = np.array(held_out_df.select("toxic", "predicted").collect()).T
    assert 2 * (labels & predicted).sum() / (labels.sum() + predicted.sum()) >= 0.85
