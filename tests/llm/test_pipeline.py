"""End-to-end pipeline tests on a small synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    perturb_text,
    sorted_rows,
)
from tidewake.operators.tables import from_records
from tidewake.session import materialize

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
BENCHMARK_ITEM = generate_text(1, 30)
EMAIL_ADDRESS = "made.up@example.com"


@pytest.fixture
def tables(spark, tmp_path) -> str:
    from_records(
        spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_transform_rows_and_preserve_columns(spark, tables):
    original = generate_text(2, 300)
    pii_text = f"{generate_text(3, 80)} {EMAIL_ADDRESS}"
    texts = [
        None,
        "",
        "12 34",
        original,
        perturb_text(original, 1, 2),
        original,
        f"{generate_text(4, 90)} {BENCHMARK_ITEM}",
        pii_text,
    ]
    rows = [(n, text, "xx", "web", len(text or "")) for n, text in enumerate(texts)]
    rows += [
        *[(8, generate_text(5, 40), None, None, None)] * 2,
        (None, generate_text(6, 40), "xx", "web", 1),
    ]
    rows += [(9, generate_text(7, 50_000), "xx", "web", 1)]
    docs = create_documents_df(spark, rows, SCHEMA)
    rows_by_stage = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables), name)
        rows_by_stage[name] = docs.collect()
        assert docs.columns == input_columns

    def get_doc_ids(stage_name: str) -> list:
        return sorted((row.doc_id for row in rows_by_stage[stage_name]), key=str)

    assert get_doc_ids("language_id") == [3, 4, 5, 6, 7, 8, 8, 9, None]
    assert get_doc_ids("near_dedup") == [3, 6, 7, 8, 9, None]
    assert get_doc_ids("decontamination") == get_doc_ids("pii") == [3, 7, 8, 9, None]
    (changed_row,) = set(sorted_rows(rows_by_stage["pii"])) - set(
        sorted_rows(rows_by_stage["decontamination"])
    )
    assert (
        changed_row[0] == 7
        and EMAIL_ADDRESS not in changed_row[1]
        and len(changed_row[1]) == len(pii_text)
    )
    chunks = corpus_pipeline.packing(spark, docs, tables).collect()
    assert {chunk.doc_id for chunk in chunks} == {3, 7, 8, 9, None}
    assert all(chunk.offset + chunk.length <= 2048 for chunk in chunks)


def test_empty_input_returns_no_rows(spark, tables):
    create_documents_df(spark, [], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
