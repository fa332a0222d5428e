"""Five-stage pipeline that turns raw documents into packed training sequences. Each stage's output feeds the next.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``benchmark`` table. All but the last preserve the
columns of ``docs``, including extra ones. Every stage accepts null ids, languages and sources, and returns an empty
result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tidewake.llm.decontamination import drop_contaminated
from tidewake.llm.language import fit_language_model, filter_by_language
from tidewake.llm.near_dedup import drop_near_duplicates
from tidewake.llm.pii import pseudonymize_text
from tidewake.llm.plans import packing_manifest, pseudonym_key, read_table
from tidewake.session import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the corpus and drop texts in no known language, e.g. null, empty or without letters."""
    return filter_by_language(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Identical rows are kept only once."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` remains valid. Null texts stay null."""
    return pseudonymize_text(docs, pseudonym_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence. A null or empty text yields only its EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
