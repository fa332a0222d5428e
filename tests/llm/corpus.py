"""Synthetic documents and helpers for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewake.operators.tables import from_records

SYLLABLES = "ba be bo da de di ka ki ku la le lo ma mi mu na ne no pa pe ra ri ro sa se su ta ti to va".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "digest",
    "label",
    "count",
    "start",
    "shard",
    "n",
    "size",
    "value",
    "a.b",
)


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"other{seed}x{pos}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return with_conflicting_columns(from_records(spark, rows, schema).repartition(3))


def sorted_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
