"""Row key and sampling helpers that do not require unique or non-null ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

KEY_TYPE = "STRUCT<unnumbered: BOOLEAN, id: BIGINT, content: BIGINT>"

_SAMPLE_RANGE = 1 << 40


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key(id_column: str, content: Column) -> Column:
    """Build a composite ``key`` from the row's id and content hash. Keys sort by id, with nulls last."""
    row_id = col(id_column).cast("long")
    fields = (
        row_id.isNull().alias("unnumbered"),
        row_id.alias("id"),
        xxhash64(content).alias("content"),
    )
    return struct(*fields).alias("key")


def sample_per_label(
    examples: DataFrame, column: str, sample_size: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of about ``sample_size`` distinct values per ``label``, and each label's row count.

    Assumes ``label`` has low cardinality. Sampling is based on the hash of ``column``, so it is independent of
    partitioning and duplicate values count once.
    """
    label_counts = dict(examples.groupBy("label").count().collect())
    hash_threshold = lit(0)
    for label, count in label_counts.items():
        hash_threshold = when(
            col("label") == label, _SAMPLE_RANGE * min(sample_size, count) // count
        ).otherwise(hash_threshold)
    sampled = examples.where(
        pmod(xxhash64(column), lit(_SAMPLE_RANGE)) < hash_threshold
    )
    return sampled.select("label", column).distinct(), label_counts
