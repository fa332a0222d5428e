"""Customer entity resolution: primary key changes, accounts linked by shared orders, and fuzzy duplicate matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    flatten,
    lit,
    when,
)

from tidewake.functions.text import (
    normalize_words,
    edit_similarity,
    deletion_hash_deltas,
    hash_words,
)
from tidewake.operators.graph import (
    connected_components,
    resolve_chains,
    build_group_edges,
)
from tidewake.operators.joins import lookup_join
from tidewake.operators.state import first_rows_per_key, last_per_key
from tidewake.session import materialize

_MATCH_COLUMNS = ("customer_name", "city", "state", "country")
_NORMALIZED_COLUMNS = tuple(f"folded_{name}" for name in _MATCH_COLUMNS)


def build_key_lineage(events: DataFrame, key: str) -> DataFrame:
    """Map each changed id to its ``next_id``, its ``final_id`` and the number of ``hops`` to reach it.

    A primary key change appears in the log as a delete and an insert with the same LSN. If an id changed more than
    once, its latest change is used. Ids in a cycle have no ``final_id``.
    """

    def select_ids(op: str, image: str, alias: str) -> DataFrame:
        return (
            events.where(col("op") == op)
            .select("source.lsn", col(image)[key].alias(alias))
            .dropna()
        )

    # A deleted id maps to the largest inserted id other than itself, so only the top two inserts per LSN are needed.
    inserts = first_rows_per_key(
        select_ids("c", "after", "next").distinct(), "lsn", [desc("next")], 2
    )
    key_changes = lookup_join(
        select_ids("d", "before", "node"), inserts, "lsn", "inner"
    ).where("node != next")
    return resolve_chains(last_per_key(key_changes, "node", ["lsn", "next"])).toDF(
        key, "next_id", "final_id", "hops"
    )


def account_groups(order_events: DataFrame) -> DataFrame:
    """Find connected components of customers linked by orders that were reassigned between them."""
    order_customers = order_events.select(
        "after.order_id", "after.customer_id"
    ).dropna()
    groups = connected_components(
        build_group_edges(order_customers, "order_id", "customer_id")
    )
    return groups.toDF("customer_id", "group_id", "group_size")


def duplicate_customers(customers: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Find likely duplicate customers, using the smallest id in each group as ``person_id``.

    Matching ignores case, accents, punctuation and word order. Two records are candidates if they have the same
    registration date and their name, city, state and country differ by at most one typo. They match if the similarity
    of the full records is at least ``min_similarity``. Customers with the same name but different dates do not match.

    A null city is imputed from records with the same name and date, a null date from those with the same name and city,
    and a null state or country from those with the same city, where unambiguous. Records with no name, or with neither
    city nor date, are excluded. ``similarity`` ranges from 0 to 1 and compares each record with its ``person_id`` record.
    """
    normalized_columns = [
        normalize_words(name).alias(alias)
        for name, alias in zip(_MATCH_COLUMNS, _NORMALIZED_COLUMNS)
    ]
    records = customers.select(
        "customer_id", *_MATCH_COLUMNS, "registration_date", *normalized_columns
    )
    records = records.dropna(subset=["customer_id", "folded_customer_name"])
    records = materialize(
        records.dropna("all", subset=["folded_city", "registration_date"]), "customers"
    )
    name, city, state, country = _NORMALIZED_COLUMNS
    imputed_df = _impute_nulls(
        records, records, [city, state, country], by=[name, "registration_date"]
    )
    imputed_df = _impute_nulls(
        imputed_df, records, ["registration_date"], by=[name, city]
    )
    imputed_df = _impute_nulls(imputed_df, records, [state, country], by=[city])
    date_tokens = array_compact(array(col("registration_date").cast("string")))
    tokens = flatten(array_compact(array(*_NORMALIZED_COLUMNS, date_tokens)))
    record_hash = sum(hash_words(column, column) for column in _NORMALIZED_COLUMNS)
    imputed_df = materialize(
        imputed_df.withColumns({"words": tokens, "spelling": record_hash}), "customers"
    )

    # Use variants as blocking keys and link each record to its block's smallest id to avoid all-pairs comparisons.
    hash_deltas = array_distinct(
        concat(
            array(lit(0)),
            *(deletion_hash_deltas(column, column) for column in _NORMALIZED_COLUMNS),
        )
    )
    variants = imputed_df.withColumn("change", explode(hash_deltas))
    variants = variants.select(
        "customer_id", expr("xxhash64(spelling + change, registration_date) AS variant")
    )
    candidates = build_group_edges(
        materialize(variants, "variants"), "variant", "customer_id"
    ).distinct()
    matches = _compared(materialize(candidates, "candidates"), imputed_df).where(
        col("similarity") >= min_similarity
    )

    groups = connected_components(matches).toDF("high", "low", "group_size")
    return _compared(materialize(groups, "matches"), imputed_df).selectExpr(
        "high AS customer_id",
        "low AS person_id",
        "group_size",
        "similarity",
        *_MATCH_COLUMNS,
    )


def _impute_nulls(
    df: DataFrame, reference_df: DataFrame, columns: list[str], by: list[str]
) -> DataFrame:
    """Fill nulls in ``columns`` where the ``reference_df`` rows with the same ``by`` key have one distinct non-null value."""
    fill_values = [
        when(F.min(column) == F.max(column), F.min(column)).alias(f"usual_{column}")
        for column in columns
    ]
    joined_df = lookup_join(
        df,
        reference_df.dropna(subset=by).groupBy(by).agg(*fill_values),
        by,
        sample_from=reference_df,
    )
    return joined_df.withColumns(
        {column: coalesce(column, f"usual_{column}") for column in columns}
    ).select(df.columns)


def _compared(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add a ``similarity`` score and the ``high`` record's match columns to each (``high``, ``low``) id pair."""
    with_high_record = lookup_join(
        pairs,
        records.selectExpr("customer_id AS high", "words", *_MATCH_COLUMNS),
        "high",
    )
    with_both_records = lookup_join(
        with_high_record,
        records.selectExpr("customer_id AS low", "words AS others"),
        "low",
        sample_from=pairs,
    )
    return with_both_records.withColumn(
        "similarity", edit_similarity("words", "others")
    )
