"""Equi-joins that handle data skew by salting hot keys.

A small sample of the join key identifies the keys that would overload a task. Their rows are salted, and matching rows
on the other side are replicated for each salt. All other keys join as usual, and without hot keys the plan is a plain
join. Sampling affects only the partitioning, never the result.

Adaptive query execution (AQE) alone isn't enough here: it detects skew by partition input size, so it misses keys
with few input rows but a large fan-out, and it doesn't split a stage that contains several joins.
"""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, expr, isnotnull, lit

from tidewake.functions.columns import Keys, parse_expressions, to_key_list, quoted
from tidewake.operators.tables import union_all
from tidewake.session import is_tiny, shuffle_partitions

SAMPLE_RATE = 0.01
SAMPLE_SEED = 1

# Marker column added by :func:`with_sample_flag`.
SAMPLED = "_sampled"

# Keys with fewer rows than this are never worth salting.
MIN_HOT_ROWS = 2_000

# Each salt bucket holds about a quarter of an average task's rows, so that the buckets distribute evenly.
PIECES_PER_TASK = 4

# Number of hot key candidates to inspect per shuffle partition.
CANDIDATES_PER_TASK = 16


@dataclass(frozen=True)
class HotKey:
    """A skewed key's hash, its estimated output rows, the side with most of its input rows, and its salt count."""

    key_hash: int
    rows: float
    side: int
    pieces: int


@dataclass(frozen=True)
class ChildTable:
    """A table with any number of rows per parent key.

    ``sample_from`` is sampled instead of ``rows`` for hot key detection. Pass a plain scan with a similar key
    distribution when ``rows`` is expensive to compute.

    ``greatest`` names a column to replace with its maximum per parent key. The maximum is computed in the join's own
    shuffle.
    """

    rows: DataFrame
    how: str = "left"
    sample_from: DataFrame | None = None
    greatest: str | None = None


def key_hash(df: DataFrame, keys: Keys) -> str:
    """Build SQL that hashes the join key, cast to its types in ``df`` so both sides match even if their types differ."""
    casts = [
        f"try_cast({quoted(key)} AS {df.schema[key].dataType.simpleString()})"
        for key in to_key_list(keys)
    ]
    return f"xxhash64({', '.join(casts)})"


def with_sample_flag(rows: DataFrame) -> DataFrame:
    """Sample and flag rows for hot key detection in advance, during a scan that is needed anyway.

    A DataFrame that retains the ``SAMPLED`` column can be passed as ``sample_from`` and won't be sampled again.
    """
    return rows.sample(SAMPLE_RATE, SAMPLE_SEED).withColumn(SAMPLED, lit(True))


def find_hot_keys(sides: Sequence[DataFrame], hashed: str) -> list[HotKey]:
    """Find keys whose input rows, or join output across ``sides``, would fill at least half an average task.

    Returns at most four keys and sixteen salt buckets per shuffle partition.
    """
    if len(sides) == 1 and SAMPLED not in sides[0].columns and is_tiny(sides[0]):
        return []

    def sample_key_hashes(side: DataFrame, index: int) -> DataFrame:
        hashes = side.selectExpr(f"{hashed} AS key_hash", f"{index} AS side")
        return (
            hashes
            if SAMPLED in side.columns
            else hashes.sample(SAMPLE_RATE, SAMPLE_SEED + index)
        )

    num_partitions = shuffle_partitions(sides[0].sparkSession)
    sample = union_all(
        sample_key_hashes(side, index) for index, side in enumerate(sides)
    )
    hits = [f"count_if(side = {index})" for index in range(len(sides))]
    # Discount the first hit: any row can be sampled, so a single hit says nothing about a key's frequency.
    rows_sql = " * ".join(f"greatest(({hit} - 1) / {SAMPLE_RATE}D, 1D)" for hit in hits)
    aggs = parse_expressions(
        f"array({', '.join(hits)}) AS hits",
        f"count(*) / {SAMPLE_RATE}D AS inputs",
        f"{rows_sql} AS rows",
    )
    large_keys = sample.rollup("key_hash").agg(*aggs).where(f"rows >= {MIN_HOT_ROWS}")
    # The rollup's grand total sorts first. Keys past the limit produce too little output to cause a straggler.
    top_keys = large_keys.orderBy(isnotnull("key_hash"), desc("rows")).take(
        1 + CANDIDATES_PER_TASK * num_partitions
    )
    if not top_keys:
        return []
    totals, *candidates = top_keys
    total_rows = max(totals.inputs / len(sides), sum(key.rows for key in candidates))
    # A key's load is the number of average tasks that it would fill.
    loads = [
        (key, num_partitions * max(key.inputs / totals.inputs, key.rows / total_rows))
        for key in candidates
    ]
    return [
        HotKey(
            key.key_hash,
            key.rows,
            side=key.hits.index(max(key.hits)),
            pieces=2 ** math.ceil(math.log2(PIECES_PER_TASK * load)),
        )
        for key, load in loads
        if load >= 0.5
    ]


def is_hot_key_sql(hashed: str, hot_keys: Iterable[HotKey]) -> str:
    """Build a SQL predicate that checks whether a row's key is in ``hot_keys``."""
    hashes = ", ".join(f"{key.key_hash}L" for key in hot_keys)
    return f"{hashed} IN ({hashes})" if hashes else "false"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "left",
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key, salting any hot keys.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys match only if ``null_safe``. See
    :class:`ChildTable` for ``sample_from``.
    """
    keys, hashed = to_key_list(keys), key_hash(df, keys)
    hot_keys = find_hot_keys([df if sample_from is None else sample_from], hashed)
    if not hot_keys:
        return join_on(df, lookup_df, keys, how, null_safe)
    salt_count = _salt_count_sql(hashed, hot_keys)
    # The partition id distributes even exact duplicates and, unlike a random number, is stable across task retries.
    salt = _salt(f"{hashable_columns(df)}, spark_partition_id()", salt_count)
    salted_df = df.selectExpr(
        "*", f"if({is_hot_key_sql(hashed, hot_keys)}, {salt}, 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    return join_on(salted_df, replicated_df, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def join_children(
    parents: DataFrame, keys: Keys, children: Sequence[ChildTable]
) -> DataFrame:
    """Join parents to several child tables on the same key, returning one row per combination of child rows.

    Every table is shuffled once and all joins run in one stage. For a hot key, the child table with the most rows is
    salted, and the parent and its other children are replicated.
    """
    keys, hashed = to_key_list(keys), key_hash(parents, keys)
    samples = [
        child.rows if child.sample_from is None else child.sample_from
        for child in children
    ]
    # Null keys never match, so they can't cause skew: they neither fan out nor reach the shuffle.
    hot_keys = find_hot_keys([sample.dropna(subset=keys) for sample in samples], hashed)
    if not hot_keys:
        joined = parents
        for child in children:
            joined = joined.join(
                _with_max_per_key(child.rows, keys, child.greatest), keys, child.how
            )
        return joined

    salt_count = _salt_count_sql(hashed, hot_keys)
    salted_children, used_salts = [], []
    for side, child in enumerate(children):
        child_hot_keys = [key for key in hot_keys if key.side == side]
        is_salted = is_hot_key_sql(hashed, child_hot_keys)
        salt = _salt(hashable_columns(child.rows), salt_count)
        salts = f"if({is_salted}, array({salt}), sequence(0, {salt_count} - 1))"
        child_df = child.rows.selectExpr("*", f"explode({salts}) AS _salt")
        if child_hot_keys and child.greatest:
            # No single bucket has all rows of a salted key, so broadcast its maximum (one row per hot key).
            max_per_key = (
                child.rows.where(is_salted)
                .groupBy(*keys)
                .agg(F.max(child.greatest).alias("_overall"))
            )
            child_df = child_df.join(broadcast(max_per_key), keys, "left")
            child_df = child_df.withColumn(
                child.greatest, coalesce("_overall", child.greatest)
            ).drop("_overall")
        salted_children.append(
            _with_max_per_key(child_df, [*keys, "_salt"], child.greatest)
        )
        if child_hot_keys and child.how != "inner":
            used_salts.append(
                child.rows.where(is_salted).select(*keys, expr(f"{salt} AS _used"))
            )

    inner_hot_keys = [key for key in hot_keys if children[key.side].how == "inner"]
    joined = parents.selectExpr(
        "*",
        f"explode(sequence(0, {_salt_count_sql(hashed, inner_hot_keys)} - 1)) AS _salt",
    )
    if used_salts:
        # A left join would emit an unmatched row for each empty salt bucket, so replicate parents only to used salts.
        # The broadcast is bounded by one row per salt bucket of each hot key.
        joined = joined.join(broadcast(union_all(used_salts).distinct()), keys, "left")
        joined = joined.withColumn("_salt", coalesce("_used", "_salt")).drop("_used")
    # An explicit partition count stops AQE from coalescing small partitions that are about to fan out.
    joined = joined.repartition(
        shuffle_partitions(parents.sparkSession), *keys, "_salt"
    )
    for child, child_df in zip(children, salted_children):
        joined = joined.join(child_df, [*keys, "_salt"], child.how)
    return joined.drop("_salt")


def join_on(
    left: DataFrame, right: DataFrame, keys: Keys, how: str, null_safe: bool = False
) -> DataFrame:
    """Join without salting, preserving the column order of ``left``. Null keys match only if ``null_safe``."""
    aliases = {key: f"_right_{key}" for key in to_key_list(keys)}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _with_max_per_key(
    rows: DataFrame, keys: list[str], column: str | None
) -> DataFrame:
    """If ``column`` is given, replace it with its maximum per key and drop null keys, which never match in the join."""
    if column is None:
        return rows
    return rows.dropna(subset=keys).withColumn(
        column, F.max(column).over(Window.partitionBy(*keys))
    )


def _salt_count_sql(hashed: str, hot_keys: Sequence[HotKey]) -> str:
    """Build SQL that returns the number of salt buckets for a row's key."""
    branches = [
        f"WHEN {is_hot_key_sql(hashed, [key for key in hot_keys if key.pieces == count])} THEN {count}"
        for count in sorted({key.pieces for key in hot_keys})
    ]
    return f"CASE {' '.join(branches)} ELSE 1 END" if branches else "1"


def hashable_columns(rows: DataFrame) -> str:
    """Return the columns that Spark can hash as a quoted SQL column list."""
    return quoted(
        *[
            name
            for name, dtype in rows.dtypes
            if not re.search(r"\b(map<|variant\b(?!:))", dtype)
        ]
    )


def _salt(values: str, pieces: str) -> str:
    return f"int(pmod(xxhash64({values}), {pieces}))"
