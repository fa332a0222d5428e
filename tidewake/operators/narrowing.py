"""Join a large table to an incremental batch without shuffling the large table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    left,
    length,
    lit,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from tidewake.functions.columns import Keys, to_key_list, quoted
from tidewake.operators.joins import join_on, lookup_join
from tidewake.operators.tables import Tables
from tidewake.session import is_tiny

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

KEY_RANGES = 32

# Callback that persists tables for reuse and returns the DataFrames that consumers should read.
TableFilter = Callable[[Tables], Tables]


def range_column(key: str) -> str:
    """Return the name of the partition column of a table partitioned by ranges of ``key``."""
    return f"{key}_range"


def key_range_partition(rows: DataFrame, key: Column) -> Column:
    """Map a key to one of ``KEY_RANGES`` partitions. Adjacent keys are co-located, as they tend to change together.

    Each bucket covers about a million integers, one day, or strings that differ only in their last six characters.
    Buckets are assigned round-robin, so the partition count is independent of the number of keys.
    """
    match rows.select(key).schema[0].dataType:
        case IntegralType():
            bucket = shiftright(key.cast("long"), 20)
        case DateType():
            bucket = unix_date(key)
        case StringType():
            bucket = xxhash64(left(key, length(key) - 6))
        case _:
            bucket = lit(0)
    return pmod(coalesce(bucket, lit(0)), lit(KEY_RANGES)).cast("int")


class KeyRangeStats(NamedTuple):
    """Min, max and null statistics for the keys in one key range partition."""

    number: int
    has_null: bool
    least: Any
    greatest: Any


@dataclass(frozen=True)
class SmallSide:
    """A join input that is usually small, such as the keys of one batch. Joins are null-safe.

    Its size is estimated once. If it ``fits`` the broadcast limit, it is broadcast; otherwise joins use a salted shuffle.
    """

    rows: DataFrame
    keys: list[str]
    fits: bool
    spans: list[KeyRangeStats] | None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Keys | None = None) -> "SmallSide":
        """Estimate the size of ``rows`` and collect key range statistics. ``keys`` defaults to all columns."""
        keys = to_key_list(keys or rows.columns)
        key = col(quoted(keys[0]))
        row_bytes_sql = " + ".join(
            f"coalesce(octet_length(string({quoted(name)})), 0) + 16"
            for name in rows.columns
        )
        supports_pruning = isinstance(
            rows.schema[keys[0]].dataType, IntegralType | StringType | DateType
        )
        key_aggs = (
            [bool_or(key.isNull()), F.min(key), F.max(key)] if supports_pruning else []
        )
        by_range = rows.groupBy(key_range_partition(rows, key).alias("_range"))
        range_stats = by_range.agg(*key_aggs, expr(f"sum({row_bytes_sql})")).collect()
        can_broadcast = sum(row[-1] for row in range_stats) <= MAX_BROADCAST_BYTES
        return cls(
            rows,
            keys,
            can_broadcast,
            (
                [KeyRangeStats(*row[:-1]) for row in range_stats]
                if supports_pruning
                else None
            ),
        )

    def pick(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` with a matching key, using range pruning and a semi join."""
        return self.join_to(self.narrow(table), "semi")

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` by key range to enable partition pruning and data skipping on Parquet statistics."""
        if self.spans is None:
            return table
        key = col(quoted(self.keys[0]))
        partition_column = range_column(self.keys[0])
        is_partitioned = partition_column in table.columns

        def build_range_predicate(stats: KeyRangeStats) -> Column:
            in_range = key.between(stats.least, stats.greatest) | (
                key.isNull() & stats.has_null
            )
            return (
                in_range & (col(partition_column) == stats.number)
                if is_partitioned
                else in_range
            )

        return table.where(
            reduce(or_, map(build_range_predicate, self.spans), lit(False))
        )

    def omit(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` without a matching key, using an anti join."""
        return self.join_to(table, "anti")

    def join_to(self, table: DataFrame, how: str = "left") -> DataFrame:
        if self.fits:
            return join_on(table, broadcast(self.rows), self.keys, how, null_safe=True)
        lookup_df = (
            self.rows.select(self.keys).distinct()
            if how in ("semi", "anti")
            else self.rows
        )
        return lookup_join(table, lookup_df, self.keys, how, null_safe=True)


def prefilter(
    tables: Tables, filter_df: DataFrame, keys: Keys, keep: TableFilter | None = None
) -> Tables:
    """Filter tables by the join keys in ``filter_df`` to reduce a later shuffle. Matching rows are always retained.

    The size of the key set is estimated once. If it can be broadcast, only matching rows remain; otherwise only rows
    outside the key ranges are dropped. Spark's built-in runtime filter is not applied if the build side exceeds 10 MB.

    ``keep`` is called only after exact filtering, so it never accidentally receives most of a table.
    """
    if all(map(is_tiny, tables.values())):
        return tables
    small_side = SmallSide.measure(
        filter_df.select(to_key_list(keys)).dropna().distinct()
    )
    filtered_tables = {
        name: small_side.pick(df) if small_side.fits else small_side.narrow(df)
        for name, df in tables.items()
    }
    return keep(filtered_tables) if keep and small_side.fits else filtered_tables
