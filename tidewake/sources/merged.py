"""Merge-on-read tables that support incremental writes without a full rewrite and key lookups without a full scan.

Each write is appended as one commit, range-partitioned and sorted by key. Readers merge the appended rows with the
latest base snapshot. Size-tiered compaction of small commits keeps the number of directories bounded, and a row is
rewritten only once the newer commits together have grown to the size of its own directory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from tidewake.functions.columns import Keys, to_key_list, quoted
from tidewake.functions.events import get_ordering_columns, last_where
from tidewake.operators.narrowing import SmallSide, key_range_partition, range_column
from tidewake.operators.state import (
    select_state_columns,
    with_key_columns,
    last_per_key,
    to_silver_rows,
)
from tidewake.operators.tables import union_all
from tidewake.sources.committed import AtomicParquetTable, Progress

# Distributes rows across write tasks, given the partition columns and the sort columns.
Partitioner = Callable[[DataFrame, list[str], list[str]], DataFrame]


def _rebalance(rows: DataFrame, ranges: list[str], keys: list[str]) -> DataFrame:
    """Rebalance by key range to avoid small files and split ranges that are too large for one task."""
    return rows.hint("rebalance", *ranges)


class MergedTable:
    """Base class for merge-on-read tables, defining the storage, key, file layout and compaction policy."""

    # Below this row count, a full rewrite is as cheap as any other job.
    min_rows_to_compact = 10_000_000
    max_appends = 16

    def __init__(self, spark: SparkSession, path: str, keys: Keys):
        self.folder = AtomicParquetTable(spark, path)
        self.keys = to_key_list(keys)
        # Range-partitioning expressions, keyed by lookup column name.
        self._ranged: dict[str, Column] = {self.keys[0]: col(quoted(self.keys[0]))}

    def exists(self) -> bool:
        return self.folder.exists()

    def keys_of(self, rows: DataFrame) -> SmallSide:
        """Select this table's key columns from ``rows`` and compute the statistics needed for a lookup."""
        return SmallSide.measure(rows.select(self.keys))

    def stored(
        self, keys: SmallSide | None = None, after: int = 0, through: int | None = None
    ) -> DataFrame:
        """Return the raw stored rows, including superseded ones, optionally filtered by key and commit range."""
        rows = self.folder.read(after, through)
        return (rows if keys is None else keys.pick(rows)).drop(
            *map(range_column, self._ranged)
        )

    def compact_if_due(self) -> bool:
        """Compact fully once the table has doubled. If it only has too many directories, compact the newest ones."""
        head = self.folder.head()
        sizes = [part.rows for part in head.parts]
        has_doubled = sum(sizes[1:]) >= max([*sizes[:1], self.min_rows_to_compact])
        if not has_doubled and len(sizes) <= self.max_appends:
            return False
        start = 0
        while (
            sum(sizes) >= self.min_rows_to_compact
            and start < len(sizes) - 2
            and sizes[start] > sum(sizes[start + 1 :])
        ):
            start += 1
        rows = (
            self.stored(after=head.parts[start - 1].number)
            if start
            else self._resolved()
        )
        self._write(rows, {"compacted": head.number + 1}, start)
        return True

    def _write(
        self,
        rows: DataFrame,
        progress: Progress,
        retained_parts: int | None = None,
        deal: Partitioner = _rebalance,
    ) -> None:
        ranges = {
            range_column(name): key_range_partition(rows, column)
            for name, column in self._ranged.items()
        }
        sorted_df = deal(
            rows.withColumns(ranges), list(ranges), self.keys
        ).sortWithinPartitions(*ranges, *self.keys)
        self.folder.publish(
            self.folder.stage(sorted_df, retained_parts, list(ranges)), progress
        )

    def _resolved(self) -> DataFrame:
        """Return the stored rows, excluding superseded ones."""
        return self.stored()


class AppendTable(MergedTable):
    """An append-only table that allows multiple rows per key."""

    def append(self, rows: DataFrame, progress: Progress = None) -> None:
        self._write(rows, progress)

    def read(self, keys: SmallSide | None = None) -> DataFrame:
        return self.stored(keys)

    def read_last(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self.stored(after=self.folder.head().number - 1)


class StateTable(MergedTable):
    """A table of the latest change event for each key. Also supports lookups by the foreign key ``parent_key``.

    Deletes are retained as tombstones (events with no row image), so a late-arriving older event can't restore a
    deleted row. Merging is idempotent and independent of batch order.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Keys, parent_key: str | None = None
    ):
        super().__init__(spark, path, keys)
        if parent_key:
            self._ranged[parent_key] = col("after")[parent_key]

    def merge(self, events: DataFrame, progress: Progress = None) -> None:
        """Append the latest of the given events for each key, without reading the existing state."""
        self._write(
            self.last_of(
                with_key_columns(
                    select_state_columns(events, self.keys), self.keys
                ).drop("before")
            ),
            progress,
        )

    def last_of(self, events: DataFrame) -> DataFrame:
        """Deduplicate the given stored events, keeping the latest for each key."""
        return last_per_key(events, self.keys, get_ordering_columns(events))

    def read(self, keys: SmallSide | None = None) -> DataFrame:
        """Return the current, non-deleted rows in the silver schema, optionally filtered by key."""
        return to_silver_rows(
            self._resolved() if keys is None else self.last_of(self.stored(keys))
        )

    def changes(self, since: int) -> DataFrame:
        """Return the keys whose state differs from commit ``since``, with their ``old`` and ``new`` states.

        Each state is a struct of ``after`` and ``event_ts_ms``, or null if the row is absent or deleted. Stale and
        duplicate events have no effect. Compaction discards earlier states, so read the changes before compacting.
        """
        since = max(since, self.folder.head().progress.get("compacted", 0))
        events = self.stored(after=since).withColumn("_is_old", lit(False))
        if since:
            prior_events = self.stored(self.keys_of(events), through=since)
            events = union_all([events, prior_events.withColumn("_is_old", lit(True))])
        state = when(isnotnull("after"), struct("after", "event_ts_ms"))
        ordering = get_ordering_columns(events)
        aggs = last_where(state, ordering, col("_is_old")).alias("old"), last_where(
            state, ordering
        ).alias("new")
        return events.groupBy(self.keys).agg(*aggs).where("old IS DISTINCT FROM new")

    def referring(self, parent_keys: SmallSide) -> DataFrame:
        """Return the keys of stored events that reference any of the given parent keys."""
        (join_key,) = parent_keys.keys
        stored_df = self.folder.read().select(
            *self.keys, self._ranged[join_key].alias(join_key), range_column(join_key)
        )
        return parent_keys.pick(stored_df.dropna(subset=join_key)).select(self.keys)

    def _resolved(self) -> DataFrame:
        head = self.folder.head()
        stored_df = self.stored(through=head.number)
        base = head.parts[0]
        if head.table_rows == base.rows:
            return stored_df
        # Skipping the shuffle for unchanged rows justifies a second scan only when they are the large majority.
        if base.rows > 0.8 * head.table_rows:
            delta_keys = self.keys_of(
                self.stored(after=base.number, through=head.number)
            )
            if delta_keys.fits:
                return delta_keys.omit(stored_df).unionByName(
                    self.last_of(self.stored(delta_keys, through=head.number))
                )
        return self.last_of(stored_df)


class GroupTable(MergedTable):
    """A table in which all rows for a key are replaced together."""

    def replace_groups(
        self,
        rows: DataFrame,
        groups: DataFrame | None = None,
        progress: Progress = None,
        deal: Partitioner = _rebalance,
    ) -> None:
        """Replace all rows for the keys in ``rows``. Keys in ``groups`` with no replacement rows are deleted.

        ``deal`` overrides the pre-write partitioner, so a caller can reuse that shuffle for other work.
        """
        commit_expr = f"{self.folder.head().number + 1}L AS _commit"
        dfs = [rows.selectExpr("*", commit_expr, "false AS _removed")]
        if groups is not None:
            dfs.append(
                groups.select(self.keys).selectExpr(
                    "*", commit_expr, "true AS _removed"
                )
            )
        self._write(union_all(dfs), progress, deal=deal)

    def read(self, keys: SmallSide | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by key."""
        return self._resolved(keys).drop("_commit", "_removed")

    def _resolved(self, keys: SmallSide | None = None) -> DataFrame:
        head = self.folder.head()
        stored_df = self.stored(keys, through=head.number).where("NOT _removed")
        base = head.parts[0]
        if head.table_rows == base.rows:
            return stored_df
        delta_df = self.stored(keys, base.number, head.number)
        latest_commits = delta_df.groupBy(self.keys).agg(
            expr("max(_commit) AS _newest")
        )
        joined_df = SmallSide.measure(latest_commits, self.keys).join_to(stored_df)
        return joined_df.where("_newest IS NULL OR _commit = _newest").drop("_newest")
