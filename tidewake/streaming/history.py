"""Streaming maintenance of a slowly changing dimension (SCD Type 2)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tidewake.functions.columns import Keys, to_key_list
from tidewake.operators.history import version_history
from tidewake.operators.narrowing import SmallSide
from tidewake.operators.state import (
    as_later_log,
    select_state_columns,
    with_key_columns,
    last_per_key,
)
from tidewake.operators.tables import union_all
from tidewake.session import caching
from tidewake.sources.merged import AppendTable, GroupTable
from tidewake.streaming.batches import Batch, Interval, for_each_batch

_VALIDITY_COLUMNS = ("version", "valid_from", "valid_to", "is_current")


class IncrementalHistory:
    """Incrementally maintains the result of :func:`tidewake.operators.history.version_history`.

    Each key's history is recomputed from its earliest new event onward. Late events are applied in event-time order,
    so they may split a version that was published long ago and renumber later ones.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Keys):
        self.keys = to_key_list(keys)
        self.events = AppendTable(spark, f"{path}/events", keys)
        self.table = GroupTable(spark, f"{path}/versions", [*self.keys, "version"])
        self.checkpoint = f"{path}/checkpoint"

    def start(self, events: DataFrame, interval: Interval = None) -> StreamingQuery:
        valid_events = with_key_columns(
            select_state_columns(events, self.keys), self.keys
        ).dropna(subset=[*self.keys, "event_ts_ms"])
        return for_each_batch(
            valid_events, self._apply, self.checkpoint, interval, cache=False
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, batch: Batch) -> None:
        if not batch.is_in(self.table.folder):
            if not batch.is_in(self.events.folder):
                self.events.append(batch.rows, batch.progress)
            new_events = self.events.read_last()
            with caching() as cached:
                versions = (
                    self._revised(new_events, cached)
                    if self.table.exists()
                    else version_history(new_events, self.keys)
                )
                # New events never reduce a key's version count, so no versions need to be deleted.
                self.table.replace_groups(versions, progress=batch.progress)
        # Compact last: until the versions are committed, a retry needs this batch to be the events table's last commit.
        self.events.compact_if_due()
        self.table.compact_if_due()

    def _revised(
        self, new_events: DataFrame, cached: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Recompute each affected key's history, starting from the last version before its new events.

        That base version summarizes all earlier events, so they don't need to be replayed.
        """
        min_event_times = new_events.groupBy(self.keys).agg(
            F.min("event_ts_ms").alias("_since_ms")
        )
        affected_keys = SmallSide.measure(cached(min_event_times), self.keys)
        replay_events = (
            affected_keys.join_to(self.events.read(affected_keys))
            .where("event_ts_ms >= _since_ms")
            .drop("_since_ms")
        )
        published = self.table.read(affected_keys)
        prior_versions = affected_keys.join_to(published).where(
            "unix_millis(valid_from) < _since_ms"
        )
        base_versions = cached(last_per_key(prior_versions, self.keys, ["version"]))

        after_image = struct(*published.drop(*_VALIDITY_COLUMNS).columns).alias("after")
        base_inserts = base_versions.select(
            after_image, unix_millis("valid_from").alias("event_ts_ms")
        )
        base_deletes = base_versions.where("unix_millis(valid_to) < _since_ms").select(
            struct(*self.keys).alias("before"),
            unix_millis("valid_to").alias("event_ts_ms"),
        )
        versions = version_history(
            cached(
                union_all([replay_events, base_inserts, as_later_log(base_deletes)])
            ),
            self.keys,
        )
        version_offsets = SmallSide.measure(
            base_versions.select(*self.keys, expr("version - 1 AS _skipped")), self.keys
        )
        renumbered = version_offsets.join_to(versions).withColumn(
            "version", expr("version + coalesce(_skipped, 0)")
        )
        return renumbered.drop("_skipped")
