"""Running aggregates over change streams. None uses a watermark, so late events correct the published results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_millis, window
from pyspark.sql.streaming import StreamingQuery

from tidewake.functions.amounts import total
from tidewake.functions.columns import Keys, to_key_list, alias_columns
from tidewake.functions.events import op_counts
from tidewake.functions.instants import from_epoch_ms
from tidewake.operators.sessions import merge_spans, to_spans
from tidewake.operators.state import (
    select_state_columns,
    with_key_columns,
    filter_has_after_image,
)
from tidewake.operators.tables import Tables, union_tables, union_all
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.merged import GroupTable, StateTable
from tidewake.streaming.batches import Batch, Interval, for_each_batch, with_small_state


class HourlyChanges:
    """Tracks event counts and the maximum delay per table and event-time hour."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = GroupTable(spark, f"{path}/hours", ["table_name", "window_start"])
        self.checkpoint = f"{path}/checkpoint"

    def start(self, streams: Tables, interval: Interval = None) -> StreamingQuery:
        events = union_tables(
            streams, lambda _, df: df.select("op", "event_ts_ms", "kafka_ts")
        )
        hour = window(from_epoch_ms("event_ts_ms"), "1 hour")["start"].alias(
            "window_start"
        )
        delay_ms = unix_millis("kafka_ts") - col("event_ts_ms")
        # The state store holds one row per table and hour, which is small enough not to need eviction.
        hourly_stats = events.groupBy("table_name", hour).agg(
            *alias_columns(op_counts()), F.max(delay_ms).alias("max_delay_ms")
        )
        hourly_stats = with_small_state(hourly_stats)
        return for_each_batch(
            hourly_stats,
            self._publish,
            self.checkpoint,
            interval,
            output_mode="update",
            cache=False,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish(self, batch: Batch) -> None:
        self.table.replace_groups(batch.rows)
        self.table.compact_if_due()


class EditSessions:
    """Groups each key's changes into sessions that end after more than ``gap`` of inactivity.

    Snapshot reads are ignored because they aren't edits. Events without a key or timestamp can't be assigned to a
    session and are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Keys,
        gap: timedelta = timedelta(minutes=30),
    ):
        self.table = GroupTable(spark, f"{path}/sessions", keys)
        self.checkpoint = f"{path}/checkpoint"
        self.keys = to_key_list(keys)
        self.gap = gap

    def start(self, events: DataFrame, interval: Interval = None) -> StreamingQuery:
        edits = (
            with_key_columns(events, self.keys)
            .where(col("op") != "r")
            .select(*self.keys, "event_ts_ms", "op")
        )
        return for_each_batch(edits.dropna(), self._extend, self.checkpoint, interval)

    def read(self) -> DataFrame:
        bounds = from_epoch_ms("start_ms").alias("session_start"), from_epoch_ms(
            "end_ms"
        ).alias("session_end")
        return self.table.read().select(*self.keys, *bounds, "event_count", "deletes")

    def _extend(self, batch: Batch) -> None:
        if batch.is_in(self.table.folder):
            return
        count_exprs = {"event_count": count("*"), "deletes": count_if(col("op") == "d")}
        spans = to_spans(batch.rows, self.keys, "event_ts_ms", self.gap, count_exprs)
        if self.table.exists():
            spans = spans.unionByName(self.table.read(self.table.keys_of(batch.rows)))
        self.table.replace_groups(
            merge_spans(spans, self.keys, self.gap), progress=batch.progress
        )
        self.table.compact_if_due()


class IncrementalTotals:
    """Maintains the live row count and the sum of an amount per group, such as revenue by category.

    Each batch retracts the previous contributions of its keys and adds their current ones. Retractions are based on
    the stored state rather than the ``before`` image.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Keys, group_by: str, amount: str
    ):
        self.totals = AtomicParquetTable(spark, f"{path}/totals")
        self.state = StateTable(spark, f"{path}/state", keys)
        self.checkpoint = f"{path}/checkpoint"
        self.group_by = group_by
        self.amount = amount

    def start(self, events: DataFrame, interval: Interval = None) -> StreamingQuery:
        return for_each_batch(
            select_state_columns(events, self.state.keys),
            self._apply,
            self.checkpoint,
            interval,
            cache=False,
        )

    def read(self) -> DataFrame:
        """Return the grouping column, ``live_rows`` and ``amount`` for each group that has live rows."""
        return self.totals.read()

    def _apply(self, batch: Batch) -> None:
        if not batch.is_in(self.state.folder):
            self.state.merge(batch.rows, batch.progress)
        if not batch.is_in(self.totals):
            grouped = union_all(self._terms()).groupBy(self.group_by)
            totals = grouped.agg(
                F.sum("live_rows").alias("live_rows"), total("amount").alias("amount")
            )
            self.totals.replace(totals.where("live_rows > 0"), batch.progress)
        # Compact last: until the totals are committed, a retry needs this batch to be the state table's last commit.
        self.state.compact_if_due()

    def _terms(self) -> list[DataFrame]:
        """Return the signed deltas from the state table's last commit, plus the existing totals if any."""
        changes = self.state.changes(since=self.state.folder.head().number - 1)
        signed_rows = filter_has_after_image(
            changes.selectExpr(
                "stack(2, old.after, -1, new.after, 1) AS (after, live_rows)"
            )
        )
        signed_amount = (col("after")[self.amount] * col("live_rows")).alias("amount")
        deltas = signed_rows.select(
            f"after.{self.group_by}", "live_rows", signed_amount
        )
        return [deltas, self.totals.read()] if self.totals.exists() else [deltas]
