"""Delivery guarantees on top of Kafka topics: change deduplication and atomic publishing of transactions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sha2,
    unhex,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tidewake.functions.columns import serialize_columns, quoted
from tidewake.functions.events import POSITION_COLUMNS, change_digest
from tidewake.functions.instants import duration_ms, from_epoch_ms, utc_day
from tidewake.operators.joins import (
    find_hot_keys,
    hashable_columns,
    is_hot_key_sql,
    key_hash,
)
from tidewake.operators.narrowing import KEY_RANGES, SmallSide
from tidewake.operators.state import first_per_key
from tidewake.operators.tables import (
    Tables,
    from_records,
    has_rows,
    empty_dataframe,
    union_all,
)
from tidewake.session import caching
from tidewake.sources.merged import AppendTable, GroupTable
from tidewake.streaming.batches import (
    Batch,
    Interval,
    combine_logs,
    for_each_batch,
    image_columns,
    split_logs,
)

_NO_TIME, _ALL_TIME = -(2**63), 2**63 - 1

# Sized so that a task can sort several slices in memory.
_ROWS_PER_SLICE = 200_000


class ChangeDeduplicator:
    """Deduplicates a change stream, keeping the first delivery of each change no matter how late duplicates arrive.

    The output table doubles as the deduplication state. Duplicates share a commit time, so each batch is only checked
    against the stored digests for its own commit days. Spark's ``dropDuplicates`` would either grow its state store
    without bound or, with a watermark, let late duplicates through.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, f"{path}/changes", ["commit_day", "digest"])
        self.checkpoint = f"{path}/checkpoint"

    def start(self, events: DataFrame, interval: Interval = None) -> StreamingQuery:
        dedup_keys = {
            "digest": change_digest(),
            "commit_day": utc_day(from_epoch_ms("source.ts_ms")),
        }
        return for_each_batch(
            events.withColumns(dedup_keys), self._append_new, self.checkpoint, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append_new(self, batch: Batch) -> None:
        if not batch.is_in(self.table.folder):
            deduplicated = first_per_key(
                batch.rows, "digest", ["kafka_ts", *POSITION_COLUMNS]
            )
            if self.table.exists():
                existing_digests = self.table.read(
                    self.table.keys_of(batch.rows)
                ).select("digest")
                deduplicated = deduplicated.join(
                    existing_digests, "digest", "anti"
                ).select(deduplicated.columns)
            self.table.append(deduplicated, batch.progress)
        self.table.compact_if_due()


class TransactionBuffer:
    """Buffers changes from multiple tables and publishes them as complete, deduplicated source transactions.

    The change logs have no end-of-transaction marker, so the stream only buffers changes by commit day, and nothing is
    published until all input has been read. A transaction is ready once every partition of every table has advanced
    ``max_delay`` past it. Ready transactions are published in one atomic commit, called a release. A stalled partition
    blocks all tables.

    A change that arrives even later is flagged as ``overdue``, and its entire transaction is republished, replacing
    the earlier version, so readers never see a transaction split across releases. Changes without a transaction id are
    grouped into one transaction per commit time.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=1)
    ):
        self.published = GroupTable(spark, f"{path}/published", "transaction")
        self.held = AppendTable(spark, f"{path}/held", "commit_day")
        self.checkpoint = f"{path}/checkpoint"
        self.max_delay = max_delay

    def catch_up(self, streams: Tables) -> None:
        """Buffer all available input, regardless of batch boundaries, then publish the transactions that are ready."""
        self.start(streams).awaitTermination()
        progress_by_table = self.held.folder.head().progress.get("reached_ms", {})
        min_times_ms = [
            min(progress_by_table.get(table, {}).values(), default=None)
            for table in streams
        ]
        self._release(
            _NO_TIME
            if None in min_times_ms
            else min(min_times_ms) - duration_ms(self.max_delay)
        )

    def start(self, streams: Tables) -> StreamingQuery:
        """Start buffering all available input without publishing anything."""

        def add_metadata_columns(table: str, events: DataFrame) -> DataFrame:
            # Fall back to the arrival time when a change has no commit time.
            time_ms = coalesce("source.ts_ms", unix_millis("kafka_ts"), lit(0))
            hash_sql = f"xxhash64({hashable_columns(events.select('before', 'after', 'op', 'source'))})"
            return events.select(
                "*",
                time_ms.alias("time_ms"),
                utc_day(from_epoch_ms(time_ms)).alias("commit_day"),
                coalesce("source.txid", bitwise_not(time_ms)).alias("transaction"),
                expr(f"smallint(shiftright({hash_sql}, 52)) AS _fingerprint"),
            )

        combined = combine_logs(
            {
                table: add_metadata_columns(table, events)
                for table, events in streams.items()
            }
        )
        return for_each_batch(combined, self._collect, self.checkpoint)

    def flush(self) -> None:
        """Publish all buffered changes. Only call this when no more input will arrive."""
        self._release(_ALL_TIME)

    def read(self) -> dict[str, DataFrame]:
        """Return each table's published events with ``release`` and ``overdue``, all as of the same release."""
        return split_logs(self.published.read())

    def _collect(self, batch: Batch) -> None:
        """Buffer a batch, recording each partition's latest timestamp and the last commit that wrote to each day."""
        if not batch.is_in(self.held.folder):
            head = self.held.folder.head()
            progress_by_table = {
                table: dict(times)
                for table, times in head.progress.get("reached_ms", {}).items()
            }
            commit_by_day = dict(head.progress.get("days", {}))
            partition_col = (
                "kafka_partition"
                if "kafka_partition" in batch.rows.columns
                else lit("all")
            )
            aggs = F.max(unix_millis("kafka_ts")), collect_set(
                col("commit_day").cast("string")
            )
            for table, partition, latest_ms, days in (
                batch.rows.groupBy("table_name", partition_col).agg(*aggs).collect()
            ):
                commit_by_day.update(dict.fromkeys(days, head.number + 1))
                # Events from batch jobs have no partition, so they don't count toward a topic's progress.
                if partition is not None and latest_ms is not None:
                    times = progress_by_table.setdefault(table, {})
                    times[str(partition)] = max(
                        latest_ms, times.get(str(partition), latest_ms)
                    )
            self.held.append(
                batch.rows,
                {
                    **batch.progress,
                    "reached_ms": progress_by_table,
                    "days": commit_by_day,
                },
            )
        self.held.compact_if_due()

    def _release(self, watermark_ms: int) -> None:
        """Publish transactions committed up to the watermark, reading only days that may have unpublished changes."""
        buffer_head = self.held.folder.head()
        published_head = self.published.folder.head()
        if not buffer_head.number:
            return
        prev_watermark_ms = published_head.progress.get("horizon_ms", _NO_TIME)
        prev_commit = published_head.progress.get("held_commit", 0)
        watermark_ms = max(watermark_ms, prev_watermark_ms)
        days = {
            day
            for day, last_commit in buffer_head.progress["days"].items()
            if last_commit > prev_commit
        }
        days.update(published_head.progress.get("open_days", []))
        days_df = from_records(
            self.held.folder.spark,
            [(date.fromisoformat(day),) for day in days],
            "commit_day DATE",
        )
        buffered = self.held.read(SmallSide.measure(days_df))
        is_due = col("time_ms") <= watermark_ms
        open_transactions = (
            buffered.where(~is_due)
            .selectExpr("transaction", "true AS is_open")
            .distinct()
        )
        with caching() as cached:
            flagged = SmallSide.measure(
                cached(open_transactions), "transaction"
            ).join_to(buffered)
            ready = _pre_deduplicate(
                flagged.where("is_open IS NULL").drop("is_open"), sample_from=buffered
            )
            ready = ready.withColumn("overdue", col("time_ms") <= prev_watermark_ms)
            if published_head.number:
                existing = cached(
                    self.published.read(self.published.keys_of(buffered.where(is_due)))
                )
                ready = cached(_exclude_known_changes(ready, existing))
                if not has_rows(ready):
                    return
                ready = union_all([self.published.keys_of(ready).pick(existing), ready])
            open_days = [
                str(row[0])
                for row in flagged.where("is_open")
                .select("commit_day")
                .distinct()
                .collect()
            ]
            progress = {
                "horizon_ms": watermark_ms,
                "held_commit": buffer_head.number,
                "open_days": open_days,
            }
            released = ready.withColumn("release", lit(published_head.number + 1))
            self.published.replace_groups(
                released, progress=progress, deal=_repartition_and_deduplicate
            )
        self.published.compact_if_due()


def _dedup_columns(changes: DataFrame) -> list[str]:
    """Return the columns of a combined change log that are identical across duplicates of a change."""
    return [
        "table_name",
        "op",
        "source",
        *map(quoted, sorted(image_columns(changes).values())),
    ]


def _change_hash(changes: DataFrame) -> Column:
    """Return a hash identifying a change. It is about as large as a compressed change, so it is never stored."""
    return unhex(sha2(serialize_columns(*_dedup_columns(changes)), 256)).alias("digest")


def _deduplicate_changes(changes: DataFrame, *partition_cols: str) -> DataFrame:
    with_digest = changes.withColumn("digest", _change_hash(changes))
    return first_per_key(with_digest, [*partition_cols, "digest"], ["kafka_ts"]).drop(
        "digest"
    )


def _pre_deduplicate(changes: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Drop the duplicates that :func:`_repartition_and_deduplicate` can't handle.

    Duplicates with neither a transaction id nor a commit time are assigned to different transactions, so they would
    never be compared. Heavily duplicated changes would cause skew and overload a task. The small ``_fingerprint`` hash
    detects these hot keys without scanning the row images.
    """
    hash_expr = key_hash(
        changes,
        [name for name in ("transaction", "_fingerprint") if name in changes.columns],
    )
    is_hot_key = is_hot_key_sql(hash_expr, find_hot_keys([sample_from], hash_expr))
    needs_dedup = expr(f"source.txid IS NULL AND source.ts_ms IS NULL OR {is_hot_key}")
    return union_all(
        [changes.where(~needs_dedup), _deduplicate_changes(changes.where(needs_dedup))]
    ).drop("_fingerprint")


def _repartition_and_deduplicate(
    changes: DataFrame, ranges: list[str], keys: list[str]
) -> DataFrame:
    """Hash-partition each key range into slices and deduplicate, using the same shuffle to lay out the output files."""
    (range_col,) = ranges
    row_counts = dict(changes.groupBy(range_col).count().collect())
    num_slices = lit(
        [row_counts.get(n, 0) // _ROWS_PER_SLICE + 1 for n in range(KEY_RANGES)]
    )[col(range_col)]
    hash_expr = expr(
        f"xxhash64({hashable_columns(changes.select(_dedup_columns(changes)))})"
    )
    repartitioned = changes.withColumn(
        "_slice", pmod(hash_expr, num_slices)
    ).repartition(range_col, "_slice")
    return _deduplicate_changes(repartitioned, range_col, *keys, "_slice").drop(
        "_slice"
    )


def _exclude_known_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the changes that are not in ``existing``, whose schema may lack fields that were added later."""
    empty_df = empty_dataframe(changes.sparkSession, changes.schema)
    existing = union_all([empty_df, existing])
    with_digest = changes.withColumn("digest", _change_hash(changes))
    return with_digest.join(
        existing.select(_change_hash(existing)), "digest", "anti"
    ).drop("digest")
