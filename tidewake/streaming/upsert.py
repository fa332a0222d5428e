"""Streaming upserts that keep the silver and gold layers up to date in place of the nightly refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewake.jobs.live_gold import LiveGold
from tidewake.operators.joins import with_sample_flag
from tidewake.operators.state import as_later_log, select_state_columns
from tidewake.operators.tables import Tables, has_rows
from tidewake.operators.wire import decode_messages, to_bronze, to_quarantine
from tidewake.session import caching
from tidewake.shop import KEYS
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.merged import StateTable
from tidewake.sources.registry import Subject
from tidewake.streaming.batches import (
    Batch,
    Interval,
    combine_logs,
    for_each_batch,
    split_logs,
)


def start_merging(
    events: DataFrame, state: StateTable, checkpoint: str, interval: Interval = None
) -> StreamingQuery:
    """Start incrementally merging an event stream into a state table, to avoid rereading the full history each run."""

    def process_batch(batch: Batch) -> None:
        if not batch.is_in(state.folder):
            state.merge(batch.rows, batch.progress)
        state.compact_if_due()

    return for_each_batch(
        select_state_columns(events, state.keys),
        process_batch,
        checkpoint,
        interval,
        cache=False,
    )


def start_silver_upsert(
    messages: DataFrame,
    subject: Subject,
    table: str,
    state: StateTable,
    quarantine: AtomicParquetTable,
    checkpoint: str,
    interval: Interval = None,
) -> StreamingQuery:
    """Start upserting a topic's changes directly into a state table, which may have been seeded from bronze."""

    def process_batch(batch: Batch) -> None:
        if not batch.is_in(state.folder):
            state.merge(as_later_log(to_bronze(batch.rows, table)), batch.progress)
        if not batch.is_in(quarantine) and has_rows(
            invalid_rows := to_quarantine(batch.rows)
        ):
            quarantine.append(invalid_rows, batch.progress)
        state.compact_if_due()

    return for_each_batch(
        decode_messages(messages, subject), process_batch, checkpoint, interval
    )


def start_live_gold(
    streams: Tables, gold: LiveGold, checkpoint: str, interval: Interval = None
) -> StreamingQuery:
    """Start applying the five change streams to gold. They run as one query because gold allows only one writer."""

    def process_batch(batch: Batch) -> None:
        if not batch.is_in(gold.table.folder):
            with caching() as cached:
                # This pass also populates the batch cache. Otherwise each of the five merges would start reading all logs.
                sampled = cached(with_sample_flag(batch.rows))
                gold.apply(split_logs(batch.rows), batch.progress, split_logs(sampled))

    projected_streams = {
        table: select_state_columns(events, KEYS[table])
        for table, events in streams.items()
    }
    return for_each_batch(
        combine_logs(projected_streams), process_batch, checkpoint, interval
    )
