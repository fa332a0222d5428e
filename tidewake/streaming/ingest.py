"""Streaming ingestion from topics into the bronze layer."""

import logging
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from tidewake.functions.columns import parse_expressions
from tidewake.operators.tables import has_rows
from tidewake.operators.wire import (
    decode_messages,
    image_defaults,
    to_bronze,
    with_validation_status,
)
from tidewake.session import caching, run_concurrently
from tidewake.shop import topic_of
from tidewake.sources.feeds import Feed
from tidewake.sources.lake import Lake
from tidewake.sources.registry import Registry, value_subject
from tidewake.streaming.batches import Interval, start_stream

log = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """Raised when one or more ingest streams fail. ``failures`` maps each failed table to its exception."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"ingest failed for {', '.join(failures)}")
        self.failures = dict(failures)


def start_ingest(
    lake: Lake,
    feed: Feed,
    registry: Registry,
    table: str,
    *,
    topic: str | None = None,
    strict: bool = False,
    interval: Interval = None,
) -> StreamingQuery:
    """Start a stream that appends each message in a table's topic to its bronze directory exactly once.

    Invalid messages are quarantined, or fail the stream if ``strict`` is set. Schemas are resolved at startup, so
    messages using a version registered later are also quarantined, until :func:`replay_quarantine` is run and the
    stream is restarted.

    Each batch reports its ``valid`` and ``quarantine`` counts in the query progress as the ``messages`` metric.
    """
    if not table:
        raise ValueError("name the table to ingest")
    topic = topic or topic_of(table)
    subject = registry.subject(value_subject(topic))
    checkpoint = lake.checkpoint("ingest", table)
    messages = with_validation_status(
        decode_messages(feed.stream(lake.spark, [topic]), subject, strict), table
    )
    count_exprs = [
        f"count_if(verdict = '{status}') AS {status}"
        for status in ("valid", "quarantine")
    ]
    messages = messages.observe("messages", *parse_expressions(*count_exprs))
    sink = lake.bronze(table).sink(
        messages,
        subject.newest.version,
        image_defaults(subject.newest.schema),
        checkpoint,
    )
    return start_stream(sink, checkpoint, interval)


def ingest_tables(
    lake: Lake,
    feed: Feed,
    registry: Registry,
    tables: Iterable[str],
    *,
    topics: Mapping[str, str] | None = None,
    **options: Any,
) -> None:
    """Run an independent stream per table and wait for all of them to terminate.

    ``options`` are passed to :func:`start_ingest`. A failure is logged immediately and doesn't affect the other
    streams. If any stream failed, :class:`IngestError` is raised once all have terminated.
    """

    def ingest_table(table: str) -> Exception | None:
        topic = (topics or {}).get(table)
        try:
            start_ingest(
                lake, feed, registry, table, topic=topic, **options
            ).awaitTermination()
        except Exception as error:
            log.exception("the ingest of %s failed", table)
            return error
        return None

    failures = {
        table: error
        for table, error in run_concurrently(lake.spark, ingest_table, tables).items()
        if error
    }
    if failures:
        raise IngestError(failures) from next(iter(failures.values()))


def replay_quarantine(
    lake: Lake, registry: Registry, table: str, topic: str | None = None
) -> int:
    """Append quarantined messages that can now be decoded to bronze, and return their count.

    Messages in bronze no longer count as quarantined, so this is idempotent and safe to retry after a failure.
    """
    bronze = lake.bronze(table)
    subject = registry.subject(value_subject(topic or topic_of(table)))
    with caching() as cached:
        recovered = cached(
            to_bronze(decode_messages(bronze.quarantined(), subject), table)
        )
        return bronze.append(recovered) if has_rows(recovered) else 0
