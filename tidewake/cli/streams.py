"""Commands for streaming jobs that update results incrementally. Each stores its state in ``<lake>/streams/<name>``."""

from collections.abc import Callable
from datetime import timedelta
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewake.cli.options import (
    TRIGGER_OPTIONS,
    FEED_OPTIONS,
    KEY_MAP_OPTIONS,
    LAKE_OPTIONS,
    REGISTRY_OPTIONS,
    RESULT_OPTIONS,
    TABLE_OPTIONS,
    TABLE_LIST_OPTIONS,
    Command,
    Run,
    command_name,
    format_command_list,
)
from tidewake.jobs.live_gold import LiveGold
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.merged import AppendTable, StateTable
from tidewake.sources.registry import value_subject
from tidewake.streaming.alerts import IngestMonitor
from tidewake.streaming.delivery import ChangeDeduplicator, TransactionBuffer
from tidewake.streaming.history import IncrementalHistory
from tidewake.streaming.metrics import EditSessions, HourlyChanges, IncrementalTotals
from tidewake.streaming.orders import PaymentMatches, start_enriching_orders
from tidewake.streaming.upsert import (
    start_live_gold,
    start_merging,
    start_silver_upsert,
)

# The streaming query (None if it has already finished) and a function that reads its current output.
StreamHandle = tuple[StreamingQuery | None, Callable[[], DataFrame]]


def live_gold(run: Run, path: str) -> StreamHandle:
    """Update the gold order table on every change to the five source tables, applying deletes and keeping all IDs."""
    gold = LiveGold(run.spark, path, run.args.stamp_any_change)
    return (
        start_live_gold(
            run.lake.stream_logs(), gold, f"{path}/checkpoint", run.args.every
        ),
        gold.read,
    )


def customer_history(run: Run, path: str) -> StreamHandle:
    """Track every version of each customer with its validity interval (SCD Type 2)."""
    history = IncrementalHistory(run.spark, path, "customer_id")
    return (
        history.start(_read_change_stream(run, "customers"), run.args.every),
        history.read,
    )


def hourly_changes(run: Run, path: str) -> StreamHandle:
    """Aggregate event counts and lag per table and hour."""
    hourly_metrics = HourlyChanges(run.spark, path)
    return (
        hourly_metrics.start(run.lake.stream_logs(), run.args.every),
        hourly_metrics.read,
    )


def edit_sessions(run: Run, path: str) -> StreamHandle:
    """Sessionize the change events of each order."""
    sessions = EditSessions(run.spark, path, "order_id")
    return (
        sessions.start(_read_change_stream(run, "orders"), run.args.every),
        sessions.read,
    )


def category_revenue(run: Run, path: str) -> StreamHandle:
    """Aggregate the count and revenue of live items per category."""
    totals = IncrementalTotals(run.spark, path, "item_id", "category", "price")
    return totals.start(_read_change_stream(run, "items"), run.args.every), totals.read


def payment_matches(run: Run, path: str) -> StreamHandle:
    """Join new orders to the payments received within one day."""
    matches = PaymentMatches(run.spark, path)
    return (
        matches.start(
            _read_change_stream(run, "orders"),
            _read_change_stream(run, "payments"),
            run.args.every,
        ),
        matches.read,
    )


def enriched_orders(run: Run, path: str) -> StreamHandle:
    """Enrich each order row image with the customer's name and address from silver."""

    def read_customers() -> DataFrame:
        return run.lake.read_silver(["customers"])["customers"]

    target = AppendTable(run.spark, f"{path}/orders", "order_id")
    events = _read_change_stream(run, "orders")
    return (
        start_enriching_orders(
            events, read_customers, target, f"{path}/checkpoint", run.args.every
        ),
        target.read,
    )


def distinct_order_changes(run: Run, path: str) -> StreamHandle:
    """Deduplicate the orders change log."""
    deduplicator = ChangeDeduplicator(run.spark, path)
    return (
        deduplicator.start(_read_change_stream(run, "orders"), run.args.every),
        deduplicator.read,
    )


def whole_transactions(run: Run, path: str) -> StreamHandle:
    """Buffer changes from all tables and publish them as complete source transactions."""
    buffer = TransactionBuffer(run.spark, path, timedelta(minutes=run.args.max_delay))
    buffer.catch_up(run.lake.stream_logs())
    # Rerun the query in a loop, because only a finished query is guaranteed to have no backlog.
    while run.args.every:
        interval_seconds_sql = (
            "SELECT double(timestamp_seconds(0) + CAST(? AS INTERVAL))"
        )
        sleep(run.spark.sql(interval_seconds_sql, [run.args.every]).first()[0])
        buffer.catch_up(run.lake.stream_logs())
    return None, buffer.published.read


STREAMS = {
    command_name(start_stream): start_stream
    for start_stream in (
        live_gold,
        customer_history,
        hourly_changes,
        edit_sessions,
        category_revenue,
        payment_matches,
        enriched_orders,
        distinct_order_changes,
        whole_transactions,
    )
}


def stream(run: Run) -> dict:
    """Stream changes from bronze and update a result incrementally."""
    path = run.lake.path("streams", run.args.name)
    return _await_query(run, path, *STREAMS[run.args.name](run, path))


def merge(run: Run) -> dict:
    """Incrementally merge new bronze events into a table's current state."""
    table = run.args.table
    path = run.lake.path("streams", f"merge-{run.args.table}")
    state = StateTable(run.spark, f"{path}/state", run.keys[table])
    query = start_merging(
        _read_change_stream(run, table), state, f"{path}/checkpoint", run.args.every
    )
    return _await_query(run, path, query, state.read)


def upsert(run: Run) -> dict:
    """Upsert changes into a table's current state directly from its topic."""
    table = run.args.table
    topic = run.topic(run.args.table)
    path = run.lake.path("streams", f"upsert-{table}")
    state = StateTable(run.spark, f"{path}/state", run.keys[table])
    if run.args.seed and not state.exists():
        state.merge(run.lake.bronze(table).read())
    messages = run.feed.stream(run.spark, [topic])
    subject = run.registry.subject(value_subject(topic))
    quarantine = AtomicParquetTable(run.spark, f"{path}/quarantine")
    query = start_silver_upsert(
        messages,
        subject,
        table,
        state,
        quarantine,
        f"{path}/checkpoint",
        run.args.every,
    )
    return _await_query(run, path, query, state.read)


def monitor(run: Run) -> dict:
    """Log an alert when a table stops receiving changes or its ingestion lags."""
    thresholds = timedelta(minutes=run.args.max_silence), timedelta(
        minutes=run.args.max_lag
    )
    ingest_monitor = IngestMonitor(run.lake, run.args.tables, *thresholds)
    ingest_monitor.start(
        run.feed, run.args.every, run.args.topic_prefix, run.args.source_schema
    ).awaitTermination()
    return {"open_alerts": ingest_monitor.open_alerts()}


def _await_query(
    run: Run,
    path: str,
    query: StreamingQuery | None,
    read_result: Callable[[], DataFrame],
) -> dict:
    if query:
        query.awaitTermination()
    return run.deliver(read_result()) if run.args.output else {"state": path}


def _read_change_stream(run: Run, table: str) -> DataFrame:
    return run.lake.bronze(table).stream()


def _make_minutes_option(default: int, help_text: str) -> dict:
    return {
        "type": float,
        "default": default,
        "metavar": "MINUTES",
        "help": f"{help_text} (default: %(default)s)",
    }


_SNAPSHOT_OPTIONS = RESULT_OPTIONS | {
    "--output": {"help": "a new folder for a copy of the result, once it has caught up"}
}

_STREAM_OPTIONS = {
    "name": {"choices": STREAMS, "metavar": "name", "help": "one of the streams below"},
    "--max-delay": _make_minutes_option(
        60, "how long whole-transactions waits for the rest of a transaction"
    ),
    "--stamp-any-change": {
        "action": "store_true",
        "help": "in live-gold, let updated_at follow the customer and the children as well as the order",
    },
}

_SEED_OPTIONS = {
    "--seed": {
        "action": "store_true",
        "help": "start from the table's bronze, for a topic that has been trimmed",
    }
}

_THRESHOLD_OPTIONS = {
    "--max-silence": _make_minutes_option(
        240, "how long a topic may be without messages"
    ),
    "--max-lag": _make_minutes_option(15, "how far an ingest may be behind"),
}

COMMANDS = [
    Command(
        stream,
        _STREAM_OPTIONS | LAKE_OPTIONS | TRIGGER_OPTIONS | _SNAPSHOT_OPTIONS,
        format_command_list(STREAMS),
    ),
    Command(
        merge,
        TABLE_OPTIONS
        | LAKE_OPTIONS
        | KEY_MAP_OPTIONS
        | TRIGGER_OPTIONS
        | _SNAPSHOT_OPTIONS,
    ),
    Command(
        upsert,
        TABLE_OPTIONS
        | LAKE_OPTIONS
        | KEY_MAP_OPTIONS
        | FEED_OPTIONS
        | REGISTRY_OPTIONS
        | TRIGGER_OPTIONS
        | _SEED_OPTIONS
        | _SNAPSHOT_OPTIONS,
    ),
    Command(
        monitor,
        TABLE_LIST_OPTIONS
        | LAKE_OPTIONS
        | FEED_OPTIONS
        | TRIGGER_OPTIONS
        | _THRESHOLD_OPTIONS,
    ),
]
