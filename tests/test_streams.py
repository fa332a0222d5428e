"""Streaming results match batch results regardless of micro-batch boundaries, event order, restarts and crashes."""

from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from pathlib import Path
from queue import Queue
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    collect_records,
    collect_row_counts,
)
from tests.support.events import make_event, frame, log, make_message, registry
from tests.support.faults import crash_before_commit, get_parquet_mtimes, written_plans
from tidewake.jobs.live_gold import LiveGold
from tidewake.operators.tables import union_tables
from tidewake.plans import gold, history, streams
from tidewake.session import shuffle_partitions, run_concurrently
from tidewake.shop import TABLES, topic_of
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.dataset import SCHEMAS, Dataset
from tidewake.sources.feeds import MESSAGE_SCHEMA, FileFeed
from tidewake.sources.files import stream_parquet
from tidewake.sources.lake import Lake
from tidewake.sources.merged import AppendTable, MergedTable, StateTable
from tidewake.sources.registry import value_subject
from tidewake.streaming.alerts import IngestMonitor
from tidewake.streaming.batches import SMALL_STATE_PARTITIONS
from tidewake.streaming.delivery import ChangeDeduplicator, TransactionBuffer
from tidewake.streaming.history import IncrementalHistory
from tidewake.streaming.ingest import start_ingest
from tidewake.streaming.metrics import EditSessions, HourlyChanges, IncrementalTotals
from tidewake.streaming.orders import PaymentMatches, start_enriching_orders
from tidewake.streaming.upsert import start_live_gold, start_silver_upsert


class MicroBatchFeeder:
    """Writes a dataset's change logs to per-table directories as three randomly ordered micro-batches."""

    def __init__(self, spark: SparkSession, dataset: str, folder: Path):
        self.spark = spark
        self.dataset = dataset
        self.folder = folder

    def deliver(self, batch_id: int) -> None:
        for table in TABLES:
            events = pq.read_table(f"{self.dataset}/bronze_{table}.parquet")
            shuffled_indices = Random(table).sample(range(len(events)), len(events))
            (self.folder / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                events.take(shuffled_indices[batch_id::3]), self.file(table, batch_id)
            )

    def file(self, table: str, batch_id: int) -> str:
        return str(self.folder / table / f"{batch_id}.parquet")

    def stream(self, table: str) -> DataFrame:
        return stream_parquet(
            self.spark, str(self.folder / table), SCHEMAS[f"bronze_{table}"]
        )

    def streams(self) -> dict[str, DataFrame]:
        return {table: self.stream(table) for table in TABLES}

    def run(
        self, start_query: Callable[[], StreamingQuery], last_sink: AtomicParquetTable
    ) -> None:
        """Restart the query for each micro-batch. In the second batch, crash once before the last sink commits."""
        for batch_id in range(3):
            self.deliver(batch_id)
            if batch_id == 1:
                with crash_before_commit(last_sink):
                    start_query().awaitTermination()
            start_query().awaitTermination()


@pytest.fixture
def arrivals(spark, awkward, tmp_path, monkeypatch) -> MicroBatchFeeder:
    monkeypatch.setattr(MergedTable, "max_appends", 2)
    return MicroBatchFeeder(spark, awkward.folder, tmp_path / "arrivals")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "job")


def test_live_gold(spark, awkward, arrivals, path):
    job = LiveGold(spark, path)
    arrivals.run(
        lambda: start_live_gold(arrivals.streams(), job, f"{path}/checkpoint"),
        job.table.folder,
    )
    assert_matches_sql(job.read(), awkward.duck, gold.GOLD_LIVE_WITH_KEYS_SQL)


def test_incremental_history(spark, awkward, arrivals, path):
    job = IncrementalHistory(spark, path, "customer_id")
    arrivals.run(lambda: job.start(arrivals.stream("customers")), job.table.folder)
    assert_matches_sql(job.read(), awkward.duck, history.CUSTOMER_HISTORY_SQL)


def test_hourly_changes(spark, awkward, arrivals, path):
    job = HourlyChanges(spark, path)
    arrivals.run(lambda: job.start(arrivals.streams()), job.table.folder)
    assert_matches_sql(job.read(), awkward.duck, streams.STREAM_HOURLY_CHANGES_SQL)


def test_hourly_state_has_few_partitions_even_on_a_large_cluster(
    spark, awkward, path, request
):
    request.addfinalizer(
        partial(
            spark.conf.set, "spark.sql.shuffle.partitions", shuffle_partitions(spark)
        )
    )
    spark.conf.set("spark.sql.shuffle.partitions", 4000)
    job = HourlyChanges(spark, path)
    job.start(Dataset(spark, awkward.folder).log_streams("orders")).awaitTermination()
    assert (
        len(list(Path(job.checkpoint).glob("state/0/[0-9]*"))) == SMALL_STATE_PARTITIONS
    )
    assert shuffle_partitions(spark) == 4000


def test_edit_sessions(spark, awkward, arrivals, path):
    job = EditSessions(spark, path, "order_id")
    arrivals.run(lambda: job.start(arrivals.stream("orders")), job.table.folder)
    assert_matches_sql(job.read(), awkward.duck, streams.STREAM_EDIT_SESSIONS_SQL)


def test_incremental_totals(spark, awkward, arrivals, path):
    job = IncrementalTotals(spark, path, "item_id", "category", "price")
    arrivals.run(lambda: job.start(arrivals.stream("items")), job.totals)
    totals = job.read().toDF("category", "live_items", "revenue")
    assert_matches_sql(totals, awkward.duck, streams.STREAM_CATEGORY_REVENUE_SQL)


def test_payment_matches(spark, awkward, arrivals, path):
    job = PaymentMatches(spark, path)
    arrivals.run(
        lambda: job.start(arrivals.stream("orders"), arrivals.stream("payments")),
        job.matches.folder,
    )
    assert_matches_sql(job.read(), awkward.duck, streams.STREAM_ORDER_PAYMENT_MATCH_SQL)


def test_deduplicates_redelivered_events(spark, awkward, arrivals, path):
    job = ChangeDeduplicator(spark, path)
    change_cols = ["before", "after", "op", "source"]
    arrivals.run(lambda: job.start(arrivals.stream("orders")), job.table.folder)
    assert_dataframes_equal(
        job.read().select(change_cols),
        Dataset(spark, awkward.folder).log("orders").select(change_cols).distinct(),
    )


def test_order_enrichment(spark, awkward, arrivals, path):
    target = AppendTable(spark, path, "order_id")
    customers = Dataset(spark, awkward.folder).silver("customers")["customers"]

    def start_query() -> StreamingQuery:
        return start_enriching_orders(
            arrivals.stream("orders"), lambda: customers, target, f"{path}-checkpoint"
        )

    arrivals.run(start_query, target.folder)
    assert_matches_sql(target.read(), awkward.duck, streams.STREAM_ENRICH_ORDERS_SQL)


def test_silver_upsert_resumes_and_late_event_does_not_restore_deleted_order(
    spark, path
):
    state = StateTable(spark, f"{path}/state", "order_id")
    quarantine = AtomicParquetTable(spark, f"{path}/quarantine")
    source = FileFeed(f"{path}/feed")
    subject = registry().subject(value_subject(topic_of("orders")))

    def upsert_messages(*messages: dict) -> None:
        frame(spark, list(messages), MESSAGE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(source.path)
        stream = source.stream(spark, [topic_of("orders")])
        start_silver_upsert(
            stream, subject, "orders", state, quarantine, f"{path}/checkpoint"
        ).awaitTermination()

    upsert_messages(
        make_message("orders", make_event("c", (1, 10), ms=1)),
        make_message("orders", make_event("d", (2,), ms=5)),
    )
    late_message = make_message("orders", make_event("c", (2, 20), ms=1))
    with crash_before_commit(quarantine):
        upsert_messages(
            late_message, {**late_message, "kafka_offset": -1, "value": b""}
        )
    upsert_messages(
        make_message(
            "orders", make_event("u", (1, 11), ms=2), version=2, note="ring twice"
        )
    )
    assert_rows(
        state.read().select("order_id", "customer_id", "note"), [(1, 11, "ring twice")]
    )
    assert_rows(quarantine.read().select("reason"), [("short_header",)])


def test_catch_up_rebuilds_only_affected_orders(spark, path):
    lake = Lake(spark, f"{path}/lake")
    job = LiveGold(spark, f"{path}/gold", stamp_any_change=True)

    def catch_up() -> int:
        start_live_gold(
            lake.stream_logs(), job, f"{path}/checkpoint"
        ).awaitTermination()
        return job.table.folder.head().number

    # Customer names are fictional.
    initial_events = {
        "customers": [make_event("c", (n, "Ana"), ms=1) for n in range(10)],
        "orders": [make_event("c", (n, n), ms=1) for n in range(10)],
        "items": [make_event("c", (f"i{n}", n), ms=1) for n in range(10)],
    }
    run_concurrently(
        spark,
        lambda table: lake.bronze(table).append(
            log(spark, table, *initial_events.get(table, []))
        ),
        TABLES,
    )
    assert catch_up() == 1
    moved_item = make_message(
        "items", make_event("u", ("i0", 1), ms=2), version=2, gift=True
    )
    frame(
        spark,
        [moved_item, {**moved_item, "kafka_offset": -1, "value": b""}],
        MESSAGE_SCHEMA,
    ).write.parquet(f"{path}/feed")
    start_ingest(lake, FileFeed(f"{path}/feed"), registry(), "items").awaitTermination()
    lake.bronze("customers").append(
        log(spark, "customers", make_event("u", (2, "Bo"), ms=3))
    )
    assert [catch_up(), catch_up()] == [2, 2]

    assert {row.order_id for row in job.table.folder.read(after=1).collect()} == {
        0,
        1,
        2,
    }
    result = (
        job.read()
        .where("order_id < 4")
        .select("order_id", "item_id", "customer_name", unix_millis("updated_at"))
    )
    assert_rows(
        result,
        [
            (1, "i0", "Ana", 2),
            (1, "i1", "Ana", 2),
            (2, "i2", "Bo", 3),
            (3, "i3", "Ana", 1),
        ],
    )


def test_transaction_is_buffered_until_all_streams_advance_past_it(spark, path):
    buffer = TransactionBuffer(spark, path, timedelta(milliseconds=100))
    tables = ("orders", "items")

    def process_events(**events: list[dict]) -> set[tuple]:
        for table in tables:
            log(spark, table, *events.get(table, [])).coalesce(1).write.mode(
                "append"
            ).parquet(f"{path}-{table}")
        buffer.catch_up(
            {
                t: stream_parquet(spark, f"{path}-{t}", SCHEMAS[f"bronze_{t}"])
                for t in tables
            }
        )
        published = collect_row_counts(
            union_tables(
                buffer.read(), lambda _, df: df.select("source.txid", "overdue")
            )
        )
        assert set(published.values()) <= {1}
        return set(published)

    original, redelivered = (
        make_event("c", (1,), ms, commit_ms=10, txid=1) for ms in (10, 510)
    )
    assert (
        process_events(
            orders=[original, make_event("c", (2,), 500, txid=2)],
            items=[make_event("c", ("x", 9), 5, txid=0)],
        )
        == set()
    )
    with crash_before_commit(buffer.published.folder):
        process_events(
            items=[
                make_event("c", ("a", 1), 90, commit_ms=10, txid=1),
                make_event("c", ("b", 2), 500, txid=2),
            ]
        )
    expected = {("items", 0, False), ("orders", 1, False), ("items", 1, False)}
    assert process_events(orders=[redelivered]) == expected
    assert process_events(
        items=[make_event("c", ("c", 1), 520, commit_ms=10, txid=1)]
    ) == {*expected, ("items", 1, True)}
    assert_rows(
        buffer.published.read().where("transaction = 1").select("release"), [(3,)] * 3
    )


def test_backlog_read_one_partition_per_batch_does_not_split_transactions(spark, path):
    """The third partition has only reached transaction 3, which blocks later transactions from being published."""
    buffer = TransactionBuffer(spark, path, timedelta(milliseconds=100))
    for partition, num_events in enumerate([10, 10, 4]):
        events = [
            make_event(
                "c", (f"{n}/{partition}",), 1_000 * n, txid=n, kafka_partition=partition
            )
            for n in range(num_events)
        ]
        log(spark, "items", *events).coalesce(1).write.mode("append").parquet(
            f"{path}-items"
        )
    items = stream_parquet(
        spark, f"{path}-items", SCHEMAS["bronze_items"], {"maxFilesPerTrigger": "1"}
    )
    buffer.catch_up({"items": items})
    published = buffer.read()["items"].select("source.txid", "release", "overdue")
    assert_rows(published, [(n, 1, False) for n in range(3)] * 3)
    assert [part.rows for part in buffer.held.folder.head().parts] == [10, 10, 4]


def test_buffer_has_low_storage_overhead_and_deduplicates_without_extra_shuffle(
    spark, path
):
    buffer = TransactionBuffer(spark, path)
    num_orders = 5_000
    events = [
        make_event("c", (n % num_orders,), n, commit_ms=1, txid=n % num_orders // 50)
        for n in range(num_orders + 100)
    ]
    log(spark, "orders", *events).coalesce(1).write.parquet(f"{path}-orders")
    buffer.start(
        {"orders": stream_parquet(spark, f"{path}-orders", SCHEMAS["bronze_orders"])}
    ).awaitTermination()
    with written_plans() as plans:
        buffer.flush()
    published = buffer.read()["orders"].select("after.order_id", "event_ts_ms")
    assert_rows(published, [(n, n) for n in range(num_orders)])

    def get_size_bytes(folder: str) -> int:
        return sum(file.stat().st_size for file in get_parquet_mtimes(folder))

    assert max(
        get_size_bytes(f"{path}/held"), get_size_bytes(f"{path}/published")
    ) < 1.5 * get_size_bytes(f"{path}-orders")
    (plan,) = plans.values()
    assert (
        plan.partition("Window")[2]
        .partition("Exchange ")[2]
        .startswith("hashpartitioning(transaction_range")
    )
    assert "Exchange" not in plan.partition("Window")[0]


def test_redelivered_and_null_commit_time_changes_are_published_once_across_schema_evolution(
    spark, path, as_if_large
):
    buffer = TransactionBuffer(spark, path)

    def publish(
        *events: dict, widen: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        log(spark, "orders", *events).write.mode("append").parquet(f"{path}-orders")
        orders = stream_parquet(spark, f"{path}-orders", SCHEMAS["bronze_orders"])
        buffer.start({"orders": widen(orders)}).awaitTermination()
        buffer.flush()
        return buffer.read()["orders"].select(
            "after.order_id", "event_ts_ms", "release"
        )

    def with_labels(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "after",
            col("after").withField("labels", lit(None).cast("map<string,string>")),
        )

    duplicates = [
        make_event("c", (1,), ms, commit_ms=1, txid=1) for ms in range(10, 200)
    ]
    null_commit_events = [make_event("c", (2,), ms, commit_ms=None) for ms in (20, 30)]
    assert_rows(publish(*duplicates, *null_commit_events), [(1, 10, 1), (2, 20, 1)])
    after_evolution = publish(
        duplicates[-1],
        make_event("c", (3,), 300, commit_ms=1, txid=1),
        widen=with_labels,
    )
    assert_rows(after_evolution, [(1, 10, 2), (2, 20, 1), (3, 300, 2)])


def test_stale_and_duplicate_events_write_no_gold_rows(spark, path):
    job = LiveGold(spark, path)
    name_update = make_event("u", (1, "Bo"), ms=5)
    order = make_event("c", (1, 1), ms=5)
    item = make_event("c", ("a", 1), ms=5)
    first_batch = {"customers": [name_update], "orders": [order], "items": [item]}
    job.apply(
        {table: log(spark, table, *first_batch.get(table, [])) for table in TABLES}
    )
    second_batch = {
        "customers": [make_event("c", (1, "Ana"), ms=1)],
        "orders": [order],
        "items": [make_event("u", ("a", 1), ms=9)],
    }
    job.apply(
        {table: log(spark, table, *events) for table, events in second_batch.items()}
    )
    assert [part.rows for part in job.table.folder.head().parts] == [1, 0]


def test_batch_writes_only_changed_rows_regardless_of_key_history_length(spark, path):
    history_job = IncrementalHistory(spark, f"{path}/history", "customer_id")
    payments_job = PaymentMatches(spark, f"{path}/payments")

    def append_and_stream(table: str, *events: dict) -> DataFrame:
        log(spark, table, *events).coalesce(1).write.mode("append").parquet(
            f"{path}-{table}"
        )
        return stream_parquet(spark, f"{path}-{table}", SCHEMAS[f"bronze_{table}"])

    for timestamps in (range(50), [50]):
        history_job.start(
            append_and_stream(
                "customers",
                *[make_event("u", (1, f"name {ms}"), ms) for ms in timestamps],
            )
        ).awaitTermination()
        payment_stream = append_and_stream(
            "payments", *[make_event("c", (ms, 1), ms) for ms in timestamps]
        )
        payments_job.start(
            append_and_stream("orders", make_event("c", (1,), ms=0)), payment_stream
        ).awaitTermination()
    assert [part.rows for part in history_job.table.folder.head().parts] == [50, 2]
    assert [part.rows for part in payments_job.matches.folder.head().parts] == [50, 1]


def test_every_change_is_published_once_and_no_transaction_spans_releases(
    spark, sample
):
    published = collect_records(
        streams.stream_complete_transactions(spark, sample.folder)
    )
    count_sql = "SELECT count(*) FROM (SELECT DISTINCT before, after, op, source FROM bronze_{})"
    expected = Counter(
        {
            table: sample.duck.sql(count_sql.format(table)).fetchall()[0][0]
            for table in TABLES
        }
    )
    assert Counter(row["table_name"] for row in published) == expected
    releases = {
        (row["txid"], row["release"]) for row in published if row["txid"] is not None
    }
    assert len(releases) == len(dict(releases))


def test_alerts_are_raised_once_and_resolved(spark, path):
    lake = Lake(spark, path)
    source = FileFeed(f"{path}-feed")
    notifications = []
    threshold = timedelta(milliseconds=100)
    monitor = IngestMonitor(
        lake,
        ["orders", "items"],
        max_silence=threshold,
        max_lag=threshold,
        notify=notifications.append,
    )

    def ingest_and_get_alerts(*messages: dict) -> list[str]:
        frame(spark, list(messages), MESSAGE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(source.path)
        start_ingest(lake, source, registry(), "orders").awaitTermination()
        monitor.start(source).awaitTermination()
        return monitor.open_alerts()

    def make_order(ms: int) -> dict:
        return make_message("orders", make_event("c", (ms,), ms))

    def make_item(ms: int) -> dict:
        return make_message("items", make_event("c", (f"i{ms}",), ms))

    assert ingest_and_get_alerts(
        make_item(0), make_order(0), make_order(100), make_order(200)
    ) == ["items lagging", "items stalled"]
    assert ingest_and_get_alerts(
        make_item(250), {**make_order(250), "value": None}, make_item(350)
    ) == ["items lagging"]
    assert [(row.table_name, row.alert) for row in notifications] == [
        ("items", "lagging"),
        ("items", "stalled"),
    ]
    assert_rows(
        monitor.read().select("alert", "duration_ms"),
        [("stalled", 250), ("lagging", 350)],
    )
    start_ingest(lake, source, registry(), "items").awaitTermination()
    assert ingest_and_get_alerts(make_order(350)) == []


def test_running_monitor_detects_stalled_source_by_wall_clock_time(spark, path):
    source = FileFeed(f"{path}-feed")
    notifications = Queue()
    tombstone = {**make_message("orders", make_event("d", (1,), ms=0)), "value": None}
    frame(spark, [tombstone], MESSAGE_SCHEMA).write.parquet(source.path)
    query = IngestMonitor(
        Lake(spark, path), ["orders"], notify=notifications.put
    ).start(source, "1 second")
    try:
        assert notifications.get(timeout=120).alert == "stalled"
    finally:
        query.stop()
