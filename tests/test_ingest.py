"""Test topic-to-bronze ingestion across restarts, crashes, malformed messages and schema changes."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows
from tests.support.events import (
    make_event,
    frame,
    log,
    make_message,
    registry,
    get_registry_response,
)
from tests.support.faults import SimulatedCrash, get_parquet_mtimes
from tidewake.analytics.log_audits import reconcile_ingest
from tidewake.operators.tables import empty_dataframe
from tidewake.operators.wire import route_topics
from tidewake.shop import topic_of
from tidewake.sources.bronze import Bronze
from tidewake.sources.feeds import (
    MESSAGE_SCHEMA,
    FileFeed,
    KafkaSource,
    from_kafka_columns,
)
from tidewake.sources.lake import Lake
from tidewake.streaming.ingest import (
    IngestError,
    ingest_tables,
    replay_quarantine,
    start_ingest,
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def feed(tmp_path) -> FileFeed:
    return FileFeed(str(tmp_path / "feed"))


def send_messages(spark, feed: FileFeed, *messages: dict) -> None:
    frame(spark, list(messages), MESSAGE_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(feed.path)


def order(order_id: int, version: int = 1, **extra_fields) -> dict:
    return make_message(
        "orders", make_event("c", (order_id,), ms=order_id), version, **extra_fields
    )


def truncate_message(message: dict) -> dict:
    """Return a copy of a test message with its payload truncated to simulate corruption."""
    return {**message, "value": message["value"][:-3]}


def get_bronze_order_ids(lake: Lake) -> list[int]:
    return sorted(
        row.order_id
        for row in lake.bronze("orders").read().select("after.order_id").collect()
    )


def clear_metadata_log(log_dir: Path) -> None:
    """Clear a Spark metadata log to simulate a crash before it was written."""
    for log_file in log_dir.iterdir():
        log_file.unlink()


def test_bronze_is_readable_as_plain_parquet(spark, lake, feed):
    send_messages(spark, feed, order(1), truncate_message(order(2)))
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    bronze_df = spark.read.parquet(f"{lake.root}/bronze/orders").select(
        "verdict", "after.order_id", "rejected.reason"
    )
    assert_rows(bronze_df, [("valid", 1, None), ("quarantine", None, "bad_body")])


def test_batch_metrics_report_valid_and_quarantined_counts(spark, lake, feed):
    send_messages(spark, feed, order(1), order(2), truncate_message(order(3)))
    query = start_ingest(lake, feed, registry(), "orders")
    query.awaitTermination()
    assert query.recentProgress[0].observedMetrics["messages"].asDict() == {
        "valid": 2,
        "quarantine": 1,
    }


def test_restart_fails_when_checkpoint_or_bronze_is_missing(
    spark, lake, feed, tmp_path
):
    send_messages(spark, feed, order(1))
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        start_ingest(
            Lake(spark, str(tmp_path / "other"), bronze_root=lake.path("bronze")),
            feed,
            registry(),
            "orders",
        )
    with pytest.raises(FileNotFoundError, match="batches"):
        start_ingest(
            Lake(spark, lake.root, bronze_root=str(tmp_path / "other")),
            feed,
            registry(),
            "orders",
        )


def test_restart_appends_only_new_messages(spark, lake, feed):
    send_messages(spark, feed, order(1), {**order(9), "value": None})
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    mtimes_before = get_parquet_mtimes(lake.root)
    send_messages(spark, feed, order(2))
    for _ in range(2):
        start_ingest(lake, feed, registry(), "orders").awaitTermination()
    assert get_bronze_order_ids(lake) == [1, 2]
    assert mtimes_before.items() <= get_parquet_mtimes(lake.root).items()


def test_uncommitted_batch_is_invisible_then_written_once_on_restart(spark, lake, feed):
    send_messages(spark, feed, order(1), corrupt_message := truncate_message(order(2)))
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    clear_metadata_log(Path(lake.bronze("orders").path, "_spark_metadata"))
    clear_metadata_log(Path(lake.checkpoint("ingest", "orders"), "commits"))
    assert get_parquet_mtimes(lake.root) and get_bronze_order_ids(lake) == []
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    assert get_bronze_order_ids(lake) == [1]
    assert_rows(
        lake.bronze("orders").quarantined().select("value", "reason"),
        [(corrupt_message["value"], "bad_body")],
    )


def test_batch_written_but_not_checkpointed_is_not_duplicated(spark, lake, feed):
    send_messages(spark, feed, order(1))
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    clear_metadata_log(Path(lake.checkpoint("ingest", "orders"), "commits"))
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    assert get_bronze_order_ids(lake) == [1]


def test_strict_mode_fails_on_corrupt_message_and_reports_offset(spark, lake, feed):
    send_messages(spark, feed, order(1), corrupt_message := truncate_message(order(2)))
    with pytest.raises(
        StreamingQueryException,
        match=f"bad_body in .*orders.* offset {corrupt_message['kafka_offset']}",
    ):
        start_ingest(lake, feed, registry(), "orders", strict=True).awaitTermination()
    assert get_bronze_order_ids(lake) == []


def test_failed_stream_is_reported_without_affecting_other_streams(spark, lake, feed):
    send_messages(spark, feed, order(1))
    with pytest.raises(IngestError) as exc_info:
        ingest_tables(lake, feed, registry(), ["unregistered", "orders"])
    assert list(exc_info.value.failures) == ["unregistered"]
    assert get_bronze_order_ids(lake) == [1]


def test_unknown_schema_messages_are_quarantined_and_replayed_once_despite_crash(
    spark, lake, feed
):
    v2_messages = [order(2, version=2, note="ring twice"), order(4, version=2, note="")]
    send_messages(spark, feed, order(1), *v2_messages, truncate_message(order(3)))
    start_ingest(
        lake, feed, registry([get_registry_response("orders")]), "orders"
    ).awaitTermination()
    bronze = lake.bronze("orders")
    original_append = Bronze.append

    def append_one_row_then_crash(self: Bronze, events: DataFrame) -> int:
        original_append(self, events.where("after.order_id = 4"))
        raise SimulatedCrash

    with patch.object(Bronze, "append", append_one_row_then_crash), pytest.raises(
        SimulatedCrash
    ):
        replay_quarantine(lake, registry(), "orders")
    assert replay_quarantine(lake, registry(), "orders") == 1
    mtimes_before = get_parquet_mtimes(lake.root)
    assert replay_quarantine(lake, registry(), "orders") == 0
    assert get_parquet_mtimes(lake.root) == mtimes_before
    assert_rows(
        bronze.read().select("after.order_id", "after.note"),
        [(1, None), (2, "ring twice"), (4, "")],
    )
    assert_rows(bronze.quarantined().select("reason"), [("bad_body",)])


def test_restart_with_new_schema_adds_fields_to_existing_rows(spark, lake, feed):
    send_messages(spark, feed, order(1))
    start_ingest(
        lake, feed, registry([get_registry_response("orders")]), "orders"
    ).awaitTermination()
    send_messages(spark, feed, order(2, version=2, note="ring twice"))
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    assert_rows(
        lake.bronze("orders").read().select("after.order_id", "after.note"),
        [(1, None), (2, "ring twice")],
    )


def test_reconcile_ingest_detects_missing_and_duplicate_messages(spark, lake, feed):
    send_messages(
        spark,
        feed,
        order(1),
        order(2),
        truncate_message(order(3)),
        {**order(4), "value": None},
    )
    start_ingest(lake, feed, registry(), "orders").awaitTermination()
    lake.bronze("orders").append(
        lake.bronze("orders").read().where("after.order_id = 2")
    )
    send_messages(spark, feed, pending_message := order(5))
    routed_df = route_topics(feed.read(spark, [topic_of("orders")]), ["orders"])
    reconciliation_df = reconcile_ingest(
        routed_df, lake.read_logs(["orders"]), lake.read_quarantines(["orders"])
    )
    assert_rows(
        reconciliation_df,
        [("orders", 0, 5, 1, 2, 1, 1, 1, pending_message["kafka_offset"])],
    )


def test_existing_rows_use_default_value_for_added_field(spark, lake, feed):
    send_messages(spark, feed, make_message("items", make_event("c", ("a",), ms=1)))
    start_ingest(
        lake, feed, registry([get_registry_response("items")]), "items"
    ).awaitTermination()
    send_messages(
        spark,
        feed,
        make_message("items", make_event("c", ("b",), ms=2), version=2, gift=True),
    )
    start_ingest(lake, feed, registry(), "items").awaitTermination()
    bronze_df = (
        lake.bronze("items").read().select("after.item_id", "after.gift", "before")
    )
    assert_rows(bronze_df, [("a", False, None), ("b", True, None)])


def test_running_stream_ingests_new_messages(spark, lake, feed):
    send_messages(spark, feed, order(1))
    query = start_ingest(lake, feed, registry(), "orders", interval="0 seconds")
    try:
        query.processAllAvailable()
        send_messages(spark, feed, order(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_bronze_order_ids(lake) == [1, 2]


def test_kafka_source_starts_at_earliest_offset_and_maps_to_message_schema(spark):
    options = KafkaSource(
        "broker.invalid:9092", {"maxOffsetsPerTrigger": "9"}
    ).source_options(["a", "b"])
    assert (
        options.items()
        >= {
            "startingOffsets": "earliest",
            "subscribe": "a,b",
            "maxOffsetsPerTrigger": "9",
        }.items()
    )
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    assert from_kafka_columns(
        empty_dataframe(spark, kafka_schema)
    ).schema == StructType.fromDDL(MESSAGE_SCHEMA)
