"""Test plans that read or write Avro against reference messages decoded and encoded one at a time."""

from collections import Counter
from itertools import groupby

from tests.support.compare import assert_matches_sql, collect_row_counts
from tests.support.decoded import load_registry_responses, include_decoded_messages
from tests.support.events import encode_wire_format, get_registry_response
from tidewake.functions.instants import to_epoch_ms
from tidewake.plans import audits, bronze, gold, silver, sql, streams, topics
from tidewake.shop import get_column_names, topic_of


def flatten_struct_sql(struct_name: str, field_names: list[str]) -> str:
    return ", ".join(
        f'{struct_name}."{name}" AS {struct_name}_{name}' for name in field_names
    )


def as_hex(value: bytes | None) -> str | None:
    return value and value.hex().upper()


def test_bronze_ingest(spark, sample):
    order_columns = [*get_column_names("orders"), "note"]
    expected_sql = f"""
        SELECT kafka_partition, kafka_offset, {flatten_struct_sql("before", order_columns)}, {flatten_struct_sql("after", order_columns)}, op,
            {flatten_struct_sql("source", ["db", "schema", "table", "lsn", "txid", "ts_ms"])}, event_ts_ms, kafka_ts, table_name
        FROM decoded_orders
    """
    assert_matches_sql(
        bronze.bronze_ingest(spark, sample.folder), sample.duck, expected_sql
    )


def test_bronze_ingest_all_tables(spark, sample):
    expected_sql = sql.each_table(lambda table: f"""
            SELECT kafka_partition, kafka_offset, op, CAST({sql.event_id(table)} AS VARCHAR) AS row_id, event_ts_ms,
                kafka_ts, {", ".join(f"after.{name}" for name in get_column_names(table))}
            FROM decoded_{table}
        """)
    assert_matches_sql(
        bronze.bronze_ingest_all_tables(spark, sample.folder),
        sample.duck,
        f"FROM {expected_sql}",
    )


def test_audit_ingest(spark, sample):
    expected_sql = sql.each_table(lambda table: f"""
            SELECT kafka_partition, count(*) AS messages, count(*) - count(value) AS tombstones, count(op) AS in_bronze,
                count(value) - count(op) AS in_quarantine, 0::BIGINT AS missing, 0::BIGINT AS doubled,
                NULL::BIGINT AS first_missing_offset
            FROM change_messages LEFT JOIN decoded_{table} USING (kafka_partition, kafka_offset)
            WHERE topic = '{topic_of(table)}' GROUP BY kafka_partition
        """)
    assert_matches_sql(
        audits.audit_ingest(spark, sample.folder), sample.duck, f"FROM {expected_sql}"
    )


def test_decode_schema_versions(spark, sample):
    expected_sql = """
        SELECT kafka_partition, kafka_offset, writer_version, op, item.item_id, item.order_id, item.item_name,
            item.category, item.price, item.gift,
            CASE WHEN item.tags = [] THEN '' ELSE array_to_string(item.tags, ',') END AS tags, item.weight_kg,
            event_ts_ms
        FROM (SELECT *, coalesce(after, before) AS item FROM decoded_items)
    """
    assert_matches_sql(
        topics.decode_schema_versions(spark, sample.folder), sample.duck, expected_sql
    )


def test_decode_quarantine(spark, sample):
    assert_matches_sql(
        topics.decode_quarantine(spark, sample.folder), sample.duck, "FROM bad_messages"
    )


def test_samples_cover_every_quarantine_reason(shop, skewed):
    for sample in (shop, skewed):
        assert sample.duck.sql(
            "SELECT count(DISTINCT reason) FROM bad_messages"
        ).fetchall() == [(4,)]


def test_silver_added_column(spark, sample):
    expected_sql = include_decoded_messages(f"FROM {sql.silver('orders')}")
    assert_matches_sql(
        silver.silver_added_column(spark, sample.folder), sample.duck, expected_sql
    )


def test_stream_silver_upsert(spark, sample):
    expected_sql = include_decoded_messages(f"FROM {sql.live('orders')}")
    assert_matches_sql(
        streams.stream_silver_upsert(spark, sample.folder), sample.duck, expected_sql
    )


def test_topics_to_gold(spark, sample):
    expected_sql = include_decoded_messages(f"FROM {sql.gold_orders_query(sql.silver)}")
    assert_matches_sql(
        gold.topics_to_gold(spark, sample.folder), sample.duck, expected_sql
    )


def test_encode_changes(spark, sample):
    registry_response = get_registry_response(
        "items", replies=load_registry_responses(sample.duck)
    )
    expected = Counter()
    events = sample.duck.sql(
        "SELECT DISTINCT *, event_ts_ms AS ts_ms FROM bronze_items"
    )
    for event in events.to_arrow_table().to_pylist():
        value = as_hex(encode_wire_format(event, registry_response))
        expected[
            event["kafka_partition"],
            event["kafka_offset"],
            topic_of("items"),
            value is not None,
            value,
        ] += 1
    assert collect_row_counts(topics.encode_changes(spark, sample.folder)) == expected


def test_source_to_topic(spark, sample):
    key_response, value_response = (
        get_registry_response("orders", 1, part, load_registry_responses(sample.duck))
        for part in ("key", "value")
    )
    rows = (
        sample.duck.sql("FROM order_dumps ORDER BY dumped_at")
        .to_arrow_table()
        .to_pylist()
    )
    expected, previous_snapshot = Counter(), {}
    for snapshot_index, (dumped_at, snapshot_rows) in enumerate(
        groupby(rows, lambda row: row.pop("dumped_at"))
    ):
        current_snapshot = {row["order_id"]: row for row in snapshot_rows}
        ts_ms = to_epoch_ms(dumped_at)
        source = {
            "db": "data",
            "schema": "public",
            "table": "orders",
            "lsn": None,
            "txid": None,
            "ts_ms": ts_ms,
        }
        for order_id in previous_snapshot.keys() | current_snapshot.keys():
            before = previous_snapshot.get(order_id)
            after = current_snapshot.get(order_id)
            if before == after:
                continue
            op = (
                "r"
                if snapshot_index == 0
                else "c" if not before else "d" if not after else "u"
            )
            value = encode_wire_format(
                {
                    "before": before,
                    "after": after,
                    "source": source,
                    "op": op,
                    "ts_ms": ts_ms,
                },
                value_response,
            )
            key = as_hex(encode_wire_format({"order_id": order_id}, key_response))
            common_fields = (
                topic_of("orders"),
                order_id,
                dumped_at.replace(tzinfo=None) - dumped_at.utcoffset(),
            )
            expected[*common_fields, False, op, key, as_hex(value)] += 1
            if op == "d":
                expected[*common_fields, True, None, key, None] += 1
        previous_snapshot = current_snapshot
    assert collect_row_counts(topics.source_to_topic(spark, sample.folder)) == expected
