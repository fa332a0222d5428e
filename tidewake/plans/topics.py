"""Plans that inspect Kafka topics, decode them in batch and publish change events to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnotnull, lit

from tidewake.functions.columns import flatten_struct
from tidewake.functions.events import POSITION_COLUMNS, event_field
from tidewake.operators import capture, wire
from tidewake.operators.state import first_per_key
from tidewake.plans import sql
from tidewake.session import materialize
from tidewake.shop import TABLES, get_column_names, topic_of
from tidewake.sources.dataset import Dataset
from tidewake.sources.registry import (
    key_subject,
    parse_subject,
    group_responses_by_subject,
    value_subject,
)


def topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the five captured tables' messages with their table and subject, excluding similarly named topics."""
    return wire.route_topics(
        Dataset(spark, data_dir).read("change_messages"), TABLES
    ).selectExpr(
        "table_name",
        *POSITION_COLUMNS,
        "subject",
        "value IS NULL AS is_tombstone",
        "length(value) AS value_bytes",
        "timestamp AS kafka_ts",
    )


TOPIC_ROUTING_SQL = "SELECT * FROM " + sql.each_table(lambda table: f"""
        SELECT kafka_partition, kafka_offset, topic || '-value' AS subject, value IS NULL AS is_tombstone,
            CAST(octet_length(value) AS INT) AS value_bytes, timestamp AS kafka_ts
        FROM change_messages WHERE topic = '{topic_of(table)}'
    """)


def schema_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and time range per topic and schema version, including counts of malformed frames."""
    data = Dataset(spark, data_dir)
    subjects = {
        name.removesuffix("-value"): parse_subject(name, responses)
        for name, responses in group_responses_by_subject(
            data.read("registry_replies")
        ).items()
        if name.endswith("-value")
    }
    return wire.count_frames(data.read("change_messages"), subjects)


FRAME_CENSUS_SQL = """
    WITH frames AS (
        SELECT *,
            CASE WHEN value IS NULL THEN 'tombstone' WHEN octet_length(value) < 5 THEN 'short_header'
                WHEN hex(value)[1:2] <> '00' THEN 'wrong_magic' ELSE 'framed' END AS kind,
            CASE WHEN kind = 'framed' THEN CAST('0x' || hex(value)[3:10] AS BIGINT) END AS schema_id
        FROM change_messages
    )
    SELECT topic, kind, schema_id,
        (SELECT max(version) FROM registry_replies
         WHERE subject = topic || '-value' AND CAST(reply ->> 'id' AS BIGINT) = schema_id) AS schema_version,
        count(*) AS messages,
        CAST(sum(CASE WHEN kind = 'framed' THEN octet_length(value) - 5 ELSE 0 END) AS BIGINT) AS body_bytes,
        min(timestamp) AS first_ts, max(timestamp) AS last_ts
    FROM frames GROUP BY topic, kind, schema_id
"""


def decode_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the items topic in batch, resolving its mixed schema versions to the latest schema."""
    data = Dataset(spark, data_dir)
    topic = topic_of("items")
    messages = data.read("change_messages").where(col("topic") == topic)
    decoded = wire.decode_messages(
        messages, data.registry().subject(value_subject(topic))
    )
    return wire.to_bronze(decoded, "items", keep=["writer_version"]).select(
        *POSITION_COLUMNS,
        "writer_version",
        "op",
        *[
            event_field(name).alias(name)
            for name in (*get_column_names("items"), "gift")
        ],
        array_join(event_field("tags"), ",").alias("tags"),
        event_field("weight_kg").alias("weight_kg"),
        "event_ts_ms",
    )


def decode_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return the undecodable messages from all captured topics, with raw bytes and failure reason.

    The messages are written to the new directory ``target``, or to scratch space by default.
    """
    data = Dataset(spark, data_dir)
    registry = data.registry()
    subjects = {
        topic: registry.subject(value_subject(topic)) for topic in map(topic_of, TABLES)
    }
    bad_messages = wire.find_bad_messages(data.read("change_messages"), subjects)
    return materialize(bad_messages, "quarantine", target).selectExpr(
        "topic",
        *POSITION_COLUMNS,
        "reason",
        "schema_id",
        "hex(value) AS value_hex",
        "timestamp AS kafka_ts",
    )


def encode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the items change log and re-encode it as framed Avro using schema version 1."""
    data = Dataset(spark, data_dir)
    topic = topic_of("items")
    events = first_per_key(
        data.log("items"), ["kafka_offset", "kafka_partition"], ["kafka_ts"]
    )
    return wire.encode_events(
        events, data.registry().subject(value_subject(topic)).version(1)
    ).select(
        *POSITION_COLUMNS,
        lit(topic).alias("topic"),
        isnotnull("value").alias("encodable"),
        F.hex("value").alias("value_hex"),
    )


def source_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order dumps as a topic: a snapshot, then inserts, updates, and deletes with their tombstones."""
    data = Dataset(spark, data_dir)
    topic = topic_of("orders")
    registry = data.registry()
    schemas = [
        registry.subject(subject_fn(topic)).version(1)
        for subject_fn in (key_subject, value_subject)
    ]
    events = capture.capture_changes(
        data.read("order_dumps"), "order_id", "orders", with_snapshot=True
    )
    return materialize(
        wire.to_messages(events, topic, *schemas, partitions=4), "topic"
    ).selectExpr(
        "topic",
        "order_id",
        "timestamp AS dumped_at",
        "op IS NULL AS is_tombstone",
        "op",
        "hex(key) AS key_hex",
        "hex(value) AS value_hex",
    )


def initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a bronze orders table with a snapshot read event for each row in the latest dump."""
    data = Dataset(spark, data_dir)
    bronze = data.scratch_lake(with_history=False).bronze("orders")
    bronze.append(
        capture.snapshot_as_changes(
            capture.latest_snapshot(data.read("order_dumps")), "orders"
        )
    )
    after = flatten_struct("after", get_column_names("orders"))
    has_before = isnotnull("before").alias("has_before")
    return bronze.read().select(*after, "op", has_before, "event_ts_ms", "table_name")


INITIAL_SNAPSHOT_SQL = f"""
    SELECT order_id AS after_order_id, customer_id AS after_customer_id, order_date AS after_order_date,
        total_amount AS after_total_amount, 'r' AS op, false AS has_before, {sql.epoch_millis("dumped_at")} AS event_ts_ms,
        'orders' AS table_name
    FROM order_dumps WHERE dumped_at = (SELECT max(dumped_at) FROM order_dumps)
"""


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes by diffing consecutive order dumps."""
    value_columns = get_column_names("orders")[1:]
    return capture.capture_changes(
        Dataset(spark, data_dir).read("order_dumps"), "order_id", "orders"
    ).select(
        event_field("order_id").alias("order_id"),
        col("kafka_ts").alias("dumped_at"),
        "op",
        *flatten_struct("before", value_columns),
        *flatten_struct("after", value_columns),
        "event_ts_ms",
    )


CAPTURE_CHANGES_SQL = f"""
    WITH dumps AS (
        SELECT dumped_at, lead(dumped_at) OVER (ORDER BY dumped_at) AS following
        FROM (SELECT DISTINCT dumped_at FROM order_dumps)
    ),
    old AS (SELECT * FROM order_dumps JOIN dumps USING (dumped_at) WHERE following IS NOT NULL),
    new AS (SELECT * FROM order_dumps WHERE dumped_at IN (SELECT following FROM dumps))
    SELECT coalesce(new.order_id, old.order_id) AS order_id, coalesce(new.dumped_at, following) AS dumped_at,
        CASE WHEN old.order_id IS NULL THEN 'c' WHEN new.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
        old.customer_id AS before_customer_id, old.order_date AS before_order_date,
        old.total_amount AS before_total_amount, new.customer_id AS after_customer_id,
        new.order_date AS after_order_date, new.total_amount AS after_total_amount,
        {sql.epoch_millis("coalesce(new.dumped_at, following)")} AS event_ts_ms
    FROM old FULL JOIN new ON new.order_id = old.order_id AND new.dumped_at = following
    WHERE (old.order_id, old.customer_id, old.order_date, old.total_amount)
        IS DISTINCT FROM (new.order_id, new.customer_id, new.order_date, new.total_amount)
"""


def repair_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders change log with the latest dump by appending repair events for missing changes."""
    data = Dataset(spark, data_dir)
    value_columns = get_column_names("orders")[1:]
    bronze = data.scratch_lake().bronze("orders")
    bronze.append(
        capture.build_repair_events(
            bronze.read(), data.read("order_dumps"), "order_id", "orders"
        )
    )
    image_columns = [
        *flatten_struct("before", value_columns),
        *flatten_struct("after", value_columns),
    ]
    return bronze.added().select(
        event_field("order_id").alias("order_id"), "op", *image_columns, "event_ts_ms"
    )


REPAIR_FROM_DUMP_SQL = f"""
    WITH newest AS (SELECT max(dumped_at) AS dumped_at, {sql.epoch_millis("max(dumped_at)")} AS dump_ms FROM order_dumps),
    seen AS (
        SELECT {sql.event_id("orders")} AS order_id, max(event_ts_ms) AS last_ms, max(source.ts_ms) AS commit_ms
        FROM bronze_orders GROUP BY 1
    )
    SELECT order_id, CASE WHEN l.order_id IS NULL THEN 'c' WHEN d.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
        l.customer_id AS before_customer_id, l.order_date AS before_order_date, l.total_amount AS before_total_amount,
        d.customer_id AS after_customer_id, d.order_date AS after_order_date, d.total_amount AS after_total_amount,
        greatest(dump_ms, last_ms + 1) AS event_ts_ms
    FROM {sql.live("orders")} l FULL JOIN (FROM order_dumps SEMI JOIN newest USING (dumped_at)) d USING (order_id)
    LEFT JOIN seen USING (order_id)
    JOIN newest ON dump_ms IS NOT NULL AND (commit_ms IS NULL OR commit_ms < dump_ms)
    WHERE order_id IS NOT NULL AND (l.order_id, l.customer_id, l.order_date, l.total_amount)
        IS DISTINCT FROM (d.order_id, d.customer_id, d.order_date, d.total_amount)
"""
