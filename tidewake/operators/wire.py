"""Convert between raw messages and change events, using spark-avro in the JVM if installed and Python otherwise."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    raise_error,
    struct,
    when,
)

from tidewake.functions import spark_avro
from tidewake.functions.avro_decode import decode_avro, is_valid_avro
from tidewake.functions.avro_encode import encode_avro
from tidewake.functions.avro_schema import AvroField, parse_schema
from tidewake.functions.columns import parse_expressions
from tidewake.functions.events import POSITION_COLUMNS, event_field
from tidewake.functions.frames import (
    HEADER_BYTES,
    frame,
    classify_frame,
    extract_schema_id,
    strip_header,
)
from tidewake.operators.ordered import order_within, row_number
from tidewake.session import materialize
from tidewake.shop import SOURCE_SCHEMA, TOPIC_PREFIX, topic_of
from tidewake.sources.feeds import MESSAGE_SCHEMA
from tidewake.sources.registry import SchemaVersion, Subject

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING, schema_id BIGINT"

_MESSAGE_COLUMNS = (
    "kafka_offset",
    "kafka_partition",
    "topic",
    "key",
    "value",
    "timestamp",
)


def route_topics(
    messages: DataFrame,
    tables: Iterable[str],
    prefix: str = TOPIC_PREFIX,
    schema: str = SOURCE_SCHEMA,
) -> DataFrame:
    """Filter messages to the given tables and add ``table_name`` and ``subject``. Topic names must match exactly."""
    routes = {topic_of(table, prefix, schema): lit(table) for table in tables}
    topic = col("topic")
    return messages.where(topic.isin(*routes)).withColumns(
        {
            "table_name": _case_when(topic, routes),
            "subject": concat(topic, lit("-value")),
        }
    )


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop tombstones, the null-valued messages that follow deletes for Kafka log compaction."""
    return messages.where("value IS NOT NULL")


def decode_messages(
    messages: DataFrame, subject: Subject, strict: bool = False
) -> DataFrame:
    """Decode one topic's messages from the writer schema in each header into the subject's latest schema.

    Tombstones are dropped. Valid messages get an ``envelope`` and a ``writer_version``. Invalid messages get a
    ``reason``: ``short_header``, ``wrong_magic``, ``unknown_schema`` or ``bad_body``. If ``strict`` is set, an invalid
    message fails the job instead.
    """
    framed = _with_writer_version(messages, _version_for_subject(subject))
    writer_schemas = {entry.version: entry.schema for entry in subject.by_id().values()}
    envelope = _get_decoder(messages)(
        strip_header("value"),
        col("writer_version"),
        writer_schemas,
        subject.newest.schema,
    )
    reason = _quarantine_reason(isnotnull("envelope.op"))
    if strict:
        error_message = format_string(
            "%s in %s, partition %d, offset %d", reason, "topic", *POSITION_COLUMNS
        )
        reason = when(reason.isNotNull(), raise_error(error_message)).otherwise(reason)
    return framed.withColumn("envelope", envelope).withColumn("reason", reason)


def image_fields(schema: str) -> tuple[AvroField, ...]:
    """Return the row image fields of an envelope schema."""
    image_type = next(
        field.type for field in parse_schema(schema).fields if field.name == "after"
    )
    return (image_type.inner or image_type).fields


def image_defaults(schema: str) -> dict[str, bool | float | str]:
    """Return the defaults of an envelope schema's non-nullable row image fields with simple, non-temporal types."""
    simple_types = ("boolean", "int", "long", "float", "double", "string", "enum")
    return {
        field.name: field.default
        for field in image_fields(schema)
        if field.type.kind in simple_types
        and field.default is not None
        and not pa.types.is_temporal(field.type.arrow)
    }


def to_bronze(decoded: DataFrame, table: str, keep: Iterable[str] = ()) -> DataFrame:
    """Convert the valid decoded messages to change events for ``table``."""
    return _as_events(decoded.where("reason IS NULL"), table, keep)


def to_quarantine(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payloads, so they can be reprocessed later."""
    return decoded.where("reason IS NOT NULL").select(
        *_MESSAGE_COLUMNS, "reason", "schema_id"
    )


def with_validation_status(decoded: DataFrame, table: str) -> DataFrame:
    """Project valid and invalid messages onto one schema, so a single write can store both.

    Valid messages become change events with ``verdict`` set to ``valid``. Invalid messages have ``verdict`` set to
    ``quarantine``, no envelope, and their raw bytes and failure reason in ``rejected``.
    """
    rejected = "if(reason IS NULL, NULL, struct(topic, key, value, reason, schema_id)) AS rejected"
    return _as_events(
        decoded,
        table,
        [rejected, "if(reason IS NULL, 'valid', 'quarantine') AS verdict"],
    )


def valid_events(df: DataFrame) -> DataFrame:
    """Return the change events in :func:`with_validation_status` output, or all rows if ``verdict`` is absent."""
    if "verdict" not in df.columns:
        return df
    return df.where("verdict IS DISTINCT FROM 'quarantine'").drop("rejected", "verdict")


def quarantined_messages(df: DataFrame) -> DataFrame:
    """Return the invalid messages in :func:`with_validation_status` output, in the :func:`to_quarantine` schema."""
    quarantined = df.where("verdict = 'quarantine'")
    return to_quarantine(
        quarantined.selectExpr(*POSITION_COLUMNS, "kafka_ts AS timestamp", "rejected.*")
    )


def find_bad_messages(
    messages: DataFrame, subjects: Mapping[str, Subject]
) -> DataFrame:
    """Validate several topics in one pass and return the messages to quarantine. ``subjects`` is keyed by topic."""
    index_by_topic, writer_schemas = {}, {}
    for topic, subject in subjects.items():
        indexes = {
            entry.version: len(writer_schemas) + i
            for i, entry in enumerate(subject.versions)
        }
        writer_schemas.update(
            {indexes[entry.version]: entry.schema for entry in subject.versions}
        )
        index_by_topic[topic] = _case_when(
            col("writer_version"), {version: lit(i) for version, i in indexes.items()}
        )
    topic = col("topic")
    framed = _with_writer_version(
        messages.where(topic.isin(*subjects)), _version_by_topic(subjects)
    )
    is_valid = (
        spark_avro.is_valid_envelope
        if spark_avro.is_available(messages.sparkSession)
        else is_valid_avro
    )
    validated = framed.withColumn(
        "is_valid",
        is_valid(
            strip_header("value"), _case_when(topic, index_by_topic), writer_schemas
        ),
    )
    return to_quarantine(
        validated.withColumn("reason", _quarantine_reason(col("is_valid")))
    )


def find_populated_fields(
    messages: DataFrame, subjects: Mapping[str, Subject]
) -> DataFrame:
    """Return the valid messages that have an after image, listing its non-null field names in ``filled``.

    All topics are processed in one pass. Each message is read with its own ``writer_version`` schema, so no defaults
    are applied and fields dropped in later versions are preserved. ``subjects`` is keyed by topic.
    """
    topic = col("topic")
    version = col("writer_version")
    decode = _get_decoder(messages)
    framed = _with_writer_version(
        messages.where(topic.isin(*subjects)), _version_by_topic(subjects)
    )
    envelopes, field_arrays = {}, []
    for topic_name, subject in subjects.items():
        for entry in subject.by_id().values():
            is_match = (topic == topic_name) & (version == entry.version)
            column = f"_envelope_{len(envelopes)}"
            body = when(is_match, strip_header("value"))
            writer_version = when(is_match, version)
            envelopes[column] = decode(
                body, writer_version, {entry.version: entry.schema}, entry.schema
            )
            after = col(f"{column}.after")
            field_names = [
                when(after[field.name].isNotNull(), field.name)
                for field in image_fields(entry.schema)
            ]
            field_arrays.append(when(after.isNotNull(), array(*field_names)))
    populated = framed.withColumns(envelopes).select(
        topic, version, "timestamp", coalesce(*field_arrays).alias("filled")
    )
    return populated.where("filled IS NOT NULL").withColumn(
        "filled", array_compact("filled")
    )


def count_frames(messages: DataFrame, subjects: Mapping[str, Subject]) -> DataFrame:
    """Aggregate message volume and time range by topic, frame type and schema, without decoding the bodies."""
    frame_type = classify_frame("value")
    body_bytes = when(frame_type == "framed", length("value") - HEADER_BYTES).otherwise(
        0
    )
    counts = messages.groupBy(
        "topic", frame_type.alias("kind"), extract_schema_id("value").alias("schema_id")
    ).agg(
        count("*").alias("messages"),
        F.sum(body_bytes).alias("body_bytes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    version = _version_by_topic(subjects).alias("schema_version")
    return counts.select(
        "topic",
        "kind",
        "schema_id",
        version,
        "messages",
        "body_bytes",
        "first_ts",
        "last_ts",
    )


def encode_events(events: DataFrame, schema: SchemaVersion) -> DataFrame:
    """Encode each event's envelope as a framed Avro ``value``, which is null if a required field is null."""
    envelope = struct(
        "before", "after", "source", "op", col("event_ts_ms").alias("ts_ms")
    )
    return events.withColumn("value", _encode_framed(events, envelope, schema))


def to_messages(
    events: DataFrame,
    topic: str,
    key_schema: SchemaVersion,
    value_schema: SchemaVersion,
    partitions: int,
) -> DataFrame:
    """Convert change events to messages for a new topic, adding a tombstone after each delete.

    Messages are hash-partitioned by key, and each partition's offsets start at 0 and follow event time. The result
    has the message columns, followed by the key fields and ``op``, which is null for tombstones.
    """
    key_fields = [field.name for field in parse_schema(key_schema.schema).fields]
    tombstone_flags = when(col("op") == "d", lit([False, True])).otherwise(lit([False]))
    partitioned = (
        events.withColumn(
            "_key", struct(*[event_field(key).alias(key) for key in key_fields])
        )
        .withColumn("kafka_partition", pmod(F.hash("_key"), lit(partitions)))
        .withColumn("_tombstone", explode(tombstone_flags))
    )
    # Materialize first because row numbering reads its input several times.
    partitioned = materialize(partitioned, "unsent")
    ordered = order_within(
        partitioned,
        "kafka_partition",
        ["event_ts_ms", "kafka_ts", "_key", "_tombstone"],
    )
    has_value = ~col("_tombstone")
    return encode_events(ordered.scan(_number=row_number()).rows, value_schema).select(
        (col("_number") - 1).alias("kafka_offset"),
        "kafka_partition",
        lit(topic).alias("topic"),
        _encode_framed(partitioned, col("_key"), key_schema).alias("key"),
        when(has_value, col("value")).alias("value"),
        col("kafka_ts").alias("timestamp"),
        "_key.*",
        when(has_value, col("op")).alias("op"),
    )


def _as_events(decoded: DataFrame, table: str, extra_exprs: Iterable[str]) -> DataFrame:
    envelope_exprs = [
        f"envelope.{name}"
        for name in ("before", "after", "op", "source", "ts_ms AS event_ts_ms")
    ]
    event_columns = parse_expressions(
        "kafka_offset", "kafka_partition", *envelope_exprs, "timestamp AS kafka_ts"
    )
    return decoded.select(
        *event_columns, lit(table).alias("table_name"), *parse_expressions(*extra_exprs)
    )


def _get_decoder(
    df: DataFrame,
) -> Callable[[Column, Column, Mapping[int, str], str], Column]:
    return (
        spark_avro.decode_envelope
        if spark_avro.is_available(df.sparkSession)
        else decode_avro
    )


def _encode_framed(df: DataFrame, value: Column, schema: SchemaVersion) -> Column:
    if spark_avro.is_available(df.sparkSession):
        return frame(
            schema.schema_id,
            spark_avro.encode(
                value, df.select(value).schema[0].dataType, schema.schema
            ),
        )
    return frame(schema.schema_id, encode_avro(value, schema.schema))


def _with_writer_version(messages: DataFrame, version: Column) -> DataFrame:
    framed = drop_tombstones(messages).select(
        *_MESSAGE_COLUMNS, extract_schema_id("value").alias("schema_id")
    )
    return framed.withColumn("writer_version", version)


def _version_for_subject(subject: Subject) -> Column:
    versions = {
        schema_id: lit(entry.version) for schema_id, entry in subject.by_id().items()
    }
    return _case_when(col("schema_id"), versions).cast("long")


def _version_by_topic(subjects: Mapping[str, Subject]) -> Column:
    return _case_when(
        col("topic"),
        {topic: _version_for_subject(subject) for topic, subject in subjects.items()},
    ).cast("long")


def _quarantine_reason(body_is_valid: Column) -> Column:
    return (
        when(isnull("schema_id"), classify_frame("value"))
        .when(isnull("writer_version"), "unknown_schema")
        .when(~body_is_valid, "bad_body")
    )


def _case_when(selector: Column, cases: Mapping[object, Column]) -> Column:
    """Build a CASE expression that looks up ``selector`` in ``cases``, returning null if no key matches."""
    case_expr = when(lit(False), None)
    for key, value in cases.items():
        case_expr = case_expr.when(selector == key, value)
    return case_expr
