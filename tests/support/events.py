"""Test data builders for CDC events, Avro schemas and Kafka messages."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import plain_avro
from tidewake.shop import KEYS, ROW_SCHEMAS, TABLES, get_column_names, topic_of
from tidewake.sources.dataset import bronze_schema
from tidewake.sources.registry import Registry

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_AVRO_TYPES = {
    "BIGINT": "long",
    "STRING": "string",
    "DATE": {"type": "int", "logicalType": "date"},
    "DECIMAL(12,2)": {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": 12,
        "scale": 2,
    },
}

_offsets = count()


def _field(name: str, avro_type, required: bool = False) -> dict:
    return {
        "name": name,
        **(
            {"type": avro_type}
            if required
            else {"type": ["null", avro_type], "default": None}
        ),
    }


def _record(name: str, fields: list[dict]) -> dict:
    return {"type": "record", "name": name, "fields": fields}


# Fields added by each schema version after the first, per table.
_ADDED_FIELDS = {
    "orders": [[_field("note", "string")]],
    "items": [
        [{"name": "gift", "type": "boolean", "default": False}],
        [
            _field("tags", {"type": "array", "items": "string"}),
            _field("weight_kg", "double"),
        ],
    ],
}


def _schemas(table: str) -> Iterable[tuple[str, int, dict]]:
    columns = [column.split() for column in ROW_SCHEMAS[table].split(", ")]
    fields = [
        _field(name, _AVRO_TYPES[sql_type], name == KEYS[table])
        for name, sql_type in columns
    ]
    source_fields = [_field(name, "string", True) for name in ("db", "schema", "table")]
    source_fields += [
        _field("lsn", "long"),
        _field("txid", "long"),
        _field("ts_ms", "long", True),
    ]
    yield "key", 1, _record("Key", fields[:1])
    for version, added_fields in enumerate([[], *_ADDED_FIELDS.get(table, [])], 1):
        fields = fields + added_fields
        envelope = [
            _field("before", _record("Value", fields)),
            _field("after", "Value"),
            _field("source", _record("Source", source_fields), True),
            _field("op", "string", True),
            _field("ts_ms", "long"),
        ]
        yield "value", version, {
            **_record("Envelope", envelope),
            "namespace": topic_of(table),
        }


def _generate_registry_responses() -> Iterable[dict]:
    schemas = [(table, *schema) for table in TABLES for schema in _schemas(table)]
    for index, (table, part, version, schema) in enumerate(schemas, 1):
        subject = f"{topic_of(table)}-{part}"
        yield {
            "subject": subject,
            "version": version,
            "id": 100 * index,
            "schema": json.dumps(schema),
        }


REGISTRY_RESPONSES = list(_generate_registry_responses())


def registry(replies: list[dict] = REGISTRY_RESPONSES) -> Registry:
    return Registry(
        lambda subject: [json.dumps(r) for r in replies if r["subject"] == subject],
        pause_seconds=0,
    )


def get_registry_response(
    table: str,
    version: int = 1,
    part: str = "value",
    replies: list[dict] = REGISTRY_RESPONSES,
) -> dict:
    return next(
        r
        for r in replies
        if (r["subject"], r["version"]) == (f"{topic_of(table)}-{part}", version)
    )


def ms_to_datetime(ms: float) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def make_event(
    op: str,
    row: tuple | dict | None,
    ms: int | None,
    lsn: int | None = None,
    **overrides,
) -> dict:
    """Build a CDC event at the next offset. ``row`` is the ``before`` image for a delete and ``after`` otherwise."""
    source = {
        "db": "data",
        "schema": "public",
        "table": "",
        "lsn": lsn,
        "txid": overrides.pop("txid", None),
    }
    return {
        "kafka_offset": next(_offsets),
        "kafka_partition": 0,
        "before": row if op == "d" else None,
        "after": None if op == "d" else row,
        "op": op,
        "source": {**source, "ts_ms": overrides.pop("commit_ms", ms or 0)},
        "event_ts_ms": ms,
        "kafka_ts": ms_to_datetime(ms or 0),
        **overrides,
    }


def expand_row_images(table: str, events: Iterable[dict]) -> list[dict]:
    """Expand each event's partial row images to full rows, filling missing columns with nulls."""

    def expand_image(row: tuple | dict | None) -> dict | None:
        values = (
            dict(zip(get_column_names(table), row)) if isinstance(row, tuple) else row
        )
        return values and {**dict.fromkeys(get_column_names(table)), **values}

    return [
        {
            **e,
            "before": expand_image(e["before"]),
            "after": expand_image(e["after"]),
            "table_name": table,
        }
        for e in events
    ]


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def log(spark: SparkSession, table: str, *events: dict) -> DataFrame:
    return frame(
        spark, expand_row_images(table, events), bronze_schema(ROW_SCHEMAS[table])
    )


def encode_wire_format(value: dict, registry_response: dict) -> bytes | None:
    body = plain_avro.encode(value, registry_response["schema"])
    return body and b"\0" + registry_response["id"].to_bytes(4) + body


def make_message(table: str, event: dict, version: int = 1, **added_fields) -> dict:
    """Encode an event as a message on the table's topic. ``added_fields`` sets row fields of later schema versions."""
    (event,) = expand_row_images(table, [event])
    images = {
        name: event[name] and {**event[name], **added_fields}
        for name in ("before", "after")
    }
    return {
        "kafka_offset": event["kafka_offset"],
        "kafka_partition": event["kafka_partition"],
        "topic": topic_of(table),
        "key": encode_wire_format(
            event["after"] or event["before"], get_registry_response(table, part="key")
        ),
        "value": encode_wire_format(
            {**event, **images, "ts_ms": event["event_ts_ms"]},
            get_registry_response(table, version),
        ),
        "timestamp": event["kafka_ts"],
    }
