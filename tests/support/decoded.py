"""Decode a dataset's messages row by row into DuckDB tables, to verify plans that SQL alone can't express."""

import json

import duckdb

from tests.support import plain_avro
from tests.support.events import to_arrow_table
from tidewake.shop import ROW_SCHEMAS, TABLES, topic_of
from tidewake.sources.dataset import bronze_schema

_ADDED_COLUMNS = {
    "orders": ", note STRING",
    "items": ", gift BOOLEAN, tags ARRAY<STRING>, weight_kg DOUBLE",
}
_BAD_MESSAGE_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, reason STRING, schema_id BIGINT, value_hex STRING, "
    "kafka_ts TIMESTAMP"
)


def load_registry_responses(connection: duckdb.DuckDBPyConnection) -> list[dict]:
    responses = connection.sql(
        "SELECT reply FROM registry_replies ORDER BY version"
    ).fetchall()
    return [json.loads(response) for (response,) in responses]


def add_decoded_tables(connection: duckdb.DuckDBPyConnection) -> None:
    """Register ``decoded_<table>`` (the latest bronze schema plus ``writer_version``) and ``bad_messages``."""
    invalid_rows = []
    for table in TABLES:
        topic, valid_rows = topic_of(table), []
        schemas = {
            response["id"]: response
            for response in load_registry_responses(connection)
            if response["subject"] == f"{topic}-value"
        }
        sql = f"SELECT *, timestamp AS kafka_ts FROM change_messages WHERE topic = '{topic}' AND value IS NOT NULL"
        for row in connection.sql(sql).to_arrow_table().to_pylist():
            result = _decode(row["value"], schemas)
            (invalid_rows if "reason" in result else valid_rows).append(
                {**row, **result, "table_name": table}
            )
        schema = bronze_schema(ROW_SCHEMAS[table] + _ADDED_COLUMNS.get(table, ""))
        connection.register(
            f"decoded_{table}",
            to_arrow_table(valid_rows, f"{schema}, writer_version BIGINT"),
        )
    bad_messages = [
        {**row, "value_hex": row["value"].hex().upper()} for row in invalid_rows
    ]
    connection.register(
        "bad_messages", to_arrow_table(bad_messages, _BAD_MESSAGE_SCHEMA)
    )


def include_decoded_messages(sql: str) -> str:
    """Rewrite a query to union decoded messages into the bronze logs, ordered after log events at the same offset."""
    ctes = [f"""bronze_{table} AS (
            SELECT * REPLACE (2 * kafka_offset AS kafka_offset) FROM main.bronze_{table}
            UNION ALL BY NAME SELECT * REPLACE (2 * kafka_offset + 1 AS kafka_offset) FROM decoded_{table}
        )""" for table in TABLES]
    return f"WITH {', '.join(ctes)} {sql}"


def _decode(value: bytes, schemas: dict[int, dict]) -> dict:
    if len(value) < 5:
        return {"reason": "short_header"}
    if value[0]:
        return {"reason": "wrong_magic"}
    if (schema_id := int.from_bytes(value[1:5])) not in schemas:
        return {"reason": "unknown_schema", "schema_id": schema_id}
    try:
        envelope = plain_avro.decode(value[5:], schemas[schema_id]["schema"])
    except ValueError:
        return {"reason": "bad_body", "schema_id": schema_id}
    images = {
        name: envelope[name] and {"gift": False, **envelope[name]}
        for name in ("before", "after")
    }
    return {
        **envelope,
        **images,
        "event_ts_ms": envelope["ts_ms"],
        "writer_version": schemas[schema_id]["version"],
    }
