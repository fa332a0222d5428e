"""Tests for the schema drift audit, using hand-built messages and a reference of individually decoded messages."""

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.events import (
    REGISTRY_RESPONSES,
    make_event,
    frame,
    make_message,
    registry,
    get_registry_response,
)
from tidewake.analytics.schema_drift import schema_drift
from tidewake.plans.audits import audit_schema_drift
from tidewake.shop import TABLES, get_column_names, topic_of
from tidewake.sources.feeds import MESSAGE_SCHEMA

# Schema version that introduced each field added after version 1.
ADDED_FIELD_VERSIONS = {
    "orders": {"note": 2},
    "items": {"gift": 2, "tags": 3, "weight_kg": 3},
}


def test_drift_metrics_match_decoded_messages_for_every_field(spark, sample):
    def build_field_sql(table: str, field_name: str, first_version: int) -> str:
        return f"""
            SELECT '{table}' AS table_name, '{field_name}' AS field_name, {first_version}::BIGINT AS first_version,
                {max(ADDED_FIELD_VERSIONS.get(table, {}).values(), default=1)}::BIGINT AS last_version,
                count(*) FILTER (has) AS carried, count(*) FILTER (NOT has) AS lacking,
                count(after.{field_name}) FILTER (has) AS filled, min(since) AS first_carried,
                count(*) FILTER (NOT has AND kafka_ts > since) AS stragglers
            FROM (
                SELECT *, writer_version >= {first_version} AS has, min(kafka_ts) FILTER (has) OVER () AS since
                FROM decoded_{table} WHERE after IS NOT NULL
            )
        """

    fields = {
        table: dict.fromkeys(get_column_names(table), 1)
        | ADDED_FIELD_VERSIONS.get(table, {})
        for table in TABLES
    }
    expected_sql = " UNION ALL ".join(
        build_field_sql(table, *field)
        for table in TABLES
        for field in fields[table].items()
    )
    assert_matches_sql(
        audit_schema_drift(spark, sample.folder), sample.duck, expected_sql
    )


def test_counts_dropped_fields_and_ignores_defaults_deletes_and_malformed_messages(
    spark,
):
    rollback_response = {**get_registry_response("items"), "version": 4}
    valid_message = make_message("items", make_event("c", ("a",), ms=30))
    messages = [
        make_message("items", make_event("c", ("a",), ms=20)),
        make_message(
            "items",
            make_event("c", ("a",), ms=20),
            version=3,
            gift=False,
            tags=[],
            weight_kg=None,
        ),
        valid_message,
        make_message("items", make_event("d", ("a",), ms=40)),
        # Synthetic message with a truncated payload.
        {**valid_message, "value": valid_message["value"][:-4]},
    ]
    drift_df = schema_drift(
        frame(spark, messages, MESSAGE_SCHEMA),
        registry([*REGISTRY_RESPONSES, rollback_response]),
        {"items": topic_of("items")},
    )
    assert_rows(
        drift_df.where("field_name IN ('item_id', 'gift', 'tags', 'weight_kg')").drop(
            "table_name", "first_carried"
        ),
        [("item_id", 1, 4, 3, 0, 3, 0), ("gift", 2, 3, 1, 2, 1, 1)]
        + [("tags", 3, 3, 1, 2, 1, 1), ("weight_kg", 3, 3, 1, 2, 0, 1)],
    )
