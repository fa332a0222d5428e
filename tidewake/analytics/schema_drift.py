"""Schema drift metrics that track a source column's rollout across messages before silver or gold depend on it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from tidewake.functions.columns import parse_expressions
from tidewake.operators.tables import from_records
from tidewake.operators.wire import find_populated_fields, image_fields
from tidewake.session import materialize
from tidewake.sources.registry import Registry, Subject, value_subject

_VERSION_KEYS = ["topic", "writer_version"]
_FIELD_KEYS = ["table_name", "field_name"]


def schema_drift(
    messages: DataFrame, registry: Registry, topics: Mapping[str, str]
) -> DataFrame:
    """Report which schema versions define each field of a table, and how many messages populate it.

    ``topics`` maps tables to topics. Only valid messages with an after image are counted, including redeliveries.
    ``carried`` and ``lacking`` count messages whose writer schema does or does not define the field. ``filled`` counts
    non-null values, excluding schema defaults. ``stragglers`` counts messages that lack the field but arrived after
    ``first_carried``, which indicates an outdated producer.
    """
    subjects = {
        topic: registry.subject(value_subject(topic)) for topic in topics.values()
    }
    # Materialize this narrow projection so the second pass, for outdated messages, doesn't decode them again.
    populated_fields = materialize(
        find_populated_fields(messages, subjects), "filled-fields"
    )
    patterns = populated_fields.groupBy(*_VERSION_KEYS, "filled").agg(
        count("*").alias("messages"), F.min("timestamp").alias("first")
    )
    # The DataFrames broadcast below have at most one row per field and version in the registry.
    catalog = _build_field_catalog(messages.sparkSession, topics, subjects)
    usage = patterns.join(broadcast(catalog), _VERSION_KEYS).unionByName(
        catalog, allowMissingColumns=True
    )
    field_stats = usage.groupBy(_FIELD_KEYS).agg(
        *parse_expressions(
            "min(writer_version) FILTER (WHERE has_field) AS first_version",
            "max(writer_version) FILTER (WHERE has_field) AS last_version",
            "coalesce(sum(messages) FILTER (WHERE has_field), 0) AS carried",
            "coalesce(sum(messages) FILTER (WHERE NOT has_field), 0) AS lacking",
            "coalesce(sum(messages) FILTER (WHERE array_contains(filled, field_name)), 0) AS filled",
            "min(first) FILTER (WHERE has_field) AS first_carried",
        )
    )
    field_stats = materialize(field_stats, "fields")
    missing_fields = catalog.where("NOT has_field").join(
        field_stats.select(*_FIELD_KEYS, "first_carried"), _FIELD_KEYS
    )
    outdated_messages = populated_fields.join(
        broadcast(missing_fields), _VERSION_KEYS
    ).where("timestamp > first_carried")
    outdated_counts = outdated_messages.groupBy(_FIELD_KEYS).agg(
        count("*").alias("stragglers")
    )
    return field_stats.join(outdated_counts, _FIELD_KEYS, "left").fillna(
        {"stragglers": 0}
    )


def _build_field_catalog(
    spark: SparkSession, topics: Mapping[str, str], subjects: Mapping[str, Subject]
) -> DataFrame:
    """Return one row per table, field and schema version, indicating whether that version defines the field."""
    records = []
    for table, topic in topics.items():
        fields_by_version = {
            entry.version: {f.name for f in image_fields(entry.schema)}
            for entry in subjects[topic].versions
        }
        for name in sorted(set().union(*fields_by_version.values())):
            records += [
                (table, name, topic, version, name in field_names)
                for version, field_names in fields_by_version.items()
            ]
    schema = "table_name STRING, field_name STRING, topic STRING, writer_version BIGINT, has_field BOOLEAN"
    return from_records(spark, records, schema)
