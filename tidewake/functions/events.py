"""Column expressions for the CDC events stored in bronze tables.

Each event has ``before`` and ``after`` row images, an ``op`` (``r`` snapshot read, ``c`` insert, ``u`` update,
``d`` delete), ``source`` metadata (LSN, transaction, commit time), the connector's ``event_ts_ms``, and the
partition, offset and arrival time of its Kafka message.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from tidewake.functions.columns import serialize_columns, quoted

POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

# Identifies the source log when several are read as one history. As the final tiebreaker, it favors the later log.
GENERATION_COLUMN = "log_generation"

# Both sort ascending with nulls first. TIME_ORDER prioritizes the connector timestamp, LOG_ORDER the database LSN.
TIME_ORDER = ("event_ts_ms", "source.lsn", *POSITION_COLUMNS, GENERATION_COLUMN)
LOG_ORDER = ("source.lsn", "event_ts_ms", *POSITION_COLUMNS, GENERATION_COLUMN)


def get_ordering_columns(
    events: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> list[str]:
    """Return ``order_by`` without the standard ordering columns that are missing from ``events``.

    Logs from other writers may lack offsets or LSNs.
    """
    available_cols = set(events.columns)
    if "source" in available_cols:
        available_cols.update(
            f"source.{name}" for name in events.schema["source"].dataType.names
        )
    return [
        name for name in order_by if name in available_cols or name not in TIME_ORDER
    ]


def event_field(name: str) -> Column:
    """Return a field from the ``after`` image, falling back to ``before`` when ``after`` is null."""
    return expr(f"if(after IS NULL, before.{quoted(name)}, after.{quoted(name)})")


def arrived_before(instant: datetime) -> Column:
    return col("kafka_ts") < lit(instant)


def last_where(
    value: Column | str, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Return an aggregate that takes ``value`` from the last row matching ``condition``, ordered by ``order_by``."""
    sort_key = struct(*order_by)
    return max_by(value, sort_key if condition is None else when(condition, sort_key))


def infer_op_from_images() -> Column:
    """Infer the CDC ``op`` from the ``before`` and ``after`` images."""
    return expr(
        "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END"
    )


def op_counts() -> dict[str, Column]:
    """Return aggregates for the total event count and the count per operation type."""
    op_codes = {"snapshot_reads": "r", "inserts": "c", "updates": "u", "deletes": "d"}
    return {
        "event_count": count("*"),
        **{name: expr(f"count_if(op = '{op}')") for name, op in op_codes.items()},
    }


def change_digest() -> Column:
    """Return a hash that identifies a change across redeliveries, regardless of offset or arrival time."""
    return unhex(sha2(serialize_columns("before", "after", "op", "source"), 256))
