"""History derived from a change log: row versions, field-level changes and point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from tidewake.functions.columns import Keys, to_key_list
from tidewake.functions.events import (
    POSITION_COLUMNS,
    get_ordering_columns,
    last_where,
    infer_op_from_images,
)
from tidewake.functions.instants import from_epoch_ms
from tidewake.operators.ordered import (
    lead,
    last_non_null,
    order_within,
    lag,
    running_sum,
)
from tidewake.operators.state import flatten_after, with_key_columns
from tidewake.operators.tables import union_all


def version_history(events: DataFrame, keys: Keys) -> DataFrame:
    """Build an SCD Type 2 table: one row per version, with its half-open validity interval.

    Events that repeat the previous image create no version, and a delete closes a version without opening another.
    Events with a null key or timestamp can't be sequenced and are dropped.
    """
    valid_events = with_key_columns(events, keys).dropna(
        subset=[*to_key_list(keys), "event_ts_ms"]
    )
    changes = (
        order_within(valid_events, keys, get_ordering_columns(events))
        .scan(earlier=lag("after"))
        .where(~col("after").eqNullSafe(col("earlier")))
        .scan(
            version=running_sum(col("after").isNotNull().cast("int")),
            until_ms=lead("event_ts_ms"),
        )
    )
    scd_columns = [
        "version",
        from_epoch_ms("event_ts_ms").alias("valid_from"),
        from_epoch_ms("until_ms").alias("valid_to"),
        col("until_ms").isNull().alias("is_current"),
    ]
    return flatten_after(changes.rows, scd_columns)


def clean_changelog(events: DataFrame, keys: Keys) -> DataFrame:
    """Drop no-op events, set ``before`` to the row's full previous image, and recompute ``op`` to match.

    Many sources send only the key in ``before`` and emit duplicate events. With this log, a consumer can maintain sums
    incrementally by retracting ``before`` and adding ``after``, without a copy of the table. Events with a null key
    are dropped.
    """
    ordered = order_within(
        with_key_columns(events, keys).drop("before").dropna(subset=keys),
        keys,
        get_ordering_columns(events),
    )
    changes = ordered.scan(before=lag("after")).rows.where(
        "before IS DISTINCT FROM after"
    )
    return changes.withColumn("op", infer_op_from_images()).select(events.columns)


def field_changes(events: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per event and changed field, with the old and new values as strings.

    The old value comes from the row's previous event, because ``before`` may be missing or contain only the key.
    """
    keys = to_key_list(keys)
    old, new = col("earlier"), col("after")
    field_diffs = [
        struct(
            lit(name).alias("field_name"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
            old[name].eqNullSafe(new[name]).alias("unchanged"),
        )
        for name in events.schema["after"].dataType.names
        if name not in keys
    ]
    return (
        order_within(
            with_key_columns(events, keys).dropna(subset=keys),
            keys,
            get_ordering_columns(events),
        )
        .scan(earlier=lag("after"))
        .rows.where(old != new)
        .select(*POSITION_COLUMNS, *keys, "event_ts_ms", inline(array(*field_diffs)))
        .where(~col("unchanged"))
        .select(
            *POSITION_COLUMNS,
            "field_name",
            *keys,
            "old_value",
            "new_value",
            "event_ts_ms",
        )
    )


def state_with_creation_time(events: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest image per key, with the earliest commit time of any of its images as ``created_ms``."""
    return (
        with_key_columns(events, keys, "ignore")
        .groupBy(*to_key_list(keys))
        .agg(
            last_where("after", get_ordering_columns(events)).alias("after"),
            F.min("source.ts_ms").alias("created_ms"),
        )
        .select("after.*", "created_ms")
    )


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Keys,
    time_ms_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Add the ``fields`` of each row's referenced record as of ``time_ms_col``, based on commit times.

    ``matched`` indicates whether the record existed at that time. Rows and events are unioned into one timeline per
    key, so the cost scales with their sum; a range join would compare every row with every event of the same key.
    """
    keys = to_key_list(keys)
    # A delete is represented as a version with a null image.
    values = when(isnotnull("after"), struct(*[f"after.{name}" for name in fields]))
    versions = with_key_columns(events, keys).select(
        *keys,
        col("source.ts_ms").alias(time_ms_col),
        struct(*get_ordering_columns(events)).alias("_tie"),
        struct(values.alias("image")).alias("_version"),
    )
    timeline = union_all([df, versions.dropna(subset=[*keys, time_ms_col])])
    is_left_row = col("_version").isNull()
    image = col("_known.image")
    return (
        order_within(timeline, keys, [time_ms_col, is_left_row, "_tie"])
        .scan(_known=last_non_null("_version"))
        .rows.where(is_left_row)
        .select(
            *df.columns,
            image.isNotNull().alias("matched"),
            *[image[name].alias(name) for name in fields],
        )
    )
