"""Reconstruct table state from a CDC log."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from tidewake.functions.columns import Keys, to_key_list, quoted
from tidewake.functions.events import (
    GENERATION_COLUMN,
    LOG_ORDER,
    TIME_ORDER,
    event_field,
    get_ordering_columns,
    last_where,
)
from tidewake.functions.instants import to_epoch_ms, from_epoch_ms
from tidewake.operators.ordered import order_within, row_number

DeleteMode = Literal["ignore", "apply"]


def first_rows_per_key(
    df: DataFrame,
    keys: Keys,
    order: Sequence[Column | str],
    limit: int,
    rank_as: str = "_rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in the column ``rank_as`` if given.

    Spark applies the limit both before and after the shuffle, so even a hot key shuffles at most ``limit`` rows per
    input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*to_key_list(keys)).orderBy(*order))
    return df.withColumn(rank_as, rank).where(f"{rank_as} <= {limit}").drop("_rank")


def first_per_key(
    df: DataFrame, keys: Keys, order: Sequence[Column | str]
) -> DataFrame:
    return first_rows_per_key(df, keys, order, 1)


def last_per_key(df: DataFrame, keys: Keys, order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order``. Nulls sort lowest."""
    return first_per_key(df, keys, [desc(name) for name in order])


def as_later_log(events: DataFrame) -> DataFrame:
    """Tag events with a newer generation, the final tiebreaker against an earlier log whose offsets may overlap."""
    return events.withColumn(GENERATION_COLUMN, lit(1))


def filter_has_after_image(events: DataFrame) -> DataFrame:
    """Return the events that have an after image, regardless of ``op``."""
    return events.where("after IS NOT NULL")


def committed_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the events committed at the source before ``cutoff``, regardless of arrival time."""
    return events.where(f"source.ts_ms < {to_epoch_ms(cutoff)}")


def flatten_after(
    events: DataFrame, extra_columns: Sequence[Column | str] = ("event_ts_ms",)
) -> DataFrame:
    """Flatten non-null after images into top-level columns, followed by ``extra_columns``."""
    return filter_has_after_image(events).select("after.*", *extra_columns)


def inserts_with_commit_time(events: DataFrame, ts_column: str) -> DataFrame:
    """Return the inserted rows that have a commit time, adding it as ``ts_column`` in epoch milliseconds."""
    return flatten_after(
        events.where("op = 'c' AND source.ts_ms IS NOT NULL"),
        [expr(f"source.ts_ms AS {ts_column}")],
    )


def to_silver_rows(events: DataFrame) -> DataFrame:
    """Convert after images to the silver schema: their fields, ``event_ts_ms`` and ``updated_at``."""
    return flatten_after(events).withColumn("updated_at", from_epoch_ms("event_ts_ms"))


def with_key_columns(
    events: DataFrame, keys: Keys, deletes: DeleteMode = "apply"
) -> DataFrame:
    """Add the key fields as top-level columns. ``deletes="ignore"`` drops delete events and never reads ``before``."""
    if deletes == "apply":
        return events.withColumns({key: event_field(key) for key in to_key_list(keys)})
    if deletes == "ignore":
        return filter_has_after_image(events).withColumns(
            {key: expr(f"after.{quoted(key)}") for key in to_key_list(keys)}
        )
    raise ValueError(f"deletes must be 'ignore' or 'apply', not {deletes!r}")


def select_state_columns(events: DataFrame, keys: Keys) -> DataFrame:
    """Select the columns needed to compute state: the after image, the before image's key and the ordering columns."""
    order = [
        "struct(source.lsn) AS source" if name == "source.lsn" else name
        for name in get_ordering_columns(events)
    ]
    before_key_sql = ", ".join(f"before.{quoted(key)}" for key in to_key_list(keys))
    return events.selectExpr(f"struct({before_key_sql}) AS before", "after", *order)


def current_state(
    events: DataFrame,
    keys: Keys,
    deletes: DeleteMode = "ignore",
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return the latest after image per key as silver rows. Null keys are grouped together.

    With ``deletes="ignore"`` a deleted row keeps its last image; with ``"apply"`` it is removed until it is inserted
    again. Duplicate events and input order don't affect the result.
    """
    keys, after_fields, order = (
        to_key_list(keys),
        events.schema["after"].dataType.names,
        get_ordering_columns(events, order),
    )
    aliases = {
        name: f"_order_{i}" for i, name in enumerate(order) if name != "event_ts_ms"
    }
    # Flatten first so Spark can prune unused fields from both the scan and the shuffle.
    flattened_df = with_key_columns(events, keys, deletes).selectExpr(
        *[
            quoted(name) if name in keys else f"after.{quoted(name)}"
            for name in after_fields
        ],
        "event_ts_ms",
        "after IS NOT NULL AS _exists",
        *[f"{name} AS {alias}" for name, alias in aliases.items()],
    )
    latest_df = last_per_key(
        flattened_df, keys, [aliases.get(name, name) for name in order]
    )
    state_df = latest_df.where("_exists") if deletes == "apply" else latest_df
    return state_df.select(*map(quoted, after_fields), "event_ts_ms").withColumn(
        "updated_at", from_epoch_ms("event_ts_ms")
    )


def state_with_deleted(events: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest after image per key as a silver row, with soft-delete columns ``is_deleted`` and ``deleted_at``.

    Consumers can use the same table to either ignore or apply deletes.
    """
    order = get_ordering_columns(events)
    image = last_where(struct("after", "event_ts_ms"), order, isnotnull("after"))
    delete = last_where(when(isnull("after"), struct("event_ts_ms")), order)
    latest_df = (
        with_key_columns(events, keys)
        .groupBy(*to_key_list(keys))
        .agg(image.alias("_image"), delete.alias("_delete"))
    )
    return flatten_after(
        latest_df.select("_image.*", "_delete"),
        [
            "event_ts_ms",
            from_epoch_ms("event_ts_ms").alias("updated_at"),
            isnotnull("_delete").alias("is_deleted"),
            from_epoch_ms("_delete.event_ts_ms").alias("deleted_at"),
        ],
    )


def key_status(events: DataFrame, keys: Keys) -> DataFrame:
    """Return every distinct key in the log, with ``is_live`` false if its latest event is a delete."""
    is_live = last_where(col("after").isNotNull(), get_ordering_columns(events))
    return (
        with_key_columns(events, keys)
        .groupBy(*to_key_list(keys))
        .agg(is_live.alias("is_live"))
    )


def rank_versions(
    events: DataFrame, keys: Keys, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Rank each key's after images in ``version_rank``, newest first. Rank 1 is the key's silver row."""
    versions = order_within(
        with_key_columns(events, keys, "ignore"),
        keys,
        get_ordering_columns(events, order),
        descending=True,
    )
    return versions.scan(version_rank=row_number()).rows


def state_by_log_position(events: DataFrame, keys: Keys) -> DataFrame:
    """Return the live rows as resolved by log position (LSN), which is unaffected by connector clock jumps and replays.

    ``differs_from_time_order`` flags rows for which ordering by connector timestamp gives the wrong result.
    """
    event = struct("after", "source.lsn", "event_ts_ms")
    latest_df = (
        with_key_columns(events, keys)
        .groupBy(*to_key_list(keys))
        .agg(
            last_where(event, get_ordering_columns(events, LOG_ORDER)).alias("by_log"),
            last_where("after", get_ordering_columns(events)).alias("by_time"),
        )
    )
    is_mismatch = ~col("after").eqNullSafe(col("by_time"))
    return flatten_after(
        latest_df.select("by_log.*", "by_time"),
        ["lsn", "event_ts_ms", is_mismatch.alias("differs_from_time_order")],
    )


def compare_states(
    events: DataFrame, keys: Keys, is_old: Column, deletes: DeleteMode = "apply"
) -> DataFrame:
    """Compute two table states in one pass: ``old`` from the events matching ``is_old``, and ``new`` from all events.

    Return one row per key with both images (null if the row is absent) and timestamps ``old_ts_ms`` and ``new_ts_ms``.
    """
    order = get_ordering_columns(events)
    event = struct("after", "event_ts_ms")
    return (
        with_key_columns(events, keys, deletes)
        .groupBy(*to_key_list(keys))
        .agg(
            last_where(event, order, is_old).alias("old"),
            last_where(event, order).alias("new"),
        )
        .select(
            *to_key_list(keys),
            col("old.after").alias("old"),
            col("new.after").alias("new"),
            col("old.event_ts_ms").alias("old_ts_ms"),
            col("new.event_ts_ms").alias("new_ts_ms"),
        )
    )


def net_changes(events: DataFrame, keys: Keys, is_old: Column) -> DataFrame:
    """Return the net ``insert``, ``update`` or ``delete`` for each key whose old and new images differ."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_df = compare_states(events, keys, is_old).where(~old.eqNullSafe(new))
    return changed_df.select(*to_key_list(keys), change_type.alias("change"), old, new)


def states_by_period(events: DataFrame, keys: Keys, period: Column) -> DataFrame:
    """Return the live rows at the end of every period, using one pass over the log instead of one per period.

    ``period`` is the period in which an event takes effect. Each result row has a key, its ``after`` image and a
    validity interval from ``since`` (inclusive) to ``until`` (exclusive, null if open-ended).
    """
    keys = to_key_list(keys)
    order = get_ordering_columns(events)
    period_end_df = last_per_key(
        with_key_columns(events, keys).withColumn("since", period),
        [*keys, "since"],
        order,
    )
    # Each key now has one row per period, so window partitions stay small even for hot keys.
    window = Window.partitionBy(*keys).orderBy("since")
    image = last_where("after", order).over(window)
    until = lead("since").over(window)
    return filter_has_after_image(
        period_end_df.select(*keys, image.alias("after"), "since", until.alias("until"))
    )
