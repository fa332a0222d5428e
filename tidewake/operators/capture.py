"""Snapshot-based change data capture, for sources whose change log is unavailable or incomplete."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tidewake.functions.columns import Keys, to_key_list, quoted
from tidewake.functions.events import (
    get_ordering_columns,
    last_where,
    infer_op_from_images,
)
from tidewake.functions.instants import micros_to_datetime, utc_day
from tidewake.operators.narrowing import MAX_BROADCAST_BYTES, SmallSide
from tidewake.operators.ordered import lead, order_within, row_number
from tidewake.operators.state import with_key_columns
from tidewake.operators.versions import high_water_mark
from tidewake.session import materialize_with_metrics
from tidewake.shop import SOURCE_DATABASE, SOURCE_SCHEMA

DUMPED_AT = "dumped_at"

# Estimated broadcast size of one row: a dump's timestamp, its index and the next timestamp.
_ROW_BYTES = 64


@dataclass(frozen=True)
class DumpTimes:
    """A table's dump timestamps, one row each, with a zero-based index ``_dump`` and the ``_next`` timestamp."""

    rows: DataFrame
    count: int
    first: datetime | None

    @classmethod
    def of(cls, dumps: DataFrame) -> "DumpTimes":
        metrics = F.count("*"), F.min(unix_micros(DUMPED_AT))
        times, count, first_us = materialize_with_metrics(
            dumps.select(DUMPED_AT).distinct(), "dump-times", *metrics
        )
        # A constant key gives a global ordering, which is split into slices only if there are very many timestamps.
        ordered = order_within(times.withColumn("_all", lit(0)), "_all", [DUMPED_AT])
        numbered = ordered.scan(_place=row_number(), _next=lead(DUMPED_AT)).rows
        return cls(
            numbered.selectExpr(DUMPED_AT, "_place - 1 AS _dump", "_next"),
            count,
            micros_to_datetime(first_us),
        )

    def join_to(self, table: DataFrame, key: str) -> DataFrame:
        """Inner join ``table`` to the dump metadata on ``key``, which is the dump's timestamp or index."""
        can_broadcast = self.count * _ROW_BYTES <= MAX_BROADCAST_BYTES
        return SmallSide(self.rows, [key], can_broadcast, spans=None).join_to(
            table, "inner"
        )

    def with_following(self, table: DataFrame, instant: Column) -> DataFrame:
        """Add the index of the first dump after ``instant`` as ``_following``. Rows with no later dump are dropped."""
        # Bin the intervals between dumps by day, so the range join compares each row with only one day's dumps.
        days = explode(sequence(utc_day(DUMPED_AT), utc_day("_next"))).alias("_day")
        periods = self.rows.select(
            days,
            col(DUMPED_AT).alias("_since"),
            "_next",
            expr("_dump + 1 AS _following"),
        )
        joined = SmallSide.measure(periods, "_day").join_to(
            table.withColumn("_day", utc_day(instant)), "inner"
        )
        matched = joined.where(
            (instant >= col("_since")) & (instant < col("_next"))
        ).drop("_day", "_since", "_next")
        return matched.unionByName(
            table.where(instant < lit(self.first)).withColumn("_following", lit(0))
        )


def latest_snapshot(dumps: DataFrame) -> DataFrame:
    return dumps.where(col(DUMPED_AT) == dumps.select(F.max(DUMPED_AT)).scalar())


def snapshot_as_changes(dump: DataFrame, table: str) -> DataFrame:
    """Convert the rows of a dump to snapshot read events in the bronze schema."""
    image = _image(dump)
    images = dump.select(
        when(lit(False), image).alias("before"), image.alias("after"), DUMPED_AT
    )
    return _as_events(images, lit("r"), table)


def capture_changes(
    dumps: DataFrame, keys: Keys, table: str, with_snapshot: bool = False
) -> DataFrame:
    """Diff consecutive dumps into insert, update and delete events in the bronze schema.

    Each event gets the timestamp of the dump in which it was detected; intermediate states aren't captured.
    ``with_snapshot`` also emits the first dump as snapshot reads. All pairs of dumps are compared in a single shuffle.
    """
    dump_times = DumpTimes.of(dumps)
    image = _image(dumps)
    null_image = when(lit(False), image)
    # Each row is the after image for its own dump and the before image for the next one.
    images = array(
        struct(col(DUMPED_AT), null_image.alias("before"), image.alias("after")),
        struct(
            col("_next").alias(DUMPED_AT),
            image.alias("before"),
            null_image.alias("after"),
        ),
    )
    is_first_dump = col(DUMPED_AT) == lit(dump_times.first)
    differences = (
        dump_times.join_to(dumps, DUMPED_AT)
        .select(*to_key_list(keys), inline(images))
        .where(isnotnull(DUMPED_AT) if with_snapshot else ~is_first_dump)
        .groupBy(*to_key_list(keys), DUMPED_AT)
        .agg(
            *[
                F.first(name, ignorenulls=True).alias(name)
                for name in ("before", "after")
            ]
        )
        .where("before IS DISTINCT FROM after")
    )
    return _as_events(
        differences, when(is_first_dump, "r").otherwise(infer_op_from_images()), table
    )


def build_repair_events(
    events: DataFrame, dumps: DataFrame, keys: Keys, table: str
) -> DataFrame:
    """Build events for missed changes, reconciling the change log's current state with the latest dump.

    Rows changed since the dump are skipped, because the log is more recent. Each repair is timestamped after its row's
    last event. This is idempotent: once the repairs are in the log, a second call returns no events.
    """
    keys = to_key_list(keys)
    dumped_at = lit(high_water_mark(dumps, DUMPED_AT)).cast("timestamp")
    dump_state = dumps.where(col(DUMPED_AT) == dumped_at).select(
        *keys, _image(dumps).alias("after")
    )
    log_state = (
        with_key_columns(events, keys)
        .dropna(subset=keys)
        .withColumn("_image", when(isnotnull("after"), _image(dumps, inside="after.")))
        .groupBy(*keys)
        .agg(
            last_where("_image", get_ordering_columns(events)).alias("before"),
            F.max("event_ts_ms").alias("_last_ms"),
            bool_or(col("source.ts_ms") >= unix_millis(dumped_at)).alias(
                "_changed_since"
            ),
        )
    )
    differences = (
        log_state.join(dump_state, keys, "full")
        .where("_changed_since IS NOT TRUE AND before IS DISTINCT FROM after")
        .withColumn(DUMPED_AT, dumped_at)
        .dropna(subset=DUMPED_AT)
    )
    return _as_events(
        differences, infer_op_from_images(), table, not_before_ms=col("_last_ms") + 1
    )


def _image(dumps: DataFrame, inside: str = "") -> Column:
    return struct(
        *[inside + quoted(name) for name in dumps.columns if name != DUMPED_AT]
    )


def _as_events(
    images: DataFrame, op: Column, table: str, not_before_ms: Column | None = None
) -> DataFrame:
    null_long = lit(None).cast("long")
    time_ms = unix_millis(DUMPED_AT)
    source = struct(
        lit(SOURCE_DATABASE).alias("db"),
        lit(SOURCE_SCHEMA).alias("schema"),
        lit(table).alias("table"),
        null_long.alias("lsn"),
        null_long.alias("txid"),
        time_ms.alias("ts_ms"),
    )
    return images.select(
        "before",
        "after",
        op.alias("op"),
        source.alias("source"),
        greatest(time_ms, lit(not_before_ms)).alias("event_ts_ms"),
        col(DUMPED_AT).alias("kafka_ts"),
        lit(table).alias("table_name"),
    )
