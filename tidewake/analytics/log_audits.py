"""Change log audits for missing events, late arrivals, duplicates and source transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tidewake.functions.columns import (
    Keys,
    parse_expressions,
    flatten_struct,
    to_key_list,
    alias_columns,
    quoted,
)
from tidewake.functions.events import (
    POSITION_COLUMNS,
    change_digest,
    event_field,
    op_counts,
)
from tidewake.functions.instants import DAY_MS, HOUR_MS, from_epoch_ms, utc_day
from tidewake.operators.capture import DUMPED_AT, DumpTimes
from tidewake.operators.ordered import max_before, order_within, lag
from tidewake.operators.state import first_per_key, states_by_period
from tidewake.operators.tables import Tables, union_tables, with_table_name, union_all
from tidewake.session import run_concurrently
from tidewake.shop import KEYS

BASELINE_DAYS = 7
ANOMALY_FACTOR = 3


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the messages of each topic partition."""
    positions = messages.select("topic", *POSITION_COLUMNS, "timestamp")
    with_previous = order_within(
        positions, ["topic", "kafka_partition"], ["kafka_offset"]
    ).scan(offset_before=lag("kafka_offset"), ts_before=lag("timestamp"))
    return with_previous.rows.where("kafka_offset - offset_before > 1").selectExpr(
        "topic",
        "kafka_partition",
        "offset_before + 1 AS gap_start",
        "kafka_offset - 1 AS gap_end",
        "kafka_offset - offset_before - 1 AS missing_count",
        "ts_before",
        "timestamp AS ts_after",
    )


def reconcile_ingest(routed: DataFrame, logs: Tables, quarantines: Tables) -> DataFrame:
    """Reconcile ingested messages per table and partition. ``routed`` holds the messages with their ``table_name``.

    Each non-tombstone message should be stored exactly once, in bronze or in quarantine; otherwise it counts as
    ``missing`` or ``doubled``. Stored events that are no longer in the topic are excluded.
    """
    tagged_positions = [
        routed.selectExpr(
            "table_name",
            *POSITION_COLUMNS,
            "if(value IS NULL, 'tombstone', 'sent') AS seen",
        ),
        union_tables(
            logs,
            lambda _, events: events.selectExpr(*POSITION_COLUMNS, "'bronze' AS seen"),
        ),
        union_tables(
            quarantines,
            lambda _, messages: messages.selectExpr(
                *POSITION_COLUMNS, "'quarantine' AS seen"
            ),
        ),
    ]
    counts = [
        f"count_if(seen = '{tag}') AS {tag}"
        for tag in ("tombstone", "sent", "bronze", "quarantine")
    ]
    messages = (
        union_all(tagged_positions)
        .groupBy("table_name", *POSITION_COLUMNS)
        .agg(*parse_expressions(*counts))
    )
    metrics = parse_expressions(
        "count(*) AS messages",
        "sum(tombstone) AS tombstones",
        "count_if(bronze > 0) AS in_bronze",
        "count_if(quarantine > 0) AS in_quarantine",
        "count_if(bronze + quarantine < sent) AS missing",
        "count_if(bronze + quarantine > 1) AS doubled",
        "min(kafka_offset) FILTER (WHERE bronze + quarantine < sent) AS first_missing_offset",
    )
    return (
        messages.where("sent + tombstone > 0")
        .groupBy("table_name", "kafka_partition")
        .agg(*metrics)
    )


def split_keys(messages: DataFrame) -> DataFrame:
    """Find keys that occur in multiple partitions of a topic, across which Kafka does not guarantee ordering.

    A key is ``interleaved`` if its time ranges in two partitions overlap, as opposed to moving from one to the next.
    """
    time_ranges = messages.dropna(subset="key").groupBy(
        "topic", "key", "kafka_partition"
    )
    time_ranges = time_ranges.agg(
        *parse_expressions(
            "count(*) AS messages",
            "min(timestamp) AS first_ts",
            "max(timestamp) AS last_ts",
        )
    )
    # The window stays small: after aggregation, each key has one row per partition regardless of message count.
    preceding_window = (
        Window.partitionBy("topic", "key")
        .orderBy("first_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        time_ranges.withColumn("busy_until", F.max("last_ts").over(preceding_window))
        .groupBy("topic", "key")
        .agg(
            F.count("*").alias("partitions"),
            F.sum("messages").alias("messages"),
            expr("count_if(first_ts <= busy_until) > 0 AS interleaved"),
        )
        .where("partitions > 1")
        .selectExpr(
            "topic", "hex(key) AS key_hex", "partitions", "messages", "interleaved"
        )
    )


def redeliveries(logs: Tables) -> DataFrame:
    """Count redeliveries by table and first arrival day, with the maximum delay a deduplication window must cover.

    ``resent`` counts additional messages for the same change, and ``copies`` counts duplicate rows of the same message.
    """
    deliveries = union_tables(
        logs,
        lambda _, log: log.select(
            change_digest().alias("digest"), *POSITION_COLUMNS, "kafka_ts"
        ),
    )
    changes = deliveries.groupBy("table_name", "digest").agg(
        F.count("*").alias("rows"),
        count_distinct(*POSITION_COLUMNS).alias("messages"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    )
    return changes.groupBy("table_name", utc_day("first_ts").alias("arrival_day")).agg(
        *parse_expressions(
            "count(*) AS changes",
            "sum(messages - 1) AS resent",
            "sum(rows - messages) AS copies",
            "max(unix_millis(last_ts) - unix_millis(first_ts)) AS max_resend_delay_ms",
        )
    )


def late_arrivals(logs: Tables) -> DataFrame:
    """Count events that arrived out of order within their partition and measure their lateness, per table and day."""
    events = union_tables(
        logs, lambda _, log: log.select(*POSITION_COLUMNS, "event_ts_ms", "kafka_ts")
    )
    scanned = order_within(
        events, ["table_name", "kafka_partition"], ["kafka_offset"]
    ).scan(
        newest_before=max_before("event_ts_ms"),
        offset_before=max_before("kafka_offset"),
    )
    # Duplicates are adjacent in offset order, so deduplication needs no extra shuffle.
    deduplicated = scanned.rows.where("kafka_offset IS DISTINCT FROM offset_before")
    lateness = greatest(col("newest_before") - col("event_ts_ms"), lit(0))
    thresholds = {"late": 0, "late_over_hour": HOUR_MS, "late_over_day": DAY_MS}
    return deduplicated.groupBy(
        "table_name", utc_day("kafka_ts").alias("arrival_day")
    ).agg(
        F.count("*").alias("event_count"),
        count_if(isnull("event_ts_ms")).alias("untimed"),
        *[
            count_if(lateness > threshold).alias(name)
            for name, threshold in thresholds.items()
        ],
        F.max(lateness).alias("max_lateness_ms"),
    )


def change_volume(logs: Tables) -> DataFrame:
    """Count events per table and day, flagging a ``spike`` or ``drop`` against the median of the preceding week."""
    counts = op_counts()
    next_active_day = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    # After aggregation, each table has one row per day. Explode each row to fill the date gap before the next one.
    daily_counts = (
        union_tables(
            logs, lambda _, log: log.select(*POSITION_COLUMNS, "op", "kafka_ts")
        )
        .distinct()
        .groupBy("table_name", utc_day("kafka_ts").alias("day"))
        .agg(*alias_columns(counts))
        .withColumn("last_day", coalesce(date_sub(next_active_day, 1), "day"))
        .withColumn("arrival_day", explode(sequence("day", "last_day")))
        .selectExpr(
            "table_name",
            "arrival_day",
            *[f"if(arrival_day = day, {name}, 0) AS {name}" for name in counts],
        )
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("arrival_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    history = sort_array(collect_list("event_count").over(baseline_window))
    median = when(size(history) == BASELINE_DAYS, history[BASELINE_DAYS // 2])
    count = col("event_count")
    baseline = col("baseline")
    flag = when(count > ANOMALY_FACTOR * baseline, "spike").when(
        ANOMALY_FACTOR * count < baseline, "drop"
    )
    return daily_counts.withColumn("baseline", median).withColumn(
        "flag", flag.otherwise("normal")
    )


def sequence_breaks(logs: Tables) -> DataFrame:
    """Find events that are inconsistent with the row's previous event in LSN order, which indicates a lost event.

    ``problem`` is ``insert_on_existing``, ``update_without_row``, ``delete_without_row`` or ``before_mismatch``. Null
    fields in ``before`` are ignored, since many sources send only the key.
    """

    def check_sequence(table: str) -> DataFrame:
        log = logs[table]
        row_id = event_field(KEYS[table]).alias("row_id")
        deliveries = log.select(
            *POSITION_COLUMNS, row_id, "op", "source.lsn", "before", "after"
        )
        deliveries = deliveries.dropna(subset=["row_id", "lsn"])
        changes = first_per_key(deliveries, ["lsn", "row_id", "op"], POSITION_COLUMNS)
        ordered_changes = order_within(
            changes, "row_id", ["lsn", *POSITION_COLUMNS], sample_from=deliveries
        )
        fields = map(quoted, log.schema["after"].dataType.names)
        mismatch_expr = " OR ".join(
            f"coalesce(before.{name}, known.{name}) IS DISTINCT FROM known.{name}"
            for name in fields
        )
        problem = f"""
            CASE WHEN op = 'c' AND known IS NOT NULL THEN 'insert_on_existing'
                WHEN op = 'u' AND known IS NULL THEN 'update_without_row'
                WHEN op = 'd' AND known IS NULL THEN 'delete_without_row'
                WHEN op IN ('u', 'd') AND ({mismatch_expr}) THEN 'before_mismatch' END AS problem
        """
        with_previous = ordered_changes.scan(known=lag("after")).rows
        return with_table_name(
            with_previous.selectExpr(
                *POSITION_COLUMNS, "string(row_id) AS row_id", "op", "lsn", problem
            ),
            table,
        )

    spark = next(iter(logs.values())).sparkSession
    return union_all(run_concurrently(spark, check_sequence, logs).values()).dropna(
        subset="problem"
    )


def reconcile_with_dumps(events: DataFrame, dumps: DataFrame, keys: Keys) -> DataFrame:
    """Return both versions of each row that differs between a source dump and the change log's state at dump time.

    ``problem`` is ``missing_in_log``, ``missing_in_source`` or ``different``.
    """
    keys, dump_times = to_key_list(keys), DumpTimes.of(dumps)
    value_columns = [name for name in dumps.columns if name not in (*keys, DUMPED_AT)]
    with_next_dump = dump_times.with_following(events, from_epoch_ms("source.ts_ms"))
    states = states_by_period(with_next_dump, keys, col("_following")).dropna(
        subset=keys
    )
    states_per_dump = states.selectExpr(
        "after.*",
        f"explode(sequence(since, coalesce(until, {dump_times.count}) - 1)) AS _dump",
    )
    log_snapshots = dump_times.join_to(states_per_dump, "_dump").select(
        DUMPED_AT, *keys, struct(*value_columns).alias("log")
    )
    source, log = col("source"), col("log")
    problem = (
        when(log.isNull(), "missing_in_log")
        .when(source.isNull(), "missing_in_source")
        .otherwise("different")
    )
    return (
        dumps.select(DUMPED_AT, *keys, struct(*value_columns).alias("source"))
        .join(log_snapshots, [DUMPED_AT, *keys], "full")
        .where(~source.eqNullSafe(log))
        .select(
            DUMPED_AT,
            *keys,
            problem.alias("problem"),
            *flatten_struct("source", value_columns),
            *flatten_struct("log", value_columns),
        )
    )


def summarize_transactions(logs: Tables) -> DataFrame:
    """Return one row per source transaction with its change counts, affected tables and first and last arrival times."""

    def deduplicate_changes(_: str, log: DataFrame) -> DataFrame:
        return (
            log.where("op != 'r' AND source.txid IS NOT NULL")
            .groupBy("before", "after", "op", "source")
            .agg(F.min("kafka_ts").alias("arrival"))
            .select("source.txid", "source.lsn", "source.ts_ms", "op", "arrival")
        )

    counts = op_counts()
    affected_tables = [
        when(bool_or(col("table_name") == table), table) for table in sorted(logs)
    ]
    return (
        union_tables(logs, deduplicate_changes)
        .groupBy("txid")
        .agg(
            counts["event_count"].alias("changes"),
            *[counts[name].alias(name) for name in ("inserts", "updates", "deletes")],
            concat_ws(",", *affected_tables).alias("tables_touched"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("ts_ms").alias("commit_ms"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("complete_at"),
        )
    )
