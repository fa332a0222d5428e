"""Alerts for tables that stop receiving changes or whose ingestion lags behind their topic."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, expr, lead, lit
from pyspark.sql.streaming import StreamingQuery

from tidewake.functions.columns import parse_expressions
from tidewake.functions.instants import duration_ms
from tidewake.operators.tables import from_records, union_tables, union_all
from tidewake.operators.wire import route_topics
from tidewake.shop import SOURCE_SCHEMA, TABLES, TOPIC_PREFIX, topic_of
from tidewake.sources.feeds import Feed
from tidewake.sources.lake import Lake
from tidewake.sources.merged import GroupTable
from tidewake.streaming.batches import Batch, Interval, for_each_batch, with_small_state

log = logging.getLogger(__name__)


def log_alert(alert: Row) -> None:
    log.warning("%s is %s since %s", alert.table_name, alert.alert, alert.since)


def compute_stall_thresholds(
    messages: DataFrame,
    tables: Sequence[str] = TABLES,
    factor: int = 10,
    minimum: timedelta = timedelta(hours=1),
) -> dict[str, timedelta]:
    """Return each table's stall threshold: ``factor`` times its average message interval, and at least ``minimum``."""
    threshold = expr(
        f"{factor} * (max(unix_millis(timestamp)) - min(unix_millis(timestamp))) DIV count(*)"
    )
    thresholds_ms = dict(
        route_topics(messages, tables).groupBy("table_name").agg(threshold).collect()
    )
    return {
        table: max(timedelta(milliseconds=thresholds_ms.get(table, 0)), minimum)
        for table in tables
    }


class IngestMonitor:
    """Monitors the topics and bronze directories of a lake's tables and maintains an alerts table.

    A table is ``stalled`` while its topic has had no messages for more than ``max_silence``, which can be set per
    table. It is ``lagging`` while a message that arrived more than ``max_lag`` ago is in neither bronze nor
    quarantine. The current time is the latest message timestamp across all tables. A long-running stream also uses the
    wall clock, so a complete source outage is detected too. Resolved stalls remain in the table. ``notify`` is called
    for each alert when it is first detected as open.
    """

    def __init__(
        self,
        lake: Lake,
        tables: Sequence[str] = TABLES,
        max_silence: timedelta | Mapping[str, timedelta] = timedelta(hours=4),
        max_lag: timedelta = timedelta(minutes=15),
        notify: Callable[[Row], None] = log_alert,
    ):
        self.lake = lake
        self.tables = tables
        thresholds = (
            max_silence
            if isinstance(max_silence, Mapping)
            else dict.fromkeys(tables, max_silence)
        )
        self.max_silence_ms = {
            table: duration_ms(thresholds[table]) for table in tables
        }
        self.max_lag_ms = duration_ms(max_lag)
        self.notify = notify
        self.alerts = GroupTable(
            lake.spark, lake.path("monitor", "alerts"), ["table_name", "alert", "since"]
        )

    def start(
        self,
        source: Feed,
        interval: Interval = None,
        prefix: str = TOPIC_PREFIX,
        schema: str = SOURCE_SCHEMA,
    ) -> StreamingQuery:
        spark = self.lake.spark
        time_exprs = ["timestamp AS kafka_ts", "unix_millis(timestamp) AS arrival_ms"]
        topics = [topic_of(table, prefix, schema) for table in self.tables]
        messages = route_topics(
            source.stream(spark, topics), self.tables, prefix, schema
        )
        ingested_streams = {
            table: self.lake.bronze(table).stream_arrivals() for table in self.tables
        }
        # A message counts +1 toward the backlog on arrival and -1 once ingested. Tombstones, never stored, count 0.
        streams = [
            messages.selectExpr(
                "table_name", *time_exprs, "int(value IS NOT NULL) AS waiting"
            ),
            union_tables(
                ingested_streams, lambda _, df: df.withColumn("waiting", lit(-1))
            ),
        ]
        if interval is not None:
            streams.append(
                spark.readStream.format("rate")
                .option("numPartitions", 1)
                .load()
                .selectExpr(*time_exprs)
            )
        # State holds one row per table and window. Sizing windows to the smallest threshold means none can hide a stall.
        window = F.window(
            "kafka_ts",
            f"{min(*self.max_silence_ms.values(), self.max_lag_ms)} milliseconds",
        )
        aggs = parse_expressions(
            "min(arrival_ms) AS first_ms",
            "max(arrival_ms) AS last_ms",
            "sum(waiting) AS backlog",
        )
        window_stats = union_all(streams).groupBy("table_name", window).agg(*aggs)
        checkpoint = self.lake.checkpoint(
            "monitor", "once" if interval is None else "running"
        )
        return for_each_batch(
            with_small_state(window_stats),
            self._check,
            checkpoint,
            interval,
            output_mode="complete",
        )

    def read(self) -> DataFrame:
        """Read the alerts table.

        Columns: ``table_name``, ``alert``, ``since``, ``raised_at``, ``resolved_at``, ``duration_ms`` and ``backlog``.
        """
        return self.alerts.read()

    def open_alerts(self) -> list[str]:
        """Return the unresolved alerts, each formatted as ``<table> <alert>``."""
        return self.alerts.folder.head().progress.get("open", [])

    def _check(self, batch: Batch) -> None:
        start_ms, now_ms = batch.rows.selectExpr(
            "coalesce(min(first_ms), 0)", "coalesce(max(last_ms), 0)"
        ).first()
        window_stats = batch.rows.dropna(subset=["table_name", "first_ms"])
        alerts = (
            union_all(
                [self._pauses(window_stats, start_ms), self._backlogs(window_stats)]
            )
            .withColumn(
                "duration_ms", coalesce("until_ms", lit(now_ms)) - col("since_ms")
            )
            .where("duration_ms > limit_ms")
            .selectExpr(
                "table_name",
                "alert",
                "timestamp_millis(since_ms) AS since",
                "timestamp_millis(since_ms + limit_ms) AS raised_at",
                "timestamp_millis(until_ms) AS resolved_at",
                "duration_ms",
                "backlog",
            )
        )
        # Safe to collect: each table has at most two open alerts.
        open_by_name = {
            f"{row.table_name} {row.alert}": row
            for row in alerts.where("resolved_at IS NULL").collect()
        }
        for name in sorted(open_by_name.keys() - self.open_alerts()):
            self.notify(open_by_name[name])
        stale_alerts = None
        if self.alerts.exists():
            existing_alerts = self.alerts.read()
            alerts, stale_alerts = alerts.subtract(
                existing_alerts
            ), existing_alerts.subtract(alerts)
        self.alerts.replace_groups(alerts, stale_alerts, {"open": sorted(open_by_name)})
        self.alerts.compact_if_due()

    def _pauses(self, window_stats: DataFrame, start_ms: int) -> DataFrame:
        # Add a sentinel window at the start of monitoring, so a table with no messages counts as idle since then.
        sentinels = [(table, start_ms, start_ms) for table in self.tables]
        sentinels = from_records(
            window_stats.sparkSession,
            sentinels,
            "table_name STRING, first_ms BIGINT, last_ms BIGINT",
        )
        until_ms = lead("first_ms").over(
            Window.partitionBy("table_name").orderBy("first_ms", "last_ms")
        )
        thresholds = create_map(
            *(lit(item) for entry in self.max_silence_ms.items() for item in entry)
        )
        limit_ms = thresholds[col("table_name")].alias("limit_ms")
        stall_columns = [
            *parse_expressions("'stalled' AS alert", "last_ms AS since_ms"),
            limit_ms,
        ]
        return union_all([window_stats, sentinels]).select(
            "table_name", *stall_columns, until_ms.alias("until_ms")
        )

    def _backlogs(self, window_stats: DataFrame) -> DataFrame:
        # We can't tell which messages in a window are pending, so use its last arrival for a lower bound on the lag.
        aggs = parse_expressions("min(last_ms) AS since_ms", "sum(backlog) AS backlog")
        backlog_df = window_stats.where("backlog > 0").groupBy("table_name").agg(*aggs)
        return backlog_df.selectExpr(
            "*", "'lagging' AS alert", f"{self.max_lag_ms} AS limit_ms"
        )
