"""Streaming jobs that process all available data and return their published output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewake.functions.events import event_field
from tidewake.jobs.live_gold import LiveGold
from tidewake.operators.tables import union_tables
from tidewake.plans import sql
from tidewake.session import materialize, new_scratch_path
from tidewake.shop import KEYS, get_column_names, topic_of
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.dataset import Dataset
from tidewake.sources.merged import AppendTable, StateTable
from tidewake.sources.registry import value_subject
from tidewake.streaming.alerts import IngestMonitor, compute_stall_thresholds
from tidewake.streaming.delivery import ChangeDeduplicator, TransactionBuffer
from tidewake.streaming.history import IncrementalHistory
from tidewake.streaming.ingest import ingest_tables
from tidewake.streaming.metrics import EditSessions, HourlyChanges, IncrementalTotals
from tidewake.streaming.orders import PaymentMatches, start_enriching_orders
from tidewake.streaming.upsert import start_live_gold, start_silver_upsert


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current orders from their change log, then upsert changes directly from the topic."""
    data = Dataset(spark, data_dir)
    topic = topic_of("orders")
    path = new_scratch_path(spark, "live-orders")
    state = StateTable(spark, f"{path}/state", "order_id")
    quarantine = AtomicParquetTable(spark, f"{path}/quarantine")
    state.merge(data.log("orders"))
    messages = data.feed().stream(spark, [topic])
    subject = data.registry().subject(value_subject(topic))
    start_silver_upsert(
        messages, subject, "orders", state, quarantine, f"{path}/checkpoint"
    ).awaitTermination()
    return state.read().select(
        *get_column_names("orders"), "note", "event_ts_ms", "updated_at"
    )


def stream_live_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gold orders table from the five change streams, applying deletes and including all IDs."""
    path = new_scratch_path(spark, "live-gold")
    gold = LiveGold(spark, path)
    start_live_gold(
        Dataset(spark, data_dir).log_streams(), gold, f"{path}/checkpoint"
    ).awaitTermination()
    return gold.read()


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 history from the customers stream: every version with its validity interval."""
    history = IncrementalHistory(
        spark, new_scratch_path(spark, "customer-history"), "customer_id"
    )
    history.start(Dataset(spark, data_dir).log_stream("customers")).awaitTermination()
    return history.read()


def stream_deduplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the orders change log."""
    deduplicator = ChangeDeduplicator(spark, new_scratch_path(spark, "changes"))
    deduplicator.start(Dataset(spark, data_dir).log_stream("orders")).awaitTermination()
    value_columns = [f"after.{name}" for name in get_column_names("orders")[1:]]
    order_id = event_field("order_id").alias("order_id")
    commit_ms = col("source.ts_ms").alias("commit_ms")
    return deduplicator.read().select(
        order_id, "op", "source.lsn", "source.txid", commit_ms, *value_columns
    )


STREAM_DROP_REDELIVERIES_SQL = f"""
    SELECT {sql.event_id("orders")} AS order_id, op, source.lsn, source.txid, source.ts_ms AS commit_ms,
        after.customer_id, after.order_date, after.total_amount
    FROM (SELECT DISTINCT before, after, op, source FROM bronze_orders)
"""


def stream_complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to the five tables with the release that published it. Transactions never span releases.

    The dataset is bounded, so any changes still buffered when the streams end are flushed in a final release.
    """
    buffer = TransactionBuffer(spark, new_scratch_path(spark, "transactions"))
    buffer.catch_up(Dataset(spark, data_dir).log_streams())
    buffer.flush()

    def select_change_columns(table: str, events: DataFrame) -> DataFrame:
        row_id = event_field(KEYS[table]).cast("string")
        commit_ms = col("source.ts_ms")
        source_columns = "source.txid", "source.lsn", commit_ms.alias("commit_ms")
        return events.select(
            row_id.alias("row_id"), "op", *source_columns, "release", "overdue"
        )

    return union_tables(buffer.read(), select_change_columns)


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and delays for the five streams in hourly event-time windows."""
    hourly_changes = HourlyChanges(spark, new_scratch_path(spark, "hourly-changes"))
    hourly_changes.start(Dataset(spark, data_dir).log_streams()).awaitTermination()
    return hourly_changes.read()


STREAM_HOURLY_CHANGES_SQL = f"""
    SELECT table_name, date_trunc('hour', epoch_ms(event_ts_ms)) AS window_start, count(*) AS event_count,
        count(*) FILTER (op = 'r') AS snapshot_reads, {sql.OP_COUNTS},
        max({sql.epoch_millis("kafka_ts")} - event_ts_ms) AS max_delay_ms
    FROM {sql.EVENTS} WHERE event_ts_ms IS NOT NULL GROUP BY table_name, window_start
"""


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each order's changes, closing a session after more than 30 minutes of inactivity."""
    sessions = EditSessions(spark, new_scratch_path(spark, "edit-sessions"), "order_id")
    sessions.start(Dataset(spark, data_dir).log_stream("orders")).awaitTermination()
    return sessions.read()


STREAM_EDIT_SESSIONS_SQL = f"""
    WITH edits AS (
        SELECT {sql.event_id("orders")} AS order_id, event_ts_ms AS ms, op,
            coalesce(ms - lag(ms) OVER (PARTITION BY order_id ORDER BY ms) > 1800000, true) AS opens
        FROM bronze_orders WHERE op <> 'r' AND order_id IS NOT NULL AND ms IS NOT NULL
    )
    SELECT order_id, epoch_ms(min(ms)) AS session_start, epoch_ms(max(ms)) AS session_end, count(*) AS event_count,
        count(*) FILTER (op = 'd') AS deletes
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY ms) AS session FROM edits)
    GROUP BY order_id, session
"""


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live item counts and revenue per category, retracting old values on updates and deletes."""
    totals = IncrementalTotals(
        spark,
        new_scratch_path(spark, "category-revenue"),
        "item_id",
        "category",
        "price",
    )
    totals.start(Dataset(spark, data_dir).log_stream("items")).awaitTermination()
    return totals.read().toDF("category", "live_items", "revenue")


STREAM_CATEGORY_REVENUE_SQL = f"""
    SELECT category, count(*) AS live_items, {sql.total("price")} AS revenue FROM {sql.live("items")} GROUP BY category
"""


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each after image in the orders stream with the customer's current name and address."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "enriched")
    customers = materialize(data.silver("customers")["customers"], "customers")
    target = AppendTable(spark, f"{path}/orders", "order_id")
    events = data.log_stream("orders")
    checkpoint = f"{path}/checkpoint"
    start_enriching_orders(
        events, lambda: customers, target, checkpoint
    ).awaitTermination()
    return target.read()


STREAM_ENRICH_ORDERS_SQL = f"""
    SELECT kafka_partition, kafka_offset, op, e.event_ts_ms, after.*, c.customer_id IS NOT NULL AS customer_found,
        customer_name, city, state, country
    FROM bronze_orders e LEFT JOIN {sql.silver("customers")} c ON c.customer_id = after.customer_id
    WHERE after IS NOT NULL
"""


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new orders to payments received within a day, keeping unmatched orders as unpaid."""
    data = Dataset(spark, data_dir)
    matches = PaymentMatches(spark, new_scratch_path(spark, "payment-matches"))
    matches.start(
        data.log_stream("orders"), data.log_stream("payments")
    ).awaitTermination()
    return matches.read()


_INSERTS = "op = 'c' AND after.order_id IS NOT NULL AND source.ts_ms IS NOT NULL"

STREAM_ORDER_PAYMENT_MATCH_SQL = f"""
    SELECT o.order_id, placed_ms, CASE WHEN paid_ms IS NULL THEN 'unpaid' ELSE 'paid' END AS status, payment_id,
        payment_amount, paid_ms, paid_ms - placed_ms AS wait_ms
    FROM (SELECT DISTINCT after.order_id, source.ts_ms AS placed_ms FROM bronze_orders WHERE {_INSERTS}) o
    LEFT JOIN (
        SELECT DISTINCT after.order_id, after.payment_id, after.payment_amount, source.ts_ms AS paid_ms
        FROM bronze_payments WHERE {_INSERTS}
    ) p ON p.order_id = o.order_id AND paid_ms - placed_ms BETWEEN 0 AND 86400000
"""


_INGESTED = ("customers", "payments", "shippings")


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topics and alert on ingest lag and on inactivity that exceeds a table's stall threshold.

    Three of the tables are ingested first. Ingestion isn't running for orders and items, so those two lag.
    """
    data = Dataset(spark, data_dir)
    lake = data.scratch_lake(with_history=False)
    ingest_tables(lake, data.feed(), data.registry(), _INGESTED)
    monitor = IngestMonitor(
        lake, max_silence=compute_stall_thresholds(data.read("change_messages"))
    )
    monitor.start(data.feed()).awaitTermination()
    return monitor.read()


_ARRIVALS = sql.each_table(
    lambda table: f"SELECT *, {sql.epoch_millis('timestamp')} AS ms FROM change_messages WHERE topic = '{topic_of(table)}'"
)

STREAM_STALL_ALERTS_SQL = f"""
    WITH arrivals AS {_ARRIVALS},
    beats AS (
        SELECT table_name, ms FROM arrivals
        UNION SELECT * FROM {sql.each_table(lambda _: "SELECT min(ms) FROM arrivals")}
    ),
    limits AS (SELECT table_name, 10 * (max(ms) - min(ms)) // count(*) AS usual_ms FROM arrivals GROUP BY table_name),
    alerts AS (
        SELECT table_name, 'stalled' AS alert, ms, greatest(usual_ms, 3600000) AS limit_ms,
            lead(ms) OVER (PARTITION BY table_name ORDER BY ms) AS until_ms, NULL AS backlog
        FROM beats LEFT JOIN limits USING (table_name)
        UNION ALL
        SELECT table_name, 'lagging', min(last_ms), 15 * 60000, NULL, count(*)
        FROM (SELECT *, max(ms) OVER (PARTITION BY table_name, floor(ms / (15 * 60000))) AS last_ms FROM arrivals)
        WHERE value IS NOT NULL AND table_name NOT IN {_INGESTED} GROUP BY table_name
    )
    SELECT table_name, alert, epoch_ms(ms) AS since, epoch_ms(ms + limit_ms) AS raised_at,
        epoch_ms(until_ms) AS resolved_at, duration_ms, backlog
    FROM (SELECT *, coalesce(until_ms, (SELECT max(ms) FROM arrivals)) - ms AS duration_ms FROM alerts)
    WHERE duration_ms > limit_ms
"""
