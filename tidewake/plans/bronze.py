"""Plans for bronze ingestion, compaction and PII erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewake.functions.columns import flatten_struct
from tidewake.functions.events import POSITION_COLUMNS, event_field
from tidewake.functions.instants import utc
from tidewake.jobs.retention import (
    PII_FIELDS,
    compact_bronze,
    erase_deleted,
    mark_deleted,
)
from tidewake.operators.tables import union_tables
from tidewake.plans import sql
from tidewake.session import new_scratch_path
from tidewake.shop import KEYS, TABLES, get_column_names
from tidewake.sources.dataset import Dataset
from tidewake.streaming.ingest import ingest_tables, start_ingest

KEEP_WHOLE_FROM = utc("2024-06-01")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders topic into a bronze directory and return the stored events with their structs flattened."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.scratch_lake(with_history=False)
    start_ingest(lake, dataset.feed(), dataset.registry(), "orders").awaitTermination()
    image_columns = [*get_column_names("orders"), "note"]
    return (
        lake.bronze("orders")
        .read()
        .select(
            *POSITION_COLUMNS,
            *flatten_struct("before", image_columns),
            *flatten_struct("after", image_columns),
            "op",
            *flatten_struct(
                "source", ["db", "schema", "table", "lsn", "txid", "ts_ms"]
            ),
            "event_ts_ms",
            "kafka_ts",
            "table_name",
        )
    )


def bronze_ingest_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all five topics into bronze concurrently and return the stored events with their after images."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.scratch_lake(with_history=False)
    ingest_tables(lake, dataset.feed(), dataset.registry(), TABLES)

    def select_event_columns(table: str, events: DataFrame) -> DataFrame:
        row_id = event_field(KEYS[table]).cast("string").alias("row_id")
        after_columns = [f"after.{name}" for name in get_column_names(table)]
        return events.select(
            *POSITION_COLUMNS, "op", row_id, "event_ts_ms", "kafka_ts", *after_columns
        )

    return union_tables(lake.read_logs(), select_event_columns)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the orders log, keeping full history for arrivals from June 2024 on, and return the remaining events."""
    events = Dataset(spark, data_dir).log("orders")
    return compact_bronze(
        events, "order_id", KEEP_WHOLE_FROM, new_scratch_path(spark, "compacted")
    ).select(
        *POSITION_COLUMNS,
        event_field("order_id").alias("order_id"),
        "op",
        "event_ts_ms",
        "source.lsn",
        "after.total_amount",
        "arrival_month",
    )


BRONZE_COMPACTION_SQL = f"""
    WITH events AS (
        SELECT DISTINCT *, {sql.event_id("orders")} AS order_id, {sql.arrived_before(KEEP_WHOLE_FROM)} AS is_old
        FROM bronze_orders
    )
    SELECT kafka_partition, kafka_offset, order_id, op, event_ts_ms, source.lsn, after.total_amount,
        {sql.month(sql.utc_date("kafka_ts"))} AS arrival_month
    FROM events
    QUALIFY NOT is_old
        OR row_number() OVER (PARTITION BY is_old, order_id ORDER BY {sql.NEWEST_FIRST}) = 1
        OR after IS NOT NULL
            AND row_number() OVER (PARTITION BY is_old, order_id, after IS NULL ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the customers log with deleted customers' PII erased and return the copied events."""
    events = Dataset(spark, data_dir).log("customers")
    redacted = erase_deleted(
        events, "customer_id", PII_FIELDS, new_scratch_path(spark, "erased")
    )
    return mark_deleted(redacted, "customer_id").select(
        *POSITION_COLUMNS,
        "customer_id",
        "op",
        col("deleted").alias("erased"),
        *flatten_struct("before", PII_FIELDS),
        *flatten_struct("after", PII_FIELDS),
    )


_UNLESS_ERASED = ", ".join(
    f"CASE WHEN NOT erased THEN {image}.{name} END AS {image}_{name}"
    for image in ("before", "after")
    for name in PII_FIELDS
)

CUSTOMER_ERASURE_SQL = f"""
    WITH events AS (SELECT *, {sql.event_id("customers")} AS customer_id FROM bronze_customers),
    marked AS (
        SELECT *, customer_id IS NOT NULL
            AND first_value(after IS NULL) OVER (PARTITION BY customer_id ORDER BY {sql.NEWEST_FIRST}) AS erased
        FROM events
    )
    SELECT kafka_partition, kafka_offset, customer_id, op, erased, {_UNLESS_ERASED} FROM marked
"""
