"""Plans for current-state silver tables: full refresh, incremental merge, partition overwrite and validation."""

from dataclasses import astuple
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidewake.functions.amounts import cast_to_total_type
from tidewake.functions.events import arrived_before
from tidewake.functions.instants import truncate_to_month, utc
from tidewake.jobs.silver import refresh_silver
from tidewake.jobs.validation import validate_silver
from tidewake.operators.joins import join_on
from tidewake.operators.state import (
    current_state,
    state_by_log_position,
    state_with_deleted,
)
from tidewake.operators.tables import from_records, union_tables
from tidewake.operators.wire import decode_messages, to_bronze
from tidewake.plans import sql
from tidewake.session import new_scratch_path
from tidewake.shop import KEYS, get_column_names, topic_of
from tidewake.sources.dataset import Dataset
from tidewake.sources.merged import StateTable
from tidewake.sources.monthly import MonthlyTable
from tidewake.sources.registry import value_subject

BATCH_CUTS = (utc("2024-03-01"), utc("2024-06-01"), utc("2024-08-01"))
LAST_PARTITIONED_REFRESH = utc("2024-08-01")


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five silver tables from their full history and return the union of their rows."""
    lake = Dataset(spark, data_dir).scratch_lake()
    refresh_silver(lake)
    silver_tables = lake.read_silver().tables
    combined = union_tables(
        silver_tables,
        lambda table, df: df.selectExpr(f"string({KEYS[table]}) AS row_id", "*"),
    )
    columns = dict.fromkeys(name for table in KEYS for name in get_column_names(table))
    return combined.select(
        "table_name", "row_id", *columns, "event_ts_ms", "updated_at"
    )


_SILVER_ROWS = sql.each_table(
    lambda t: f"SELECT CAST({KEYS[t]} AS VARCHAR) AS row_id, * FROM {sql.silver(t)}"
)

SILVER_REFRESH_SQL = f"SELECT * EXCLUDE (event_ts_ms, updated_at), event_ts_ms, updated_at FROM {_SILVER_ROWS}"


def silver_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders with schema evolution: newer bronze files add a ``note`` field to the row images."""
    dataset = Dataset(spark, data_dir)
    topic = topic_of("orders")
    lake = dataset.scratch_lake()
    messages = dataset.read("change_messages").where(col("topic") == topic)
    decoded = decode_messages(
        messages, dataset.registry().subject(value_subject(topic))
    )
    lake.bronze("orders").append(to_bronze(decoded, "orders"))
    orders = current_state(lake.bronze("orders").read(), "order_id")
    return orders.select(
        *get_column_names("orders"), "note", "event_ts_ms", "updated_at"
    )


def silver_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current items with hard deletes applied."""
    return current_state(
        Dataset(spark, data_dir).log("items"), "item_id", deletes="apply"
    )


SILVER_APPLY_DELETES_SQL = f"SELECT * FROM {sql.live('items')}"


def silver_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order with a soft-delete flag and deletion timestamp."""
    return state_with_deleted(Dataset(spark, data_dir).log("orders"), "order_id")


SILVER_SOFT_DELETES_SQL = f"""
    WITH last AS (
        SELECT {sql.event_id("orders")} AS id, after IS NULL AS is_deleted, event_ts_ms FROM bronze_orders
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
    )
    SELECT o.*, is_deleted, CASE WHEN is_deleted THEN epoch_ms(last.event_ts_ms) END AS deleted_at
    FROM {sql.silver("orders")} o JOIN last ON last.id IS NOT DISTINCT FROM o.order_id
"""


def silver_log_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve current orders by LSN, flagging those where ordering by connector timestamp gives a different result."""
    return state_by_log_position(Dataset(spark, data_dir).log("orders"), "order_id")


SILVER_LOG_ORDER_SQL = f"""
    WITH winners AS (
        SELECT *, first_value(after) OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) AS by_time
        FROM (SELECT *, {sql.event_id("orders")} AS id FROM bronze_orders)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY source.lsn DESC NULLS LAST, {sql.NEWEST_FIRST}) = 1
    )
    SELECT after.*, source.lsn, event_ts_ms, after IS DISTINCT FROM by_time AS differs_from_time_order
    FROM winners WHERE after IS NOT NULL
"""


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge payment events into a state table in four batches, replay the second and return the current payments."""
    events = Dataset(spark, data_dir).log("payments")
    cutoff_filters = [lit(False), *map(arrived_before, BATCH_CUTS), lit(True)]
    batches = [
        events.where(before_end & ~before_start)
        for before_start, before_end in pairwise(cutoff_filters)
    ]
    state = StateTable(spark, new_scratch_path(spark, "payments"), "payment_id")
    for batch in (*batches, batches[1]):
        state.merge(batch)
        state.compact_if_due()
    return state.read()


SILVER_INCREMENTAL_MERGE_SQL = f"SELECT * FROM {sql.live('payments')}"


def silver_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh month-partitioned orders last written on 1 August 2024 and report the action taken per partition."""
    events = Dataset(spark, data_dir).log("orders")
    table = MonthlyTable(spark, new_scratch_path(spark, "orders"), "order_month")

    def get_current_orders(log: DataFrame) -> DataFrame:
        orders = current_state(log, "order_id", deletes="apply").drop("updated_at")
        return orders.withColumn("order_month", truncate_to_month("order_date"))

    table.refresh(
        get_current_orders(events.where(arrived_before(LAST_PARTITIONED_REFRESH)))
    )
    changes = map(astuple, table.refresh(get_current_orders(events)))
    report = from_records(
        spark,
        changes,
        "order_month DATE, action STRING, rows_before BIGINT, rows_after BIGINT",
    )
    monthly_totals = (
        table.read()
        .groupBy("order_month")
        .agg(F.sum("total_amount").alias("amount_after"))
    )
    partition_summary = join_on(
        report, monthly_totals, "order_month", "left", null_safe=True
    )
    return partition_summary.withColumn(
        "amount_after", cast_to_total_type("amount_after")
    )


_OLD_ORDERS = sql.live("orders", sql.arrived_before(LAST_PARTITIONED_REFRESH))

SILVER_PARTITION_OVERWRITE_SQL = f"""
    WITH sides AS (
        SELECT *, 1 AS old, 0 AS new FROM {_OLD_ORDERS} UNION ALL SELECT *, 0, 1 FROM {sql.live("orders")}
    ),
    compared AS (SELECT * EXCLUDE (old, new), max(old) AS old, max(new) AS new FROM sides GROUP BY ALL)
    SELECT {sql.month("order_date")} AS order_month,
        CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed'
            WHEN bool_and(old = new) THEN 'kept' ELSE 'replaced' END AS action,
        count(*) FILTER (old = 1) AS rows_before, count(*) FILTER (new = 1) AS rows_after,
        {sql.total("total_amount * new")} AS amount_after
    FROM compared GROUP BY order_month
"""


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all silver rows, quarantine the invalid ones and return each row's status and rule violations."""
    validated_tables = validate_silver(
        spark, Dataset(spark, data_dir).silver(), new_scratch_path(spark, "validated")
    )

    def select_validation_results(table: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"string({KEYS[table]}) AS row_id",
            "verdict = 'valid' AS is_valid",
            "violations",
        )

    return union_tables(validated_tables, select_validation_results)


SILVER_VALIDATION_SQL = f"""
    WITH checked AS (
        SELECT table_name, row_id, coalesce(total_amount, price, payment_amount) AS amount,
            concat_ws(',',
                CASE WHEN table_name <> 'orders'
                    AND regexp_full_match(coalesce(customer_name, item_name, payment_method, shipping_method, ''), ' *')
                    THEN 'blank_text' END,
                CASE WHEN amount < 0 THEN 'negative_amount' END,
                CASE WHEN table_name IN ('orders', 'items', 'payments') AND amount IS NULL THEN 'null_amount' END,
                CASE WHEN row_id IS NULL THEN 'null_id' END,
                CASE WHEN table_name = 'orders' AND customer_id IS NULL
                    OR table_name NOT IN ('orders', 'customers') AND order_id IS NULL THEN 'null_reference' END,
                CASE WHEN event_ts_ms IS NULL THEN 'null_time' END
            ) AS violations
        FROM {_SILVER_ROWS}
    )
    SELECT table_name, row_id, violations = '' AS is_valid, violations FROM checked
"""
