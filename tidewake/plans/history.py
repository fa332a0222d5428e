"""Historical and point-in-time queries that require the CDC logs."""

from pyspark.sql import DataFrame, SparkSession

from tidewake.analytics.log_audits import summarize_transactions
from tidewake.functions.columns import flatten_struct
from tidewake.functions.events import POSITION_COLUMNS, arrived_before, event_field
from tidewake.functions.instants import to_epoch_ms, from_epoch_ms, utc
from tidewake.jobs.undo import undo_window
from tidewake.operators import history, state
from tidewake.plans import sql
from tidewake.session import materialize, new_scratch_path
from tidewake.shop import get_column_names
from tidewake.sources.dataset import Dataset

LAST_SYNC = utc("2024-05-01")
FAULTY_WINDOW = (utc("2024-05-14"), utc("2024-05-15"))


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the versions of each order from newest to oldest."""
    updated_at = from_epoch_ms("event_ts_ms").alias("updated_at")
    ranked = state.rank_versions(Dataset(spark, data_dir).log("orders"), "order_id")
    return ranked.select(
        "after.*",
        "version_rank",
        "event_ts_ms",
        updated_at,
        "source.lsn",
        *POSITION_COLUMNS,
    )


VERSION_RANK_SQL = f"""
    SELECT after.*, row_number() OVER (PARTITION BY after.order_id ORDER BY {sql.NEWEST_FIRST}) AS version_rank,
        event_ts_ms, epoch_ms(event_ts_ms) AS updated_at, source.lsn, kafka_partition, kafka_offset
    FROM bronze_orders WHERE after IS NOT NULL
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer dimension with a validity interval for each version."""
    return history.version_history(
        Dataset(spark, data_dir).log("customers"), "customer_id"
    )


_CUSTOMER_EVENTS = f"(SELECT DISTINCT *, {sql.event_id('customers')} AS id FROM bronze_customers WHERE id IS NOT NULL)"

CUSTOMER_HISTORY_SQL = f"""
    WITH starts AS (
        SELECT * FROM {_CUSTOMER_EVENTS} WHERE event_ts_ms IS NOT NULL
        WINDOW in_order AS (PARTITION BY id ORDER BY {sql.OLDEST_FIRST})
        QUALIFY row_number() OVER in_order = 1 OR after IS DISTINCT FROM lag(after) OVER in_order
    ),
    runs AS (SELECT *, lead(event_ts_ms) OVER (PARTITION BY id ORDER BY {sql.OLDEST_FIRST}) AS end_ms FROM starts)
    SELECT after.*, row_number() OVER (PARTITION BY id ORDER BY {sql.OLDEST_FIRST}) AS version,
        epoch_ms(event_ts_ms) AS valid_from, epoch_ms(end_ms) AS valid_to, end_ms IS NULL AS is_current
    FROM runs WHERE after IS NOT NULL
"""


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of customer changes with old and new values."""
    return history.field_changes(
        Dataset(spark, data_dir).log("customers"), "customer_id"
    )


_CHANGED_FIELDS = " UNION ALL ".join(f"""
    SELECT kafka_partition, kafka_offset, '{name}' AS field_name, id AS customer_id,
        CAST(earlier.{name} AS VARCHAR) AS old_value, CAST(after.{name} AS VARCHAR) AS new_value, event_ts_ms
    FROM steps WHERE after IS NOT NULL AND earlier IS NOT NULL AND after.{name} IS DISTINCT FROM earlier.{name}
    """ for name in get_column_names("customers")[1:])

FIELD_CHANGE_LOG_SQL = f"""
    WITH steps AS (
        SELECT *, lag(after) OVER (PARTITION BY id ORDER BY {sql.OLDEST_FIRST}) AS earlier FROM {_CUSTOMER_EVENTS}
    )
    {_CHANGED_FIELDS}
"""


def clean_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop no-op payment events and reconstruct the full before images, which the source doesn't send."""
    value_columns = get_column_names("payments")[1:]
    changes = history.clean_changelog(
        Dataset(spark, data_dir).log("payments"), "payment_id"
    )
    payment_id = event_field("payment_id").alias("payment_id")
    return changes.select(
        *POSITION_COLUMNS,
        payment_id,
        "op",
        *flatten_struct("before", value_columns),
        *flatten_struct("after", value_columns),
    )


CLEAN_CHANGELOG_SQL = f"""
    WITH steps AS (
        SELECT *, lag(after) OVER (PARTITION BY payment_id ORDER BY {sql.OLDEST_FIRST}) AS old
        FROM (SELECT *, {sql.event_id("payments")} AS payment_id FROM bronze_payments)
    )
    SELECT kafka_partition, kafka_offset, payment_id, if(old IS NULL, 'c', if(after IS NULL, 'd', 'u')) AS op,
        old.order_id AS before_order_id, old.payment_amount AS before_payment_amount,
        old.payment_method AS before_payment_method, after.order_id AS after_order_id,
        after.payment_amount AS after_payment_amount, after.payment_method AS after_payment_method
    FROM steps WHERE payment_id IS NOT NULL AND old IS DISTINCT FROM after
"""


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net item changes from events that arrived since a consumer's last sync on 1 May 2024."""
    value_columns = get_column_names("items")[1:]
    changes = state.net_changes(
        Dataset(spark, data_dir).log("items"), "item_id", arrived_before(LAST_SYNC)
    )
    return changes.select(
        "item_id",
        "change",
        *flatten_struct("old", value_columns),
        *flatten_struct("new", value_columns),
    )


NET_CHANGES_SQL = f"""
    SELECT coalesce(new.item_id, old.item_id) AS item_id,
        CASE WHEN old.present IS NULL THEN 'insert' WHEN new.present IS NULL THEN 'delete' ELSE 'update' END AS change,
        old.order_id AS old_order_id, old.item_name AS old_item_name, old.category AS old_category,
        old.price AS old_price, new.order_id AS new_order_id, new.item_name AS new_item_name,
        new.category AS new_category, new.price AS new_price
    FROM (SELECT *, true AS present FROM {sql.live("items", sql.arrived_before(LAST_SYNC))}) old
    FULL JOIN (SELECT *, true AS present FROM {sql.live("items")}) new ON old.item_id IS NOT DISTINCT FROM new.item_id
    WHERE (old.present, old.order_id, old.item_name, old.category, old.price)
        IS DISTINCT FROM (new.present, new.order_id, new.item_name, new.category, new.price)
"""


def orders_customer_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's name and address as of the order's first commit."""
    dataset = Dataset(spark, data_dir)
    orders = history.state_with_creation_time(dataset.log("orders"), "order_id")
    orders = materialize(
        orders.select("order_id", "customer_id", "total_amount", "created_ms"), "orders"
    )
    customer_columns = ["customer_name", "city", "state", "country"]
    return history.join_as_of(
        orders, dataset.log("customers"), "customer_id", "created_ms", customer_columns
    )


ORDERS_CUSTOMER_AT_CREATION_SQL = f"""
    WITH created AS (
        SELECT after.order_id AS id, min(source.ts_ms) AS created_ms
        FROM bronze_orders WHERE after IS NOT NULL GROUP BY id
    )
    SELECT o.order_id, o.customer_id, o.total_amount, created_ms, after IS NOT NULL AS matched,
        after.customer_name, after.city, after.state, after.country
    FROM (SELECT order_id, customer_id, total_amount FROM {sql.silver("orders")}) o
    JOIN created ON created.id IS NOT DISTINCT FROM o.order_id
    LEFT JOIN {_CUSTOMER_EVENTS} e ON e.id = o.customer_id AND source.ts_ms <= created_ms
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY source.ts_ms DESC, {sql.NEWEST_FIRST}) = 1
"""


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source transactions across the five CDC logs."""
    return summarize_transactions(Dataset(spark, data_dir).logs())


_CHANGES = sql.each_table(
    lambda table: f"SELECT op, source, min(kafka_ts) AS arrival FROM bronze_{table} GROUP BY before, after, op, source"
)

TRANSACTION_SUMMARY_SQL = f"""
    SELECT source.txid, count(*) AS changes, {sql.OP_COUNTS},
        string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS tables_touched,
        min(source.lsn) AS first_lsn, max(source.lsn) AS last_lsn, max(source.ts_ms) AS commit_ms,
        min(arrival) AS first_arrival, max(arrival) AS complete_at
    FROM {_CHANGES} WHERE op <> 'r' AND source.txid IS NOT NULL GROUP BY source.txid
"""


_ITEM_FIELDS = get_column_names("items")[1:]


def undo_faulty_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revert item changes committed on 14 May 2024, write the corrected table and return the corrections."""
    events = Dataset(spark, data_dir).log("items")
    result = undo_window(
        events, "item_id", *FAULTY_WINDOW, new_scratch_path(spark, "corrected-items")
    )
    image_columns = *flatten_struct("before", _ITEM_FIELDS), *flatten_struct(
        "after", _ITEM_FIELDS
    )
    return result.corrections.select("item_id", "op", "edited_since", *image_columns)


def _item_images_sql(seen: str) -> str:
    return f"(SELECT item_id, struct_pack({', '.join(_ITEM_FIELDS)}) AS image FROM {sql.live('items', seen)})"


_EARLIER, _FAULTY = (
    _item_images_sql(f"coalesce(source.ts_ms < {to_epoch_ms(cutoff)}, true)")
    for cutoff in FAULTY_WINDOW
)

_MENDED = ", ".join(
    f"{f} := if(now.{f} IS NOT DISTINCT FROM faulty.{f}, earlier.{f}, now.{f})"
    for f in _ITEM_FIELDS
)

UNDO_FAULTY_CHANGES_SQL = f"""
    WITH states AS (
        SELECT i.item_id, e.image AS earlier, f.image AS faulty, n.image AS now
        FROM (SELECT DISTINCT {sql.event_id("items")} AS item_id FROM bronze_items) i
        LEFT JOIN {_EARLIER} e ON e.item_id IS NOT DISTINCT FROM i.item_id
        LEFT JOIN {_FAULTY} f ON f.item_id IS NOT DISTINCT FROM i.item_id
        LEFT JOIN {_item_images_sql("true")} n ON n.item_id IS NOT DISTINCT FROM i.item_id
    ),
    targets AS (
        SELECT item_id, now IS DISTINCT FROM faulty AS edited_since, now AS before,
            CASE WHEN NOT edited_since THEN earlier WHEN earlier IS NULL OR faulty IS NULL OR now IS NULL THEN now
                ELSE struct_pack({_MENDED}) END AS after
        FROM states WHERE earlier IS DISTINCT FROM faulty
    )
    SELECT item_id,
        CASE WHEN before IS NOT DISTINCT FROM after THEN 'none' WHEN before IS NULL THEN 'c'
            WHEN after IS NULL THEN 'd' ELSE 'u' END AS op,
        edited_since, {", ".join(f"{side}.{f} AS {side}_{f}" for side in ("before", "after") for f in _ITEM_FIELDS)}
    FROM targets
"""
