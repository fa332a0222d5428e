"""SQL fragments for the ``*_SQL`` reference queries, written for clarity rather than scalability."""

from collections.abc import Callable, Iterable
from datetime import datetime

from tidewake.shop import KEYS, TABLES

_EVENT_ORDER_COLUMNS = ("event_ts_ms", "source.lsn", "kafka_partition", "kafka_offset")

OLDEST_FIRST = ", ".join(f"{name} ASC NULLS FIRST" for name in _EVENT_ORDER_COLUMNS)
NEWEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in _EVENT_ORDER_COLUMNS)

OP_COUNTS = """
    count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes
"""


def event_id(table: str) -> str:
    return f"CASE WHEN after IS NULL THEN before.{KEYS[table]} ELSE after.{KEYS[table]} END"


def instant(timestamp: datetime) -> str:
    return f"TIMESTAMPTZ '{timestamp.isoformat()}'"


def arrived_before(cutoff: datetime) -> str:
    return f"kafka_ts < {instant(cutoff)}"


def epoch_millis(column: str) -> str:
    """Convert a timestamp column to epoch milliseconds, rounding down."""
    return f"CAST(floor(epoch_us({column}) / 1000) AS BIGINT)"


def utc_date(column: str) -> str:
    """Extract the UTC date from a timestamp column."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def month(date: str) -> str:
    return f"CAST(date_trunc('month', {date}) AS DATE)"


def total(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(22,2))"


def each_table(
    build_query: Callable[[str], str], tables: Iterable[str] = TABLES
) -> str:
    """Union the per-table queries by column name, adding a ``table_name`` column."""
    queries = [
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table)})"
        for table in tables
    ]
    return f"({' UNION ALL BY NAME '.join(queries)})"


def silver(table: str, where: str = "true") -> str:
    """Select the latest after image per key from events matching ``where``, ignoring deletes."""
    return live(table, f"after IS NOT NULL AND {where}")


def live(table: str, where: str = "true") -> str:
    """Select the latest after image per key from events matching ``where``, with deletes applied."""
    return f"""(
        SELECT after.*, event_ts_ms, epoch_ms(event_ts_ms) AS updated_at
        FROM (
            SELECT * FROM bronze_{table} WHERE {where}
            QUALIFY row_number() OVER (PARTITION BY {event_id(table)} ORDER BY {NEWEST_FIRST}) = 1
        )
        WHERE after IS NOT NULL
    )"""


def gold_orders_query(
    state_query: Callable[[str, str], str],
    where: str = "true",
    keys: bool = False,
    updated_at: str = "o.updated_at",
) -> str:
    """Build the gold order query, deriving each table's state from events matching ``where``."""
    return f"""(
        SELECT o.order_id, o.order_date, o.total_amount AS order_total_amount,
            i.item_name, i.category AS item_category, i.price AS item_price,
            c.customer_name, c.city AS customer_city, c.state AS customer_state, c.country AS customer_country,
            c.registration_date AS customer_registration_date,
            p.payment_amount, p.payment_method, s.shipping_method, {updated_at} AS updated_at
            {", o.customer_id, i.item_id, p.payment_id, s.shipping_id" if keys else ""}
        FROM {state_query("orders", where)} o
        JOIN {state_query("items", where)} i ON i.order_id = o.order_id
        LEFT JOIN {state_query("customers", where)} c ON c.customer_id = o.customer_id
        LEFT JOIN {state_query("payments", where)} p ON p.order_id = o.order_id
        LEFT JOIN {state_query("shippings", where)} s ON s.order_id = o.order_id
    )"""


EVENTS = each_table(lambda table: f"""
        SELECT * EXCLUDE (before, after, table_name), CAST({event_id(table)} AS VARCHAR) AS row_id FROM bronze_{table}
    """)

GOLD_ORDERS = f"(SELECT * FROM {silver('orders')} WHERE order_id IN (SELECT order_id FROM {silver('items')}))"

GOLD_ITEMS = f"(SELECT * FROM {silver('items')} WHERE order_id IN (SELECT order_id FROM {silver('orders')}))"
