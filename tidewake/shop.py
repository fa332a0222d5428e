"""Metadata for the source web shop database: captured tables, primary keys, foreign keys and topic names."""

# Primary key of each captured table.
KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "items": "item_id",
    "payments": "payment_id",
    "shippings": "shipping_id",
}

TABLES = tuple(KEYS)

# Parent of each child table. The foreign key column has the same name as the parent's primary key.
PARENTS = {
    "orders": "customers",
    "items": "orders",
    "payments": "orders",
    "shippings": "orders",
}

ORDER_CHILDREN = ("items", "payments", "shippings")

# Columns common to all schema versions of each table.
ROW_SCHEMAS = {
    "customers": (
        "customer_id BIGINT, customer_name STRING, city STRING, state STRING, country STRING, registration_date DATE"
    ),
    "orders": "order_id BIGINT, customer_id BIGINT, order_date DATE, total_amount DECIMAL(12,2)",
    "items": "item_id STRING, order_id BIGINT, item_name STRING, category STRING, price DECIMAL(12,2)",
    "payments": "payment_id BIGINT, order_id BIGINT, payment_amount DECIMAL(12,2), payment_method STRING",
    "shippings": "shipping_id BIGINT, order_id BIGINT, shipping_method STRING",
}

# The tables' source database and schema, and the connector's topic prefix.
SOURCE_DATABASE = "data"
SOURCE_SCHEMA = "public"
TOPIC_PREFIX = "pg_data"


def get_column_names(table: str) -> list[str]:
    """Return the column names in ``ROW_SCHEMAS[table]``."""
    return [column.split()[0] for column in ROW_SCHEMAS[table].split(", ")]


def topic_of(
    table: str, prefix: str = TOPIC_PREFIX, schema: str = SOURCE_SCHEMA
) -> str:
    """Return the name of a table's CDC topic."""
    return f"{prefix}.{schema}.{table}"
