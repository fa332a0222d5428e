"""Plans for the existing warehouse table, which holds multiple appended versions of each order."""

from pyspark.sql import DataFrame, SparkSession

from tidewake.jobs.gold import upsert_gold
from tidewake.jobs.retention import erase_from_gold
from tidewake.operators.versions import newest_versions, replace_by_key
from tidewake.plans import sql
from tidewake.plans.customers import CUSTOMER_KEY_LINEAGE_SQL
from tidewake.session import new_scratch_path
from tidewake.sources.csv import export_csv, read_csv
from tidewake.sources.dataset import WAREHOUSE_SCHEMA, Dataset

# Warehouse columns that are constant across all rows of an order version.
ORDER_LEVEL_COLUMNS = (
    "order_date",
    "order_total_amount",
    "customer_name",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_registration_date",
)


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full warehouse table to CSV and read it back. The round trip is lossless."""
    path = new_scratch_path(spark, "export")
    export_csv(Dataset(spark, data_dir).read("warehouse_rows"), path)
    return read_csv(spark, path, WAREHOUSE_SCHEMA)


WAREHOUSE_ROWS_SQL = "SELECT * FROM warehouse_rows"


def warehouse_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of each order's latest version."""
    return newest_versions(
        Dataset(spark, data_dir).read("warehouse_rows"), "order_id", "updated_at"
    )


WAREHOUSE_NEWEST_VERSIONS_SQL = """
    SELECT * FROM warehouse_rows QUALIFY rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1
"""


def warehouse_replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per order with its latest order and customer data, emulating a replace-by-key table."""
    warehouse_df = Dataset(spark, data_dir).read("warehouse_rows")
    return replace_by_key(warehouse_df, "order_id", "updated_at", ORDER_LEVEL_COLUMNS)


WAREHOUSE_REPLACE_BY_KEY_SQL = f"""
    SELECT order_id, {", ".join(ORDER_LEVEL_COLUMNS)}, updated_at,
        dense_rank() OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST) AS versions,
        count(*) OVER (PARTITION BY order_id) AS source_rows
    FROM warehouse_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ("updated_at", *ORDER_LEVEL_COLUMNS))}
    )
"""


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the warehouse table: fully replace changed orders, insert new ones and remove deleted ones."""
    data = Dataset(spark, data_dir)
    target = data.scratch_table("warehouse")
    upsert_gold(data.read("warehouse_rows"), data.logs(), target)
    return target.read()


WAREHOUSE_UPSERT_SQL = f"""
    SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM warehouse_rows w
    WHERE NOT EXISTS (SELECT 1 FROM bronze_orders WHERE {sql.event_id("orders")} = w.order_id)
    UNION ALL SELECT * FROM {sql.gold_orders_query(sql.live)}
"""


def warehouse_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the warehouse table with deleted customers' personal data (PII) erased."""
    data = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "erased")
    return erase_from_gold(
        data.read("warehouse_rows"), data.log("customers"), data.log("orders"), target
    )


def _matches_customers(customers: str) -> str:
    return f"""EXISTS (
        FROM images i JOIN {customers} USING (customer_id)
        WHERE lower(trim(i.customer_name, ' ')) = lower(trim(w.customer_name, ' '))
            AND registration_date IS NOT DISTINCT FROM customer_registration_date
            AND (registration_date IS NOT NULL
                OR lower(trim(city, ' ')) IS NOT DISTINCT FROM lower(trim(customer_city, ' ')))
    )"""


_UNLESS_ERASED = ", ".join(
    f"CASE WHEN signs < 2 THEN {name} END AS {name}"
    for name in ORDER_LEVEL_COLUMNS
    if name.startswith("customer_")
)

WAREHOUSE_ERASURE_SQL = f"""
    WITH living AS (
        SELECT customer_id FROM {sql.live("customers")}
        UNION SELECT customer_id FROM ({CUSTOMER_KEY_LINEAGE_SQL})
        WHERE final_id IN (SELECT customer_id FROM {sql.live("customers")})
    ),
    deleted AS (SELECT {sql.event_id("customers")} AS customer_id FROM bronze_customers EXCEPT FROM living),
    images AS (SELECT before.* FROM bronze_customers UNION SELECT after.* FROM bronze_customers),
    owners AS (SELECT before.* FROM bronze_orders UNION SELECT after.* FROM bronze_orders),
    judged AS (
        SELECT *, CAST({_matches_customers("deleted")} AS INT) + CAST(NOT {_matches_customers("living")} AS INT)
            + CAST(EXISTS (FROM owners o JOIN deleted USING (customer_id) WHERE o.order_id = w.order_id) AS INT)
            AS signs
        FROM warehouse_rows w
    )
    SELECT * EXCLUDE (signs) REPLACE ({_UNLESS_ERASED}) FROM judged
"""
