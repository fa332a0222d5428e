"""Plans that build the gold order table and load it into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tidewake.functions.events import arrived_before
from tidewake.functions.instants import to_epoch_ms, utc
from tidewake.jobs.dimensional import SOURCE_TABLES, StarSchema
from tidewake.jobs.gold import (
    load_gold,
    nightly_refresh,
    read_high_water_mark,
    rebuild_gold,
)
from tidewake.operators.allocation import item_facts
from tidewake.operators.change_feed import gold_changes
from tidewake.operators.star import Silver, build_gold, build_gold_as_of, order_summary
from tidewake.operators.tables import from_records
from tidewake.plans import sql
from tidewake.session import materialize, new_scratch_path
from tidewake.shop import TABLES
from tidewake.sources.dataset import Dataset
from tidewake.sources.lake import Lake
from tidewake.sources.warehouse import FolderWarehouse
from tidewake.streaming.ingest import ingest_tables

FIRST_LOAD = utc("2024-06-01 01:00")
NIGHTS = (utc("2024-08-30 01:00"), utc("2024-08-31 01:00"), None)
PAST_INSTANT = utc("2024-06-15")
LAST_GOLD_SYNC = utc("2024-08-01")


def gold_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold order table from the five CDC logs in a single Spark plan, with no intermediate writes."""
    return build_gold(Dataset(spark, data_dir).silver())


GOLD_ORDER_LINES_SQL = f"SELECT * FROM {sql.gold_orders_query(sql.silver)}"


def gold_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load from persisted silver tables into a new warehouse and return its rows."""
    lake = Dataset(spark, data_dir).scratch_lake()
    nightly_refresh(lake, _get_warehouse(lake))
    return _get_warehouse(lake).read()


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows after a June 2024 full load, an incremental load of later events and a no-op load."""
    lake = Dataset(spark, data_dir).scratch_lake()
    warehouse = _get_warehouse(lake)
    nightly_refresh(lake, warehouse, until=FIRST_LOAD)
    nightly_refresh(lake, warehouse)
    load_gold(lake, warehouse)
    return warehouse.read()


def _incremental_loads_sql(*event_filters: str) -> str:
    """Build the ``mark<n>``, ``load<n>`` and ``target<n>`` CTEs for successive loads, one per event filter."""
    ctes = [f"target0 AS (SELECT * FROM {sql.gold_orders_query(sql.silver, 'false')})"]
    for run, event_filter in enumerate(event_filters, 1):
        ctes += [
            f"mark{run} AS (SELECT max(updated_at) AS mark FROM target{run - 1})",
            f"""load{run} AS MATERIALIZED (
                SELECT g.* FROM {sql.gold_orders_query(sql.silver, event_filter)} g JOIN mark{run} ON mark IS NULL OR updated_at > mark
            )""",
            f"target{run} AS MATERIALIZED (SELECT * FROM target{run - 1} UNION ALL SELECT * FROM load{run})",
        ]
    return f"WITH {', '.join(ctes)}"


GOLD_INCREMENTAL_LOAD_SQL = f"{_incremental_loads_sql(sql.arrived_before(FIRST_LOAD), 'true', 'true')} SELECT * FROM target3"


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh for the last nights of August 2024 and return metrics for each run."""
    lake = Dataset(spark, data_dir).scratch_lake()
    warehouse = _get_warehouse(lake)
    runs = []
    target_rows = 0
    for run, until in enumerate(NIGHTS, 1):
        result = nightly_refresh(lake, warehouse, until)
        load = result.load
        silver_rows = sum(table.rows_written for table in result.tables)
        target_rows += load.rows_appended
        counts = load.new_orders, load.rows_appended, target_rows
        high_water_mark = warehouse.high_water_mark(
            read_high_water_mark(lake, warehouse)
        )
        runs.append(
            (run, load.outcome, silver_rows, load.mark, *counts, high_water_mark)
        )
    schema = (
        "run INT, outcome STRING, silver_rows BIGINT, mark_before TIMESTAMP, new_orders BIGINT, rows_appended BIGINT, "
        "target_rows BIGINT, mark_after TIMESTAMP"
    )
    return from_records(spark, runs, schema)


_NIGHTLY_EVENTS = [sql.arrived_before(until) if until else "true" for until in NIGHTS]

SCHEDULED_REFRESH_SQL = _incremental_loads_sql(*_NIGHTLY_EVENTS) + " UNION ALL ".join(
    f"""
    SELECT {run} AS run,
        CASE WHEN mark IS NULL THEN 'full' WHEN new_orders = 0 THEN 'nothing_new' ELSE 'increment' END AS outcome,
        {" + ".join(f"(SELECT count(*) FROM {sql.silver(table, event_filter)})" for table in TABLES)} AS silver_rows,
        mark AS mark_before, new_orders, (SELECT count(*) FROM load{run}) AS rows_appended,
        (SELECT count(*) FROM target{run}) AS target_rows, (SELECT max(updated_at) FROM target{run}) AS mark_after
    FROM (
        SELECT mark,
            (SELECT count(*) FROM {sql.silver("orders", event_filter)} WHERE mark IS NULL OR updated_at > mark) AS new_orders
        FROM mark{run}
    )
    """ for run, event_filter in enumerate(_NIGHTLY_EVENTS, 1)
)


def topics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: append pending messages to the CDC logs, refresh silver and load gold."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.scratch_lake()
    ingest_tables(lake, dataset.feed(), dataset.registry(), TABLES)
    nightly_refresh(lake, _get_warehouse(lake))
    return _get_warehouse(lake).read()


def gold_live_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold order table with deletes applied and key columns included."""
    dataset = Dataset(spark, data_dir)
    target = dataset.scratch_table("gold")
    rebuild_gold(dataset.logs(), target)
    return target.read()


GOLD_LIVE_WITH_KEYS_SQL = f"SELECT * FROM {sql.gold_orders_query(sql.live, keys=True)}"


def gold_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold order table as of mid-June 2024 by source commit time, including late-arriving changes."""
    return build_gold_as_of(Dataset(spark, data_dir).logs(), PAST_INSTANT)


GOLD_AS_OF_SQL = f"SELECT * FROM {sql.gold_orders_query(sql.live, f'source.ts_ms < {to_epoch_ms(PAST_INSTANT)}', keys=True)}"


def gold_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with additive counts and sums from its child tables."""
    return order_summary(Dataset(spark, data_dir).silver())


GOLD_ORDER_SUMMARY_SQL = f"""
    WITH i AS {sql.silver("items")}, p AS {sql.silver("payments")}, s AS {sql.silver("shippings")}
    SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, c.country AS customer_country,
        (SELECT count(*) FROM i WHERE i.order_id = o.order_id) AS item_count,
        (SELECT {sql.total("price")} FROM i WHERE i.order_id = o.order_id) AS items_amount,
        (SELECT count(*) FROM p WHERE p.order_id = o.order_id) AS payment_count,
        (SELECT {sql.total("payment_amount")} FROM p WHERE p.order_id = o.order_id) AS paid_amount,
        (SELECT payment_method FROM p WHERE p.order_id = o.order_id
         ORDER BY payment_amount DESC NULLS LAST, payment_id DESC NULLS LAST LIMIT 1) AS main_payment_method,
        (SELECT count(*) FROM s WHERE s.order_id = o.order_id) AS shipping_count
    FROM {sql.silver("orders")} o LEFT JOIN {sql.silver("customers")} c ON c.customer_id = o.customer_id
"""


def gold_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sold item, allocating order totals and payments so that they reconcile to the cent."""
    silver = Dataset(spark, data_dir).silver("orders", "items", "payments")
    return item_facts(
        Silver({**silver.tables, "items": materialize(silver["items"], "items")})
    )


def _allocation_sql(amount: str) -> str:
    cents = f"CAST(100 * CAST({amount} AS DECIMAL(30,2)) AS HUGEINT)"
    return f"CAST(({cents} * reached // whole - {cents} * (reached - weight) // whole) * 0.01 AS DECIMAL(22,2))"


GOLD_ITEM_FACTS_SQL = f"""
    WITH paid AS (SELECT order_id, sum(payment_amount) AS amount FROM {sql.silver("payments")} GROUP BY order_id),
    weighted AS (
        SELECT *, CAST(100 * CAST(greatest(price, 0) AS DECIMAL(22,2)) AS BIGINT) AS cents,
            CASE WHEN sum(cents) OVER (PARTITION BY order_id) > 0 THEN cents ELSE 1 END AS weight
        FROM {sql.silver("items")}
    ),
    lined_up AS (
        SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY item_id NULLS FIRST) AS reached,
            sum(weight) OVER (PARTITION BY order_id) AS whole
        FROM weighted
    )
    SELECT item_id, order_id, item_name, category, price, customer_id, order_date,
        {_allocation_sql("total_amount")} AS revenue_share, {_allocation_sql("coalesce(paid.amount, 0)")} AS paid_share
    FROM lined_up JOIN {sql.silver("orders")} USING (order_id) LEFT JOIN paid USING (order_id)
"""


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes and inserts needed to update a gold replica last synced on 1 August 2024."""
    return gold_changes(Dataset(spark, data_dir).logs(), arrived_before(LAST_GOLD_SYNC))


GOLD_CHANGE_FEED_SQL = f"""
    WITH old AS {sql.gold_orders_query(sql.live, sql.arrived_before(LAST_GOLD_SYNC), keys=True)},
    new AS {sql.gold_orders_query(sql.live, keys=True)}
    SELECT *, -1 AS sign FROM (FROM old EXCEPT FROM new) UNION ALL SELECT *, 1 FROM (FROM new EXCEPT FROM old)
"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item facts with product and customer dimensions after a June 2024 load and a second load of all events."""
    logs = Dataset(spark, data_dir).logs(*SOURCE_TABLES)
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    star.load(
        Silver.from_logs(
            {
                table: log.where(arrived_before(FIRST_LOAD))
                for table, log in logs.items()
            }
        )
    )
    star.load(Silver.from_logs(logs))
    return star.read()


def _sales_sql(load_number: int, seen: str) -> str:
    return f"""
        SELECT {load_number} AS load, item_id, order_id, order_date, price, item_name, category, customer_id
        FROM {sql.silver("items", seen)} JOIN {sql.silver("orders", seen)} USING (order_id)
    """


STAR_SCHEMA_LOAD_SQL = f"""
    WITH sales AS MATERIALIZED ({_sales_sql(1, sql.arrived_before(FIRST_LOAD))} UNION ALL {_sales_sql(2, "true")}),
    products AS (
        SELECT item_name, category,
            row_number() OVER (ORDER BY min(load), item_name NULLS FIRST, category NULLS FIRST) AS product_key
        FROM sales GROUP BY item_name, category
    ),
    buyers AS (
        SELECT customer_id, row_number() OVER (ORDER BY min(load), customer_id) AS customer_key
        FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    SELECT item_id, order_id, order_date, price AS item_price, product_key, s.item_name, s.category AS item_category,
        coalesce(customer_key, 0) AS customer_key, s.customer_id, customer_name, country AS customer_country,
        c.customer_id IS NULL AS is_placeholder
    FROM sales s
    JOIN products p ON p.item_name IS NOT DISTINCT FROM s.item_name AND p.category IS NOT DISTINCT FROM s.category
    LEFT JOIN buyers b ON b.customer_id = s.customer_id
    LEFT JOIN {sql.silver("customers")} c ON c.customer_id = s.customer_id
    WHERE load = 2
"""


def _get_warehouse(lake: Lake) -> FolderWarehouse:
    return FolderWarehouse(lake.spark, lake.path("warehouse"))
