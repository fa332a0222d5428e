"""Dashboard reports. Each order and item is counted once, regardless of join fan-out in the gold table."""

from pyspark.sql import DataFrame, SparkSession

from tidewake.analytics import reports
from tidewake.plans import sql
from tidewake.sources.dataset import Dataset

_ORDER_MONTH = sql.month("order_date")
_REVENUE = sql.total("total_amount")


def report_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, customers, revenue and average order value by month, with a grand total."""
    return reports.executive_overview(
        Dataset(spark, data_dir).silver("orders", "items")
    )


_EXECUTIVE_MEASURES = f"""
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, {_REVENUE} AS revenue,
    avg(total_amount) AS avg_order_value
"""

REPORT_EXECUTIVE_SQL = f"""
    SELECT {_ORDER_MONTH} AS order_month, false AS is_total, {_EXECUTIVE_MEASURES} FROM {sql.GOLD_ORDERS} GROUP BY 1
    UNION ALL SELECT NULL, true, {_EXECUTIVE_MEASURES} FROM {sql.GOLD_ORDERS}
"""


def report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per product, flagging the top ten by revenue in each category."""
    return reports.product_analytics(Dataset(spark, data_dir).silver("orders", "items"))


REPORT_PRODUCTS_SQL = f"""
    SELECT category AS item_category, item_name, count(*) AS lines_sold, count(DISTINCT order_id) AS order_count,
        {sql.total("price")} AS revenue, avg(price) AS avg_price,
        row_number() OVER (PARTITION BY category ORDER BY revenue DESC, item_name NULLS LAST) AS category_rank,
        category_rank <= 10 AS is_best_seller
    FROM {sql.GOLD_ITEMS} GROUP BY category, item_name
"""


def report_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customers, orders and revenue by country, state and city, with subtotals."""
    return reports.customer_geography(
        Dataset(spark, data_dir).silver("orders", "items", "customers")
    )


REPORT_GEOGRAPHY_SQL = f"""
    SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
            ELSE 'total' END AS geo_level,
        country, state, city, count(DISTINCT o.customer_id) AS customer_count, count(*) AS order_count,
        {_REVENUE} AS revenue
    FROM {sql.GOLD_ORDERS} o LEFT JOIN {sql.silver("customers")} c ON c.customer_id = o.customer_id
    GROUP BY ROLLUP (country, state, city)
"""


def report_payment_shipping_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly usage of each payment and shipping method."""
    return reports.payment_and_shipping_mix(
        Dataset(spark, data_dir).silver("orders", "items", "payments", "shippings")
    )


REPORT_PAYMENT_SHIPPING_MIX_SQL = f"""
    WITH used AS (
        SELECT order_id, 'payment' AS kind, payment_method AS method, payment_amount FROM {sql.silver("payments")}
        UNION ALL SELECT order_id, 'shipping', shipping_method, NULL FROM {sql.silver("shippings")}
    )
    SELECT {_ORDER_MONTH} AS order_month, kind, method, count(*) AS uses, count(DISTINCT order_id) AS order_count,
        CASE WHEN kind = 'payment' THEN {sql.total("payment_amount")} END AS amount,
        count(*) / sum(count(*)) OVER (PARTITION BY order_month, kind) AS use_share
    FROM used JOIN {sql.GOLD_ORDERS} USING (order_id) GROUP BY order_month, kind, method
"""


def report_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue over a date spine, with rolling 7-day, month-to-date and week-over-week metrics."""
    return reports.daily_trend(Dataset(spark, data_dir).silver("orders", "items"))


REPORT_DAILY_TREND_SQL = f"""
    WITH o AS {sql.GOLD_ORDERS},
    calendar AS (
        SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
        FROM o
    ),
    days AS (
        SELECT order_date, count(order_id) AS order_count, {_REVENUE} AS revenue
        FROM calendar LEFT JOIN o USING (order_date) GROUP BY order_date
    )
    SELECT *, CAST(sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS DECIMAL(22,2)) AS revenue_7d,
        CAST(sum(revenue) OVER (PARTITION BY {_ORDER_MONTH} ORDER BY order_date) AS DECIMAL(22,2)) AS revenue_mtd,
        CAST(revenue - lag(revenue, 7) OVER (ORDER BY order_date) AS DECIMAL(22,2)) AS week_change
    FROM days
"""


def report_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention and revenue by monthly registration cohort."""
    return reports.cohorts(
        Dataset(spark, data_dir).silver("orders", "items", "customers")
    )


REPORT_COHORTS_SQL = f"""
    WITH members AS (
        SELECT customer_id, {sql.month("registration_date")} AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM {sql.silver("customers")} WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL
    )
    SELECT cohort_month, CAST(date_diff('month', cohort_month, {_ORDER_MONTH}) AS INT) AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, {_REVENUE} AS revenue,
        active_customers / cohort_size AS retention
    FROM {sql.GOLD_ORDERS} JOIN members USING (customer_id)
    WHERE order_date IS NOT NULL GROUP BY cohort_month, months_since, cohort_size
"""


def report_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned customers per month."""
    return reports.customer_growth(Dataset(spark, data_dir).silver("orders", "items"))


REPORT_CUSTOMER_GROWTH_SQL = f"""
    WITH active AS (
        SELECT DISTINCT customer_id, {_ORDER_MONTH} AS order_month,
            min(order_month) OVER (PARTITION BY customer_id) AS first_month
        FROM {sql.GOLD_ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    ),
    months AS (
        SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS order_month
        FROM (SELECT min(order_month) AS first, max(order_month) AS last FROM active)
    )
    SELECT m.order_month, count(a.customer_id) AS active_customers,
        count(*) FILTER (a.order_month = a.first_month) AS new_customers, count(b.customer_id) AS retained_customers,
        active_customers - new_customers - retained_customers AS returning_customers,
        (SELECT count(*) FROM active c WHERE c.order_month + INTERVAL 1 MONTH = m.order_month) - count(b.customer_id)
            AS lost_customers
    FROM months m
    LEFT JOIN active a ON a.order_month = m.order_month
    LEFT JOIN active b ON b.customer_id = a.customer_id AND b.order_month + INTERVAL 1 MONTH = a.order_month
    GROUP BY m.order_month
"""


def report_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime revenue."""
    return reports.customer_value(Dataset(spark, data_dir).silver("orders", "items"))


REPORT_CUSTOMER_VALUE_SQL = f"""
    WITH o AS {sql.GOLD_ORDERS},
    buyers AS (
        SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_date,
            max(order_date) AS last_order_date,
            CAST((SELECT max(order_date) FROM o) - max(order_date) AS INT) AS recency_days, {_REVENUE} AS revenue
        FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    SELECT *, row_number() OVER by_value AS value_rank,
        CAST(10 * (value_rank - 1) // count(*) OVER () + 1 AS INT) AS value_decile,
        CAST(sum(revenue) OVER by_value AS DECIMAL(22,2)) AS cumulative_revenue
    FROM buyers WINDOW by_value AS (ORDER BY revenue DESC, customer_id)
"""


def report_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs bought together in at least three orders, with confidence and lift."""
    return reports.product_pairs(Dataset(spark, data_dir).silver("orders", "items"))


REPORT_PRODUCT_PAIRS_SQL = f"""
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY item_name) AS baskets
        FROM (SELECT DISTINCT order_id, item_name FROM {sql.GOLD_ITEMS} WHERE item_name IS NOT NULL)
    )
    SELECT a.item_name AS product_a, b.item_name AS product_b, count(*) AS pair_orders, a.baskets AS orders_a,
        b.baskets AS orders_b, count(*) / a.baskets AS confidence,
        count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.item_name < b.item_name
    GROUP BY product_a, product_b, orders_a, orders_b HAVING count(*) >= 3
"""


def report_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead times from order creation to payment and shipping, by month."""
    return reports.fulfilment_times(
        Dataset(spark, data_dir).logs("orders", "payments", "shippings")
    )


def _first_insert_sql(table: str) -> str:
    return f"""(
        SELECT after.order_id, min(source.ts_ms) AS ms FROM bronze_{table}
        WHERE op = 'c' AND after.order_id IS NOT NULL AND source.ts_ms IS NOT NULL GROUP BY 1
    )"""


def _wait_percentile_sql(step: str, percentile: int) -> str:
    sorted_durations = f"list_sort(list({step}.ms - placed.ms), 'ASC', 'NULLS LAST')"
    return f"{sorted_durations}[(count({step}.ms) * {percentile} + 99) // 100] AS {step}_p{percentile}_ms"


REPORT_FULFILMENT_TIMES_SQL = f"""
    SELECT {sql.month("epoch_ms(placed.ms)")} AS placed_month, count(*) AS order_count, count(pay.ms) AS paid_orders,
        count(ship.ms) AS shipped_orders, {_wait_percentile_sql("pay", 50)}, {_wait_percentile_sql("pay", 90)}, {_wait_percentile_sql("ship", 50)},
        {_wait_percentile_sql("ship", 90)}
    FROM {_first_insert_sql("orders")} placed
    LEFT JOIN {_first_insert_sql("payments")} pay USING (order_id)
    LEFT JOIN {_first_insert_sql("shippings")} ship USING (order_id)
    GROUP BY placed_month
"""


def report_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day backlog of new orders awaiting payment or shipping."""
    return reports.order_backlog(
        Dataset(spark, data_dir).logs("orders", "payments", "shippings")
    )


def _backlog_sql(step: str, table: str) -> str:
    return f"""
        SELECT '{step}' AS step, CAST(epoch_ms(placed.ms) AS DATE) AS placed_on,
            CASE WHEN least(done.ms, deleted.ms) IS NOT NULL
                THEN CAST(epoch_ms(greatest(placed.ms, least(done.ms, deleted.ms))) AS DATE) END AS left_on,
            (done.ms = least(done.ms, deleted.ms)) IS TRUE AS is_done
        FROM {_first_insert_sql("orders")} placed
        LEFT JOIN {_first_insert_sql(table)} done USING (order_id) LEFT JOIN deleted USING (order_id)
    """


REPORT_ORDER_BACKLOG_SQL = f"""
    WITH deleted AS (
        SELECT before.order_id, coalesce(source.ts_ms, {sql.epoch_millis("kafka_ts")}) AS ms FROM bronze_orders
        QUALIFY row_number() OVER (PARTITION BY {sql.event_id("orders")} ORDER BY {sql.NEWEST_FIRST}) = 1
            AND after IS NULL
    ),
    queues AS ({_backlog_sql("pay", "payments")} UNION ALL {_backlog_sql("ship", "shippings")}),
    days AS (
        SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT min(placed_on) AS first, max(greatest(placed_on, left_on)) AS last FROM queues)
    )
    SELECT step, day, count(*) FILTER (placed_on = day) AS orders_placed,
        count(*) FILTER (left_on = day AND is_done) AS orders_done,
        count(*) FILTER (left_on = day AND NOT is_done) AS orders_cancelled,
        count(*) FILTER (left_on IS NULL OR left_on > day) AS backlog
    FROM days JOIN queues ON placed_on <= day GROUP BY step, day
"""


def report_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue as of each month-end close, with restatements caused by later changes."""
    return reports.revenue_restatement(Dataset(spark, data_dir).log("orders"))


REPORT_REVENUE_RESTATEMENT_SQL = f"""
    WITH events AS (SELECT *, {sql.month(sql.utc_date("kafka_ts"))} AS arrival_month FROM bronze_orders),
    closes AS (
        SELECT arrival_month AS close_month, lead(arrival_month) OVER (ORDER BY arrival_month) AS following
        FROM (SELECT DISTINCT arrival_month FROM events)
    ),
    states AS (
        SELECT close_month, following, after.* FROM closes JOIN events ON arrival_month <= close_month
        QUALIFY after IS NOT NULL
            AND row_number() OVER (PARTITION BY close_month, {sql.event_id("orders")} ORDER BY {sql.NEWEST_FIRST}) = 1
    ),
    signed AS (
        SELECT close_month, order_date, total_amount, 1 AS sign FROM states
        UNION ALL SELECT following, order_date, total_amount, -1 FROM states WHERE following IS NOT NULL
    )
    SELECT close_month, {_ORDER_MONTH} AS order_month, count(*) FILTER (sign = 1) AS order_count,
        {sql.total("CASE WHEN sign = 1 THEN total_amount END")} AS revenue,
        {sql.total("sign * total_amount")} AS revenue_change
    FROM signed GROUP BY close_month, order_month
"""
