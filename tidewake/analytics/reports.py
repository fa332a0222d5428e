"""Reporting tables for the sales, product and customer dashboards.

Reports cover the orders in gold, that is, those with at least one item. They read from silver because the join
fan-out in gold repeats each amount for every combination of an order's items, payments and shipments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    grouping,
    grouping_id,
    isnull,
    lag,
    lead,
    least,
    lit,
    month,
    sequence,
    try_divide,
    unix_millis,
    when,
    year,
)

from tidewake.functions.amounts import cast_to_total_type, total
from tidewake.functions.columns import parse_expressions
from tidewake.functions.events import get_ordering_columns, last_where
from tidewake.functions.instants import (
    from_epoch_ms,
    truncate_to_month,
    utc_day,
    utc_month,
)
from tidewake.operators.baskets import frequent_pairs
from tidewake.operators.joins import lookup_join
from tidewake.operators.ordered import order_within, row_number, running_sum
from tidewake.operators.star import Silver, orders_with_items
from tidewake.operators.state import (
    inserts_with_commit_time,
    with_key_columns,
    states_by_period,
)
from tidewake.operators.tables import Tables, null_row, union_all, with_null_row
from tidewake.session import materialize, materialize_with_metrics


def executive_overview(silver: Silver) -> DataFrame:
    """Aggregate orders, customers, revenue and average order value by month, with a grand total row."""
    orders = orders_with_items(silver).select(
        _order_month(), "order_id", "customer_id", "total_amount"
    )
    return (
        with_null_row(orders)
        .rollup("order_month")
        .agg(
            (grouping("order_month") == 1).alias("is_total"),
            count("order_id").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            total("total_amount").alias("revenue"),
            try_divide(
                F.sum("total_amount").cast("double"), count("total_amount")
            ).alias("avg_order_value"),
        )
        .where("is_total OR order_count > 0")
    )


def product_analytics(silver: Silver, top_n: int = 10) -> DataFrame:
    """Compute line items sold, revenue and average price per product, ranked by revenue within its category."""
    products = (
        _get_sold_items(silver, "category", "item_name", "price")
        .groupBy(col("category").alias("item_category"), "item_name")
        .agg(
            count("*").alias("lines_sold"),
            count_distinct("order_id").alias("order_count"),
            total("price").alias("revenue"),
            try_divide(F.sum("price").cast("double"), count("price")).alias(
                "avg_price"
            ),
        )
    )
    sort_keys = [-col("revenue"), isnull("item_name"), "item_name"]
    ranking = order_within(
        materialize(products, "products"), "item_category", sort_keys
    )
    return ranking.scan(category_rank=row_number()).rows.withColumn(
        "is_best_seller", col("category_rank") <= top_n
    )


def customer_geography(silver: Silver) -> DataFrame:
    """Aggregate customers, orders and revenue by city, with subtotals by state and country and a grand total."""
    geo_columns = ["country", "state", "city"]
    # Pre-aggregate to one row per customer to avoid a skewed join and a distinct count.
    customer_totals = (
        orders_with_items(silver).groupBy("customer_id").agg(*_order_aggregates())
    )
    with_geography = customer_totals.join(
        silver["customers"].select("customer_id", *geo_columns), "customer_id", "left"
    )
    return (
        with_null_row(with_geography)
        .rollup(*geo_columns)
        .agg(
            lit(["city", "state", "country", "total"])[bit_count(grouping_id())].alias(
                "geo_level"
            ),
            count("customer_id").alias("customer_count"),
            coalesce(F.sum("orders"), lit(0)).alias("order_count"),
            total("amount").alias("revenue"),
        )
        .where("geo_level = 'total' OR order_count > 0")
        .select("geo_level", *geo_columns, "customer_count", "order_count", "revenue")
    )


def payment_and_shipping_mix(silver: Silver) -> DataFrame:
    """Compute the monthly usage of each payment and shipping method, and its share within its ``kind``."""
    method_usage = [
        silver["payments"].selectExpr(
            "order_id",
            "'payment' AS kind",
            "payment_method AS method",
            "payment_amount",
        ),
        silver["shippings"].selectExpr(
            "order_id", "'shipping' AS kind", "shipping_method AS method"
        ),
    ]
    return (
        union_all(method_usage)
        .groupBy("order_id", "kind", "method")
        .agg(count("*").alias("uses"), F.sum("payment_amount").alias("amount"))
        .join(orders_with_items(silver).select("order_id", _order_month()), "order_id")
        .groupBy("order_month", "kind", "method")
        .agg(
            F.sum("uses").alias("uses"),
            count("*").alias("order_count"),
            when(col("kind") == "payment", total("amount")).alias("amount"),
        )
        .withColumn(
            "use_share",
            col("uses") / F.sum("uses").over(Window.partitionBy("order_month", "kind")),
        )
    )


def daily_trend(silver: Silver) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue and week-over-week change, from first order to last."""
    daily_totals = (
        orders_with_items(silver)
        .dropna(subset="order_date")
        .groupBy("order_date")
        .agg(*_order_aggregates())
    )
    daily_totals, *bounds = materialize_with_metrics(
        daily_totals, "days", F.min("order_date"), F.max("order_date")
    )
    first_date, last_date = (lit(bound).cast("date") for bound in bounds)
    calendar = null_row(daily_totals.sparkSession, "day DATE").select(
        explode(sequence(first_date, last_date)).alias("day")
    )
    # Explode each day's amount to the dates whose lookback includes it, to avoid an unpartitioned window.
    exploded = daily_totals.withColumn("age", explode(lit(list(range(8))))).withColumn(
        "day", date_add("order_date", "age")
    )
    lag_days, day = col("age"), col("day")
    return (
        union_all([exploded, calendar])
        .where(day <= last_date)
        .groupBy(day)
        .agg(
            F.sum(when(lag_days == 0, col("orders")).otherwise(0)).alias("order_count"),
            total(when(lag_days == 0, col("amount"))).alias("revenue"),
            total(when(lag_days < 7, col("amount"))).alias("revenue_7d"),
            total(when(lag_days == 7, col("amount"))).alias("week_ago"),
        )
        .select(
            day.alias("order_date"),
            "order_count",
            "revenue",
            "revenue_7d",
            cast_to_total_type(
                F.sum("revenue").over(
                    Window.partitionBy(truncate_to_month(day)).orderBy(day)
                )
            ).alias("revenue_mtd"),
            when(
                datediff(day, first_date) >= 7,
                cast_to_total_type(col("revenue") - col("week_ago")),
            ).alias("week_change"),
        )
    )


def cohorts(silver: Silver) -> DataFrame:
    """Compute activity, revenue and retention for each monthly registration cohort, by months since registration."""
    customer_cohorts = (
        silver["customers"]
        .select(
            "customer_id", truncate_to_month("registration_date").alias("cohort_month")
        )
        .dropna()
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since = (_month_number("order_month") - _month_number("cohort_month")).alias(
        "months_since"
    )
    return (
        orders_with_items(silver)
        .dropna(subset="order_date")
        .groupBy("customer_id", _order_month())
        .agg(*_order_aggregates())
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            total("amount").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "order_count",
            "revenue",
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def customer_growth(silver: Silver) -> DataFrame:
    """Count new, retained and returning customers per month, and those who churned since the previous month.

    A customer is new in their first order month, retained if they also ordered the month before, and otherwise returning.
    Every month from the first order to the last has a row, including months with no orders.
    """
    customer_months = (
        orders_with_items(silver)
        .select("customer_id", _order_month())
        .dropna()
        .distinct()
    )
    # The window stays small: after deduplication, each customer has one row per month regardless of order count.
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    adjacent_months = {
        "earlier": lag("order_month").over(customer_window),
        "later": lead("order_month").over(customer_window),
    }
    transitions_expr = """
        stack(2,
            order_month,
            CASE WHEN earlier IS NULL THEN 'new' WHEN earlier = add_months(order_month, -1) THEN 'retained'
                ELSE 'returning' END,
            add_months(order_month, 1),
            CASE WHEN later IS DISTINCT FROM add_months(order_month, 1) THEN 'lost' END
        ) AS (order_month, move)
    """
    counts = [
        f"count_if(move = '{status}') AS {status}_customers"
        for status in ("new", "retained", "returning", "lost")
    ]
    monthly_counts = (
        customer_months.withColumns(adjacent_months)
        .selectExpr(transitions_expr)
        .groupBy("order_month")
        .agg(
            *parse_expressions("count_if(move != 'lost') AS active_customers", *counts)
        )
    )
    # Exclude the month after the last order: it hasn't happened yet, so it has no churn.
    return _fill_missing_periods(
        monthly_counts, [], "order_month", "MONTH", counted=col("active_customers") > 0
    )


def customer_value(silver: Silver) -> DataFrame:
    """Rank all customers with orders by lifetime revenue, with recency, decile and cumulative revenue."""
    customer_totals = (
        orders_with_items(silver)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            total("total_amount").alias("revenue"),
        )
    )
    customer_totals, customer_count, latest_order_date = materialize_with_metrics(
        customer_totals, "buyers", count("customer_id"), F.max("last_order_date")
    )
    ranking = order_within(
        customer_totals.dropna(subset="customer_id"),
        [],
        [-col("revenue"), "customer_id"],
    )
    return ranking.scan(
        value_rank=row_number(), cumulative=running_sum("revenue")
    ).rows.select(
        "customer_id",
        "order_count",
        "first_order_date",
        "last_order_date",
        datediff(lit(latest_order_date), "last_order_date").alias("recency_days"),
        "revenue",
        "value_rank",
        expr(f"int(10 * (value_rank - 1) DIV {customer_count} + 1)").alias(
            "value_decile"
        ),
        cast_to_total_type("cumulative").alias("cumulative_revenue"),
    )


def product_pairs(silver: Silver, min_orders: int = 3) -> DataFrame:
    """Return product pairs bought together in at least ``min_orders`` orders, with confidence and lift."""
    return frequent_pairs(
        _get_sold_items(silver, "item_name").dropna().toDF("basket", "product"),
        min_orders,
    ).selectExpr(
        "product_a",
        "product_b",
        "together AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "together / baskets_a AS confidence",
        "double(together) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def fulfilment_times(logs: Tables) -> DataFrame:
    """Compute the exact median and 90th percentile lead time from order placement to first payment and shipment."""
    group_keys = ["placed_month", "step"]
    lead_times = (
        _get_order_milestones(logs)
        .select(
            utc_month(from_epoch_ms("placed")).alias("placed_month"),
            "step",
            expr("done - placed AS wait"),
        )
        .groupBy(*group_keys, "wait")
        .agg(count("*").alias("orders"), count("wait").alias("waits"))
    )
    lead_times = materialize(lead_times, "waits")
    # Small enough to broadcast: two rows per calendar month.
    group_sizes = broadcast(
        lead_times.groupBy(*group_keys).agg(F.sum("waits").alias("all_waits"))
    )
    ranked = (
        order_within(lead_times, group_keys, ["wait"])
        .scan(reached=running_sum("waits"))
        .rows.join(group_sizes, group_keys)
    )
    percentiles = [
        f"min(wait) FILTER (WHERE step = '{step}' AND reached * 100 >= all_waits * {percent}) AS {step}_p{percent}_ms"
        for step in ("pay", "ship")
        for percent in (50, 90)
    ]
    return ranked.groupBy("placed_month").agg(
        expr("sum(orders) FILTER (WHERE step = 'pay') AS order_count"),
        expr("sum(waits) FILTER (WHERE step = 'pay') AS paid_orders"),
        expr("sum(waits) FILTER (WHERE step = 'ship') AS shipped_orders"),
        *map(expr, percentiles),
    )


def order_backlog(logs: Tables) -> DataFrame:
    """Count the new orders still pending each ``step`` (``pay`` or ``ship``) at the end of each day.

    Each step has a row for every day from the first order to the last status change. An order whose final event is a
    delete leaves the backlog as cancelled when the delete is committed, unless the step was already complete.
    """
    events = logs["orders"]
    deleted_ms = when(
        isnull("after"), coalesce("source.ts_ms", unix_millis("kafka_ts"))
    )
    final_deleted_ms = last_where(deleted_ms, get_ordering_columns(events)).alias(
        "deleted"
    )
    deletion_times = (
        with_key_columns(events, "order_id").groupBy("order_id").agg(final_deleted_ms)
    )
    transitions_expr = """
        stack(2,
            placed, 'placed',
            if(least(done, deleted) < placed, placed, least(done, deleted)),
            if(done = least(done, deleted), 'done', 'cancelled')
        ) AS (time_ms, move)
    """
    daily_counts = (
        _get_order_milestones(logs)
        .join(deletion_times, "order_id", "left")
        .selectExpr("step", transitions_expr)
        .dropna(subset="time_ms")
        .groupBy("step", utc_day(from_epoch_ms("time_ms")).alias("day"))
        .agg(
            *[
                expr(f"count_if(move = '{status}') AS orders_{status}")
                for status in ("placed", "done", "cancelled")
            ]
        )
    )
    # Each window partition has only one row per day.
    backlog = expr(
        "sum(orders_placed - orders_done - orders_cancelled) OVER (PARTITION BY step ORDER BY day)"
    )
    return _fill_missing_periods(daily_counts, ["step"], "day", "DAY").withColumn(
        "backlog", backlog
    )


def revenue_restatement(order_events: DataFrame) -> DataFrame:
    """Compute each month's revenue as of every month-end close with new events, and its change since the prior close."""
    close_months = [
        row[0]
        for row in order_events.select(utc_month("kafka_ts")).distinct().collect()
    ]
    close_month = col("close_month")
    valid_from = col("since")
    valid_to = col("until")
    amount = col("amount")
    # Each order version also gets a row at the close in which it expires, to reverse its amount.
    is_expired = close_month.eqNullSafe(valid_to)
    return (
        states_by_period(order_events, "order_id", utc_month("kafka_ts"))
        .select("after.*", valid_from, valid_to)
        .groupBy(_order_month(), valid_from, valid_to)
        .agg(*_order_aggregates())
        .withColumn("close_month", explode(lit(close_months).cast("array<date>")))
        .where(close_month.between(valid_from, coalesce(valid_to, close_month)))
        .groupBy(close_month, "order_month")
        .agg(
            F.sum(when(is_expired, 0).otherwise(col("orders"))).alias("order_count"),
            total(when(~is_expired, amount)).alias("revenue"),
            total(
                when(is_expired, -amount).when(close_month == valid_from, amount)
            ).alias("revenue_change"),
        )
    )


def _get_order_milestones(logs: Tables) -> DataFrame:
    """Return the ``placed`` and first ``done`` commit times for each new order and ``step`` (``pay`` or ``ship``)."""
    steps = {"orders": "placed", "payments": "pay", "shippings": "ship"}
    return (
        union_all(
            inserts_with_commit_time(logs[table], step).select("order_id", step)
            for table, step in steps.items()
        )
        .groupBy("order_id")
        .agg(*[F.min(step).alias(step) for step in steps.values()])
        .dropna(subset=["order_id", "placed"])
        .unpivot(["order_id", "placed"], ["pay", "ship"], "step", "done")
    )


def _fill_missing_periods(
    counts: DataFrame,
    keys: list[str],
    period: str,
    unit: str,
    counted: Column | bool = True,
) -> DataFrame:
    """Fill each key's missing periods with zero counts, up to the last period in which ``counted`` is true."""
    # The window input is small: one row per key and period.
    interval = expr(f"INTERVAL 1 {unit}")
    last_period = F.max(when(lit(counted), col(period))).over(Window.partitionBy())
    range_end = least(
        (lead(period).over(Window.partitionBy(*keys).orderBy(period)) - interval).cast(
            "date"
        ),
        last_period,
    )
    ranges = counts.withColumn("_until", range_end).where(col(period) <= col("_until"))
    filled = ranges.withColumn("_period", explode(sequence(period, "_until", interval)))
    is_original_period = col("_period") == col(period)
    measures = [
        when(is_original_period, col(name)).otherwise(0).alias(name)
        for name in counts.drop(*keys, period).columns
    ]
    return filled.select(*keys, col("_period").alias(period), *measures)


def _get_sold_items(silver: Silver, *columns: str) -> DataFrame:
    """Return ``order_id`` and the given columns, with one row per item that appears in gold."""
    items = silver["items"].select("order_id", *columns)
    orders = silver["orders"].select("order_id")
    return lookup_join(
        items, orders, "order_id", "semi", sample_from=silver.sample_of("items")
    )


def _order_aggregates() -> list[Column]:
    return [count("*").alias("orders"), F.sum("total_amount").alias("amount")]


def _order_month() -> Column:
    return truncate_to_month("order_date").alias("order_month")


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)
