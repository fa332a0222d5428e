"""Silver and gold audits: referential integrity, amount reconciliation and changes missed by incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tidewake.functions.amounts import TOTAL_TYPE, total
from tidewake.functions.columns import parse_expressions
from tidewake.functions.events import arrived_before
from tidewake.functions.instants import truncate_to_month
from tidewake.operators.joins import lookup_join
from tidewake.operators.star import Silver, with_child_totals
from tidewake.operators.state import compare_states, key_status
from tidewake.operators.tables import Tables, from_records, union_tables, union_all
from tidewake.operators.versions import newest_versions
from tidewake.session import materialize_with_metrics
from tidewake.shop import KEYS, ORDER_CHILDREN, PARENTS

_CHILD_FLAGS = [f"{table}_changed" for table in ORDER_CHILDREN]


def orphans(logs: Tables) -> DataFrame:
    """Find live rows with no live parent. ``reason``: ``null_reference``, ``parent_deleted`` or ``parent_unknown``."""
    live_silver = Silver.from_logs({table: logs[table] for table in PARENTS}, "apply")

    def select_keys(table: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"string({KEYS[table]}) AS row_id", f"{KEYS[PARENTS[table]]} AS parent_id"
        )

    def join_children_to_parent(parent: str) -> DataFrame:
        child_keys, sample = (
            union_tables(
                {table: df for table, df in tables.items() if PARENTS[table] == parent},
                select_keys,
            )
            for tables in (live_silver.tables, live_silver.samples)
        )
        parent_status = key_status(logs[parent], KEYS[parent]).toDF(
            "parent_id", "is_live"
        )
        return lookup_join(child_keys, parent_status, "parent_id", sample_from=sample)

    reason = (
        when(isnull("parent_id"), "null_reference")
        .when(isnull("is_live"), "parent_unknown")
        .when(~col("is_live"), "parent_deleted")
    )
    joined = union_all(
        join_children_to_parent(parent) for parent in sorted(set(PARENTS.values()))
    )
    return joined.select(
        "table_name", "row_id", "parent_id", reason.alias("reason")
    ).dropna(subset="reason")


def amount_mismatches(silver: Silver) -> DataFrame:
    """Find orders whose total differs from the sum of their items or of their payments."""
    orders = (
        silver["orders"].select("order_id", "total_amount").dropna(subset="order_id")
    )
    gaps = {
        f"{prefix}_gap": (col(f"{prefix}_amount") - col("total_amount")).cast(
            TOTAL_TYPE
        )
        for prefix in ("items", "paid")
    }
    status = (
        when(isnull("total_amount"), "no_total")
        .when(col("payment_count") == 0, "unpaid")
        .when(gaps["paid_gap"] < 0, "underpaid")
        .when(gaps["paid_gap"] > 0, "overpaid")
        .otherwise("paid")
    )
    return (
        with_child_totals(orders, silver, ["items", "payments"])
        .withColumns({**gaps, "payment_status": status})
        .where("payment_status != 'paid' OR items_gap != 0")
        .select(
            "order_id",
            "total_amount",
            "items_amount",
            "paid_amount",
            *gaps,
            "payment_status",
        )
    )


def join_fanout(silver: Silver) -> DataFrame:
    """Compare monthly gold sums inflated by join fan-out (``naive_*``) with the true amounts.

    The fan-out factor is computed from the child row counts, so the joined rows are never materialized.
    """
    item_factor, payment_factor, shipping_factor = (
        greatest(f"{child}_count", lit(1)) for child in ("item", "payment", "shipping")
    )
    rows_per_order = item_factor * payment_factor * shipping_factor
    return (
        with_child_totals(silver["orders"], silver)
        .where("item_count > 0")
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum(rows_per_order).alias("gold_rows"),
            F.max(rows_per_order).alias("max_rows_per_order"),
            total(col("total_amount") * rows_per_order).alias("naive_order_amount"),
            total("total_amount").alias("true_order_amount"),
            total(col("items_amount") * (payment_factor * shipping_factor)).alias(
                "naive_item_amount"
            ),
            total("items_amount").alias("true_item_amount"),
            total(col("paid_amount") * (item_factor * shipping_factor)).alias(
                "naive_paid_amount"
            ),
            total("paid_amount").alias("true_paid_amount"),
        )
    )


def missed_changes(logs: Tables, last_load: datetime) -> DataFrame:
    """Find orders that changed since a full load at ``last_load`` but that the next incremental load will skip.

    ``problem`` is ``missing`` if the order is not in the warehouse, otherwise ``stale``. Flags show what changed.
    """
    arrived_before_load = arrived_before(last_load)
    states = {
        table: compare_states(log, KEYS[table], arrived_before_load, "ignore")
        for table, log in logs.items()
    }
    orders = (
        states["orders"]
        .join(_summarize_child_changes(states), "order_id")
        .selectExpr(
            "order_id",
            "old.customer_id AS old_customer",
            "new.customer_id AS new_customer",
            "old_ts_ms",
            "new_ts_ms",
            "old IS DISTINCT FROM new AS order_changed",
            "old IS NOT NULL AND had_items AS was_loaded",
            "has_items",
            *_CHILD_FLAGS,
        )
        .where("was_loaded OR has_items")
    )
    orders, watermark = materialize_with_metrics(
        orders, "orders", expr("max(if(was_loaded, old_ts_ms, NULL))")
    )
    skipped_orders = orders.where(
        coalesce("new_ts_ms", lit(watermark)) <= lit(watermark)
    )

    old_customers = states["customers"].selectExpr(
        "customer_id AS old_customer", "old AS customer_then"
    )
    new_customers = states["customers"].selectExpr(
        "customer_id AS new_customer", "new AS customer_now"
    )
    change_flags = ["order_changed", "customer_changed", *_CHILD_FLAGS]
    return (
        lookup_join(
            lookup_join(skipped_orders, old_customers, "old_customer"),
            new_customers,
            "new_customer",
            sample_from=skipped_orders,
        )
        .withColumn(
            "customer_changed", expr("customer_then IS DISTINCT FROM customer_now")
        )
        .where(" OR ".join(change_flags))
        .selectExpr(
            "order_id", "if(was_loaded, 'stale', 'missing') AS problem", *change_flags
        )
    )


def warehouse_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Find orders whose latest warehouse version differs from the ``expected`` gold rows, ignoring ``updated_at``.

    ``problem`` is ``missing`` or ``obsolete`` if only one side has the order, ``repeated_rows`` if the only difference
    is duplicate rows in the warehouse, such as after a retried load, and otherwise ``different``.
    """
    compare_columns = [name for name in expected.columns if name != "updated_at"]
    tagged_dfs = [
        newest_versions(stored, "order_id", "updated_at").selectExpr(
            *compare_columns, "1 AS stored", "0 AS expected"
        ),
        expected.selectExpr(*compare_columns, "0 AS stored", "1 AS expected"),
    ]
    row_counts = (
        union_all(tagged_dfs)
        .groupBy(compare_columns)
        .agg(*parse_expressions("sum(stored) AS stored", "sum(expected) AS expected"))
    )
    order_diffs = row_counts.groupBy("order_id").agg(
        *parse_expressions(
            """CASE WHEN sum(stored) = 0 THEN 'missing' WHEN sum(expected) = 0 THEN 'obsolete'
                WHEN bool_and(expected BETWEEN 1 AND stored) THEN 'repeated_rows' ELSE 'different' END AS problem""",
            "sum(greatest(expected - stored, 0)) AS rows_lacking",
            "sum(greatest(stored - expected, 0)) AS rows_surplus",
        )
    )
    return order_diffs.where("rows_lacking + rows_surplus > 0")


def profile_columns(tables: Tables) -> DataFrame:
    """Compute the null count, exact distinct count and most frequent value for every column of every table."""

    def unpivot_table(_: str, df: DataFrame) -> DataFrame:
        string_df = df.select(*[col(name).cast("string") for name in df.columns])
        return string_df.unpivot([], df.columns, "column_name", "value")

    value_counts = (
        union_tables(tables, unpivot_table)
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    # Add a zero count for each column so that the columns of empty tables still appear in the result.
    zero_counts = [
        (table, name, None, 0) for table, df in tables.items() for name in df.columns
    ]
    value, count = col("value"), col("count")
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value, count)))
    return (
        value_counts.union(
            from_records(
                value_counts.sparkSession, zero_counts, value_counts.schema.toDDL()
            )
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            most_frequent["value"].alias("top_value"),
            coalesce(most_frequent["count"], lit(0)).alias("top_count"),
        )
    )


def _summarize_child_changes(states: Tables) -> DataFrame:
    """Flag whether each order has items in the old and new states, and which of its child tables changed.

    A child row counts toward both its previous and its current order.
    """

    def stack_order_ids(_: str, state: DataFrame) -> DataFrame:
        stack_expr = (
            "stack(2, old.order_id, true, new.order_id, false) AS (order_id, is_old)"
        )
        return state.selectExpr("old IS DISTINCT FROM new AS changed", stack_expr)

    return (
        union_tables(
            {table: states[table] for table in ORDER_CHILDREN}, stack_order_ids
        )
        .groupBy("order_id")
        .agg(
            expr("bool_or(table_name = 'items' AND is_old) AS had_items"),
            expr("bool_or(table_name = 'items' AND NOT is_old) AS has_items"),
            *[
                expr(f"bool_or(table_name = '{table}' AND changed) AS {table}_changed")
                for table in ORDER_CHILDREN
            ],
        )
    )
