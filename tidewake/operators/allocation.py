"""An item-level gold fact table with order-level amounts allocated pro rata, so that they are additive."""

from pyspark.sql import DataFrame

from tidewake.functions.amounts import TOTAL_TYPE
from tidewake.functions.columns import parse_expressions
from tidewake.operators.joins import lookup_join
from tidewake.operators.ordered import order_within, row_number, running_sum
from tidewake.operators.star import Silver, with_child_totals
from tidewake.shop import get_column_names


def item_facts(silver: Silver) -> DataFrame:
    """Return one row per sold item, with its allocated share of the order's total and paid amounts.

    Shares are weighted by positive item price, or split equally if the order has no positive prices. They sum to the
    order's amounts to the cent, so revenue by product or category reconciles with revenue by order. Items are scanned
    three times, so they should be materialized.
    """
    items = silver["items"].selectExpr(
        *get_column_names("items"), "bigint(100 * greatest(price, 0)) AS weight"
    )
    items = items.dropna(subset="order_id")
    weights = items.groupBy("order_id").agg(
        *parse_expressions("sum(weight) AS order_weight", "count(*) AS order_items")
    )
    orders = with_child_totals(
        silver["orders"].join(weights, "order_id"), silver, ["payments"]
    )
    ranked_items = order_within(items, "order_id", ["item_id"]).scan(
        reached=running_sum("weight"), place=row_number()
    )
    return lookup_join(
        ranked_items.rows, orders, "order_id", "inner", sample_from=items
    ).selectExpr(
        *get_column_names("items"),
        "customer_id",
        "order_date",
        f"{_allocation_sql('total_amount')} AS revenue_share",
        f"{_allocation_sql('paid_amount')} AS paid_share",
    )


def _allocation_sql(amount: str) -> str:
    """Build SQL for an item's share as the difference of consecutive cumulative shares, to avoid rounding drift."""

    def cumulative_cents_sql(weight: str, count: str) -> str:
        part = f"if(order_weight > 0, {weight}, {count})"
        total = "if(order_weight > 0, order_weight, order_items)"
        # High-precision decimals are slow, so use them only when the product overflows 64 bits.
        decimal_product = (
            f"CAST(100 * {amount} AS DECIMAL(19)) * CAST({part} AS DECIMAL(19))"
        )
        return f"coalesce(try_multiply(bigint(100 * {amount}), {part}) DIV {total}, {decimal_product} DIV {total})"

    cents = f"{cumulative_cents_sql('reached', 'place')} - {cumulative_cents_sql('reached - weight', 'place - 1')}"
    return f"CAST(({cents}) * 0.01 AS {TOTAL_TYPE})"
