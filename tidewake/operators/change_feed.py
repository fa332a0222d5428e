"""A change feed for incrementally syncing a downstream replica of the gold table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tidewake.operators.joins import lookup_join
from tidewake.operators.star import GOLD_COLUMNS, GOLD_KEYS, Silver, build_gold
from tidewake.operators.state import compare_states, to_silver_rows
from tidewake.operators.tables import Tables, union_all
from tidewake.session import materialize, run_concurrently
from tidewake.shop import KEYS, ORDER_CHILDREN, TABLES


def gold_changes(logs: Tables, is_synced: Column) -> DataFrame:
    """Return the rows that a gold replica must delete (``sign`` -1) and insert (``sign`` 1) to reflect all events.

    Assumes the replica has deletes applied, retains all ids, and was built from the events matching ``is_synced``.
    Each log is scanned once, and the gold joins run only for affected orders.
    """

    def compare_table(table: str) -> DataFrame:
        return materialize(
            compare_states(logs[table], KEYS[table], is_synced), f"states-{table}"
        )

    spark = logs["orders"].sparkSession
    states = run_concurrently(spark, compare_table, TABLES)
    states["orders"] = materialize(_affected_orders(states), "affected-orders")

    def build_signed_gold(side: str) -> DataFrame:
        images = {
            t: df.selectExpr(f"{side} AS after", f"{side}_ts_ms AS event_ts_ms")
            for t, df in states.items()
        }
        silver = Silver({table: to_silver_rows(df) for table, df in images.items()})
        gold = build_gold(silver.narrowed_to(silver["orders"]), keep_keys=True)
        return gold.withColumn("sign", lit(1 if side == "new" else -1))

    signed_df = union_all(
        run_concurrently(spark, build_signed_gold, ["old", "new"]).values()
    )
    return (
        signed_df.groupBy(*GOLD_COLUMNS, *GOLD_KEYS)
        .agg(expr("int(sum(sign)) AS sign"))
        .where("sign != 0")
    )


def _affected_orders(states: Tables) -> DataFrame:
    """Return the states of orders affected by a change to the order, its customer, or a current or former child row."""
    orders = states["orders"]
    is_changed = "old IS DISTINCT FROM new"
    order_customers = orders.select("order_id", "new.customer_id")
    affected = [
        orders.where(f"{is_changed} OR old_ts_ms IS DISTINCT FROM new_ts_ms"),
        lookup_join(
            order_customers,
            states["customers"].where(is_changed).select("customer_id"),
            "customer_id",
            "semi",
        ),
        *[
            states[table]
            .where(is_changed)
            .selectExpr("explode(array(old.order_id, new.order_id)) AS order_id")
            for table in ORDER_CHILDREN
        ],
    ]
    return orders.join(
        union_all(df.select("order_id") for df in affected).distinct(), "order_id"
    )
