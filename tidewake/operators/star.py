"""Build the gold tables by joining orders to the shop's other four tables."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, lit

from tidewake.functions.amounts import cast_to_total_type
from tidewake.functions.columns import parse_expressions
from tidewake.functions.instants import from_epoch_ms
from tidewake.operators.joins import ChildTable, join_children, lookup_join
from tidewake.operators.narrowing import TableFilter, prefilter
from tidewake.operators.state import (
    DeleteMode,
    committed_before,
    current_state,
    flatten_after,
)
from tidewake.operators.tables import Tables
from tidewake.shop import KEYS, ORDER_CHILDREN, get_column_names

# Columns of the warehouse's order table, in schema order.
GOLD_COLUMNS = (
    "order_id",
    "order_date",
    "order_total_amount",
    "item_name",
    "item_category",
    "item_price",
    "customer_name",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_registration_date",
    "payment_amount",
    "payment_method",
    "shipping_method",
    "updated_at",
)

# Maps renamed gold columns to their silver names.
SILVER_NAMES = {
    "order_total_amount": "total_amount",
    "item_category": "category",
    "item_price": "price",
    "customer_city": "city",
    "customer_state": "state",
    "customer_country": "country",
    "customer_registration_date": "registration_date",
}

# These IDs uniquely identify a row even when two items are otherwise identical.
GOLD_KEYS = ("customer_id", "item_id", "payment_id", "shipping_id")


@dataclass(frozen=True)
class Silver:
    """The current state of the shop's tables, keyed by table name.

    For a table computed on the fly, ``samples`` holds a plain scan with approximately the same keys, so that hot key
    detection doesn't recompute the table.
    """

    tables: Tables
    samples: Tables = field(default_factory=dict)

    @classmethod
    def from_logs(cls, logs: Tables, deletes: DeleteMode = "ignore") -> "Silver":
        return cls(
            {
                table: current_state(log, KEYS[table], deletes)
                for table, log in logs.items()
            },
            {table: flatten_after(log) for table, log in logs.items()},
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]

    def sample_of(self, table: str) -> DataFrame:
        return self.samples.get(table, self.tables[table])

    def narrowed_to(
        self, orders: DataFrame, persist_children: TableFilter | None = None
    ) -> "Silver":
        """Restrict silver to a small set of orders, pruning most unrelated rows of the other tables at scan time.

        ``persist_children`` is passed to :func:`prefilter` as ``keep`` for the child tables.
        """
        customers = prefilter({"customers": self["customers"]}, orders, "customer_id")
        children = prefilter(
            {table: self[table] for table in ORDER_CHILDREN},
            orders,
            "order_id",
            persist_children,
        )
        return replace(self, tables={**customers, **children, "orders": orders})


def project_gold(joined_df: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Select and rename the warehouse's columns from joined silver rows."""
    return joined_df.selectExpr(
        *[
            f"{SILVER_NAMES.get(name, name)} AS {name}"
            for name in _gold_columns(keep_keys)
        ]
    )


def gold_source_columns(table: str, keep_keys: bool = False) -> list[str]:
    """Return the source columns of ``table`` that are included in gold."""
    required_columns = {
        SILVER_NAMES.get(name, name) for name in _gold_columns(keep_keys)
    }
    return [name for name in get_column_names(table) if name in required_columns]


def build_gold(
    silver: Silver, keep_keys: bool = False, stamp_any_change: bool = False
) -> DataFrame:
    """Build the denormalized gold table, with one row per combination of order, item, payment and shipping.

    Orders without items are excluded; a missing customer, payment or shipping yields nulls. Amounts are repeated across
    an order's rows, so sum them from :func:`order_summary` instead. ``updated_at`` is the order's timestamp, or with
    ``stamp_any_change`` the latest timestamp among the order, its customer and its child rows.
    """

    def build_child_table(table: str) -> ChildTable:
        columns = gold_source_columns(table, keep_keys)
        ts_column = f"{table}_ms" if stamp_any_change else None
        if ts_column:
            columns.append(f"event_ts_ms AS {ts_column}")
        how = "inner" if table == "items" else "left"
        return ChildTable(
            silver[table].selectExpr(*columns),
            how,
            silver.sample_of(table),
            greatest=ts_column,
        )

    customer_columns = [
        name
        for name in gold_source_columns("customers", keep_keys)
        if name != "customer_id"
    ]
    customers = silver["customers"].selectExpr(
        "customer_id", *customer_columns, "event_ts_ms AS customer_ms"
    )
    # Join customers while there is still one row per order, to avoid a shuffle after the child joins fan out.
    orders = silver["orders"].select(
        *get_column_names("orders"), "event_ts_ms", "updated_at"
    )
    orders = lookup_join(
        orders, customers, "customer_id", sample_from=silver.sample_of("orders")
    )
    joined_df = join_children(
        orders, "order_id", [build_child_table(table) for table in ORDER_CHILDREN]
    )
    if stamp_any_change:
        latest_ts_ms = greatest(
            "event_ts_ms", "customer_ms", *[f"{table}_ms" for table in ORDER_CHILDREN]
        )
        joined_df = joined_df.withColumn("updated_at", from_epoch_ms(latest_ts_ms))
    return project_gold(joined_df, keep_keys)


def build_gold_as_of(logs: Tables, as_of: datetime) -> DataFrame:
    """Build a point-in-time gold snapshot by source commit time, with all IDs, late arrivals and deletes applied."""
    committed_logs = {
        table: committed_before(log, as_of) for table, log in logs.items()
    }
    return build_gold(Silver.from_logs(committed_logs, "apply"), keep_keys=True)


def orders_with_items(silver: Silver) -> DataFrame:
    """Return one row for each order that has items and therefore appears in gold."""
    return silver["orders"].join(
        silver["items"].select("order_id").distinct(), "order_id"
    )


def with_child_totals(
    orders: DataFrame, silver: Silver, child_tables: Sequence[str] = ORDER_CHILDREN
) -> DataFrame:
    """Add counts and sums of each order's child rows, aggregating before the join to avoid fan-out."""
    agg_exprs = {
        "items": ["count(*) AS item_count", "sum(price) AS items_amount"],
        "payments": [
            "count(*) AS payment_count",
            "sum(payment_amount) AS paid_amount",
            "max_by(payment_method, struct(payment_amount, payment_id)) AS main_payment_method",
        ],
        "shippings": ["count(*) AS shipping_count"],
    }
    for table in child_tables:
        orders = orders.join(
            silver[table]
            .groupBy("order_id")
            .agg(*parse_expressions(*agg_exprs[table])),
            "order_id",
            "left",
        )
    zero_filled = {
        name: coalesce(name, lit(0))
        for name in ("item_count", "payment_count", "shipping_count")
    }
    zero_filled.update(
        {name: cast_to_total_type(name) for name in ("items_amount", "paid_amount")}
    )
    return orders.withColumns(
        {name: column for name, column in zero_filled.items() if name in orders.columns}
    )


def order_summary(silver: Silver) -> DataFrame:
    """Return one row per order, including orders without items. Amounts can be summed without double counting."""
    countries = silver["customers"].selectExpr(
        "customer_id", "country AS customer_country"
    )
    orders = silver["orders"].select(get_column_names("orders"))
    return with_child_totals(
        lookup_join(
            orders, countries, "customer_id", sample_from=silver.sample_of("orders")
        ),
        silver,
    )


def _gold_columns(keep_keys: bool) -> tuple[str, ...]:
    return GOLD_COLUMNS + GOLD_KEYS if keep_keys else GOLD_COLUMNS
