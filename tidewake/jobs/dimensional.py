"""Gold star schema: an item-level fact table that references customers and products by stable surrogate keys.

    facts       item_id, order_id, order_date, item_price, product_key, customer_key
    products    product_key, item_name, item_category
    customers   customer_key, customer_id, customer_name, customer_country, is_placeholder

BI tools and extracts can safely store these keys because dimension members are never deleted or rekeyed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidewake.operators.joins import join_on, lookup_join
from tidewake.operators.ordered import order_within, row_number
from tidewake.operators.star import Silver
from tidewake.operators.tables import empty_dataframe, null_row
from tidewake.session import materialize, materialize_with_metrics, run_concurrently
from tidewake.sources.committed import AtomicParquetTable

SOURCE_TABLES = ("customers", "orders", "items")

# Surrogate key of the unknown member, referenced by all orders with a null customer id.
UNKNOWN_CUSTOMER_KEY = 0

_PRODUCT_COLUMNS = ["item_name", "item_category"]
_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "customer_country",
    "is_placeholder",
]
_FACT_COLUMNS = ["item_id", "order_id", "order_date", "item_price"]


class StarSchema:
    """A fact table and its two dimensions, stored under one directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.facts = AtomicParquetTable(spark, f"{path}/facts")
        self.products = AtomicParquetTable(spark, f"{path}/products")
        self.customers = AtomicParquetTable(spark, f"{path}/customers")
        self.tables = {
            "facts": self.facts,
            "products": self.products,
            "customers": self.customers,
        }

    def load(self, silver: Silver) -> dict[str, int]:
        """Overwrite the fact table with the silver items that have an order, and return each table's row count.

        New dimension members get sequential keys after the current maximum, ordered by value with nulls first. A
        customer missing from silver gets a placeholder row, which a later load populates under the same key.

        Dimensions are committed before facts, which preserves referential integrity even if a load fails midway.
        The load is idempotent: rerunning it on the same silver data, even after a failure, produces the same rows.
        """
        sales = materialize(_build_sales(silver), "sales")
        loaders = [
            lambda: self._load_products(sales),
            lambda: self._load_customers(sales, silver["customers"]),
        ]
        run_concurrently(self.spark, lambda loader: loader(), loaders)
        facts = lookup_join(
            sales, self.products.read(), _PRODUCT_COLUMNS, null_safe=True
        ).drop(*_PRODUCT_COLUMNS)
        customer_keys = self.customers.read().select("customer_id", "customer_key")
        facts = lookup_join(
            facts, customer_keys, "customer_id", null_safe=True, sample_from=sales
        )
        self.facts.replace(facts.select(*_FACT_COLUMNS, "product_key", "customer_key"))
        return {name: table.head().table_rows for name, table in self.tables.items()}

    def read(self) -> DataFrame:
        """Return the fact table joined to the product and customer dimensions."""
        facts = self.facts.read()
        joined = lookup_join(facts, self.products.read(), "product_key")
        joined = lookup_join(
            joined, self.customers.read(), "customer_key", sample_from=facts
        )
        return joined.select(
            *_FACT_COLUMNS,
            "product_key",
            *_PRODUCT_COLUMNS,
            "customer_key",
            *_CUSTOMER_COLUMNS,
        )

    def _load_products(self, sales: DataFrame) -> None:
        products = sales.select(_PRODUCT_COLUMNS)
        is_initial_load = not self.products.exists()
        schema = products.selectExpr("0L AS product_key", "*").schema
        new_members = _build_new_dimension_rows(
            products,
            (
                empty_dataframe(self.spark, schema)
                if is_initial_load
                else self.products.read()
            ),
            "product_key",
        )
        if is_initial_load or new_members is not None:
            self.products.append(
                empty_dataframe(self.spark, schema)
                if new_members is None
                else new_members
            )

    def _load_customers(self, sales: DataFrame, customers: DataFrame) -> None:
        customer_ids = sales.select("customer_id")
        if self.customers.exists():
            members = self.customers.read().select("customer_key", "customer_id")
        else:
            members = null_row(self.spark, customer_ids.schema).selectExpr(
                f"{UNKNOWN_CUSTOMER_KEY}L AS customer_key", "customer_id"
            )
        if (
            new_members := _build_new_dimension_rows(
                customer_ids, members, "customer_key"
            )
        ) is not None:
            members = members.unionByName(new_members)
        attributes = customers.selectExpr(
            "customer_id",
            "customer_name",
            "country AS customer_country",
            "false AS is_placeholder",
        )
        dimension = members.join(attributes, "customer_id", "left").fillna(
            {"is_placeholder": True}
        )
        self.customers.replace(dimension.select("customer_key", *_CUSTOMER_COLUMNS))


def _build_sales(silver: Silver) -> DataFrame:
    items = silver["items"].selectExpr(
        "item_id",
        "order_id",
        "price AS item_price",
        "item_name",
        "category AS item_category",
    )
    orders = silver["orders"].select("order_id", "order_date", "customer_id")
    return lookup_join(
        items, orders, "order_id", "inner", sample_from=silver.sample_of("items")
    )


def _build_new_dimension_rows(
    source: DataFrame, dimension: DataFrame, key_col: str
) -> DataFrame | None:
    """Return the distinct ``source`` rows missing from ``dimension``, with a new surrogate key as the first column.

    Returns None if there are no new rows.
    """
    new_members = join_on(
        source.distinct(),
        dimension.select(source.columns),
        source.columns,
        "anti",
        null_safe=True,
    )
    # Materialize because row numbering scans its input several times.
    new_members, count = materialize_with_metrics(
        new_members, "new-members", F.count("*")
    )
    if not count:
        return None
    max_key = dimension.agg(F.max(key_col)).first()[0] or 0
    numbered = (
        order_within(new_members, [], source.columns).scan(_number=row_number()).rows
    )
    return numbered.select((col("_number") + max_key).alias(key_col), *source.columns)
