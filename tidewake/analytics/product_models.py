"""Sales models: demand forecasts per category and product recommendations per customer."""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tidewake.operators.joins import lookup_join
from tidewake.operators.ordered import order_within, row_number
from tidewake.operators.star import Silver
from tidewake.operators.state import first_rows_per_key
from tidewake.session import (
    materialize_with_metrics,
    shuffle_partitions,
    run_concurrently,
)

# Weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.9

# Item count at which a category's weekday seasonality has the same weight as the shop-wide prior.
WEEKDAY_PRIOR_ITEMS = 500

# Number of purchased products at which a customer's category affinity has the same weight as overall popularity.
AFFINITY_PRIOR_PRODUCTS = 10

# Candidates are generated in blocks of this size to avoid task skew from customers who have bought most products.
RANKS_PER_BLOCK = 200

_ALL_CATEGORIES = "all"


def get_purchases(silver: Silver) -> DataFrame:
    """Return each item with the customer and date of its order."""
    items = silver["items"].select("order_id", "item_name", "category")
    orders = silver["orders"].select("order_id", "customer_id", "order_date")
    return lookup_join(
        items, orders, "order_id", "inner", sample_from=silver.sample_of("items")
    )


def forecast_demand(purchases: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast daily items sold per category from ``start``, using :func:`get_purchases` rows before that date.

    The ``forecast`` is an exponentially weighted weekly level times the weekday's share, smoothed toward the shop-wide
    share for low-volume categories. ``actual`` is the observed demand and ``naive`` repeats the last known week.
    """
    day_offset = datediff("order_date", lit(start))
    weeks_ago = floor((-day_offset - 1) / 7)
    weekday = pmod(day_offset, lit(7))
    weighted_count = when(
        day_offset < 0, col("count") * F.pow(lit(WEEKLY_DECAY), weeks_ago)
    )
    by_weekday = array(
        *[
            coalesce(F.sum(when(weekday == day, weighted_count)), lit(0.0))
            for day in range(7)
        ]
    )
    demand = (
        purchases.dropna(subset="category")
        .where(day_offset < days)
        .groupBy("category", "order_date")
        .count()
    )
    demand, weekday_totals = materialize_with_metrics(demand, "demand", by_weekday)
    prior_shares = lit(
        [(items + 1) / (sum(weekday_totals) + 7) for items in weekday_totals]
    )

    step, items = col("step"), col("items")
    category_items = col("by_weekday")[step % 7]
    prior_items = WEEKDAY_PRIOR_ITEMS * prior_shares[step % 7]
    return (
        demand.where(day_offset < 0)
        .groupBy("category")
        .agg(
            by_weekday.alias("by_weekday"),
            F.sum(weighted_count).alias("items"),
            (
                (1 - F.pow(lit(WEEKLY_DECAY), F.max(weeks_ago) + 1))
                / (1 - WEEKLY_DECAY)
            ).alias("weeks"),
        )
        .withColumn("step", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "category",
            date_add(lit(start), step).alias("forecast_date"),
            date_add(lit(start), step % 7 - 7).alias("naive_date"),
            (
                items
                / col("weeks")
                * (category_items + prior_items)
                / (items + WEEKDAY_PRIOR_ITEMS)
            ).alias("forecast"),
        )
        .join(
            demand.toDF("category", "forecast_date", "actual"),
            ["category", "forecast_date"],
            "left",
        )
        .join(
            demand.toDF("category", "naive_date", "naive"),
            ["category", "naive_date"],
            "left",
        )
        .fillna(0, ["actual", "naive"])
        .select("category", "forecast_date", "actual", "naive", "forecast")
    )


@dataclass(frozen=True)
class Recommender:
    """Scores a product by its popularity, weighted by the customer's affinity for its category.

    The model has three tables. ``shelves`` ranks products by buyer count within each ``shelf`` (one category, or all
    products). ``tastes`` counts each customer's purchased products per ``shelf``, and ``owned`` lists those products.
    """

    shelves: DataFrame
    tastes: DataFrame
    owned: DataFrame

    @classmethod
    def fit(cls, purchases: DataFrame, path: str) -> "Recommender":
        """Fit the model on the output of :func:`get_purchases` and save it to the new directory ``path``."""
        spark = purchases.sparkSession
        customer_products = purchases.dropna(
            subset=["customer_id", "item_name"]
        ).groupBy("customer_id", "item_name")
        customer_products.agg(F.min("category").alias("category")).write.parquet(
            f"{path}/owned"
        )
        purchased_products = spark.read.parquet(f"{path}/owned")

        # A product sold under multiple categories is assigned to the most common one.
        primary_category = concat_ws(
            " ", lit("category"), F.max(struct("count", "category"))["category"]
        )
        category_counts = purchased_products.groupBy("item_name", "category").count()
        products = category_counts.groupBy("item_name").agg(
            primary_category.alias("home"), F.sum("count").alias("buyers")
        )
        products, total_buyers = materialize_with_metrics(
            products, "products", F.sum("buyers")
        )
        category_products = products.select(
            "item_name",
            "buyers",
            explode(array("home", lit(_ALL_CATEGORIES))).alias("shelf"),
        )

        builders = {
            "shelves": lambda: _rank_products_by_category(
                category_products, total_buyers
            ),
            "tastes": lambda: _compute_category_affinity(
                purchased_products, category_products
            ),
        }
        run_concurrently(
            spark,
            lambda name: builders[name]().write.parquet(f"{path}/{name}"),
            builders,
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        names = [table.name for table in fields(cls)]
        return cls(
            **run_concurrently(
                spark, lambda name: spark.read.parquet(f"{path}/{name}"), names
            )
        )

    def recommend(self, top_n: int = 10) -> DataFrame:
        """Return the ``top_n`` products that each customer has not yet purchased, with their rank in ``slot``.

        Scores decrease with rank within a ``shelf``, so scanning ``top_n`` ranks beyond the customer's purchase count
        there gives the exact top results without scoring every product for every customer.
        """
        max_rank = f"owned_here + {top_n}"
        candidate_ranks = (
            self.tastes.selectExpr(
                "*", f"explode(sequence(1, {max_rank}, {RANKS_PER_BLOCK})) AS first"
            )
            .repartition(
                shuffle_partitions(self.tastes.sparkSession),
                "customer_id",
                "shelf",
                "first",
            )
            .selectExpr(
                "*",
                f"explode(sequence(first, least(first + {RANKS_PER_BLOCK - 1}, {max_rank}))) AS place",
            )
        )
        affinity = when(col("shelf") == _ALL_CATEGORIES, 0.0).otherwise(
            col("owned_here") * col("shelf_share")
        )
        score = (affinity + AFFINITY_PRIOR_PRODUCTS * col("popularity")) / (
            col("owned_in_all") + AFFINITY_PRIOR_PRODUCTS
        )
        candidates = (
            lookup_join(candidate_ranks, self.shelves, ["shelf", "place"], "inner")
            .groupBy("customer_id", "item_name")
            .agg(F.max(score).alias("score"))
            .join(self.owned, ["customer_id", "item_name"], "anti")
        )
        recommendations = first_rows_per_key(
            candidates,
            "customer_id",
            [desc("score"), "item_name"],
            top_n,
            rank_as="slot",
        )
        return recommendations.select("customer_id", "slot", "item_name", "score")


def _rank_products_by_category(
    category_products: DataFrame, total_buyers: int | None
) -> DataFrame:
    ranked = (
        order_within(category_products, "shelf", [-col("buyers"), "item_name"])
        .scan(place=row_number())
        .rows
    )
    category_totals = category_products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    return lookup_join(
        ranked, category_totals, "shelf", sample_from=category_products
    ).select(
        "shelf",
        "place",
        "item_name",
        (col("buyers") / col("shelf_buyers")).alias("shelf_share"),
        (col("buyers") / lit(total_buyers)).alias("popularity"),
    )


def _compute_category_affinity(
    purchased_products: DataFrame, category_products: DataFrame
) -> DataFrame:
    customer_totals = purchased_products.groupBy("customer_id").agg(
        count("*").alias("owned_in_all")
    )
    by_category = lookup_join(
        purchased_products, category_products, "item_name", "inner"
    ).groupBy("customer_id", "shelf")
    return by_category.agg(count("*").alias("owned_here")).join(
        customer_totals, "customer_id"
    )
