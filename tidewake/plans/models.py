"""Models trained on the silver tables. Predictive models train only on data from before their cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewake.analytics.customer_models import (
    predict_repeat_purchases,
    segment_customers,
)
from tidewake.analytics.product_models import (
    Recommender,
    forecast_demand,
    get_purchases,
)
from tidewake.session import new_scratch_path
from tidewake.sources.dataset import Dataset

PREDICT_FROM = date(2024, 6, 1)
RECOMMEND_FROM = date(2024, 7, 1)
FORECAST_FROM = date(2024, 8, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    orders = Dataset(spark, data_dir).silver("orders")["orders"]
    return segment_customers(orders, new_scratch_path(spark, "segment-model"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in the 90 days from 1 June 2024, with the actual outcome."""
    orders = Dataset(spark, data_dir).silver("orders")["orders"]
    return predict_repeat_purchases(
        orders, PREDICT_FROM, new_scratch_path(spark, "repeat-purchase-model")
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily item demand per category for four weeks from 1 August 2024, alongside actual sales."""
    return forecast_demand(
        get_purchases(Dataset(spark, data_dir).silver("orders", "items")), FORECAST_FROM
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unpurchased products per customer, training on purchases before July 2024."""
    purchases = get_purchases(Dataset(spark, data_dir).silver("orders", "items")).where(
        col("order_date") < RECOMMEND_FROM
    )
    return Recommender.fit(
        purchases, new_scratch_path(spark, "recommender")
    ).recommend()
