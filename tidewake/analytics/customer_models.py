"""Customer segmentation and repeat-purchase models trained on order history."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from tidewake.functions.amounts import total
from tidewake.functions.columns import alias_columns
from tidewake.operators.tables import from_records
from tidewake.session import materialize, materialize_with_metrics

SEED = 7

_RFM_FEATURES = ("recency_days", "order_count", "revenue")
_REPEAT_PURCHASE_FEATURES = (
    "order_count",
    "recency_days",
    "tenure_days",
    "recent_orders",
)


def segment_customers(
    orders: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM features (recency, order count, revenue) and k-means ``segment``.

    The features are heavy-tailed, so they are log-transformed and standardised. The model is saved to ``model_path``.
    """
    aggregations = {
        "last_order": F.max("order_date"),
        "order_count": count("*"),
        "revenue": total("total_amount"),
    }
    customers = (
        _drop_incomplete_orders(orders)
        .groupBy("customer_id")
        .agg(*alias_columns(aggregations))
    )
    customers, latest_order_date = materialize_with_metrics(
        customers, "customers", F.max("last_order")
    )
    rfm = customers.withColumn(
        "recency_days", datediff(lit(latest_order_date), "last_order")
    )
    if latest_order_date is None:
        return rfm.select("customer_id", *_RFM_FEATURES, lit(0).alias("segment"))

    features = rfm.withColumns(
        {f"log_{name}": _log_transform(name) for name in _RFM_FEATURES}
    )
    stages = [
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _RFM_FEATURES], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", seed=SEED, maxIter=100, tol=0.005
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    model.save(model_path)
    return model.transform(features).select("customer_id", *_RFM_FEATURES, "segment")


def predict_repeat_purchases(
    orders: DataFrame, as_of: date, model_path: str, horizon_days: int = 90
) -> DataFrame:
    """Return the ``probability`` that each customer known on ``as_of`` orders within the horizon, and the actual outcome.

    The logistic regression is trained on the last complete horizon before ``as_of`` to avoid leakage from later orders.
    The model is saved to ``model_path``.
    """
    fit_repeat_purchases(
        orders, as_of - timedelta(days=horizon_days), horizon_days
    ).save(model_path)
    # Reload the model to drop its training summary, whose SparkSession reference can't be serialised to executors.
    predictions = PipelineModel.load(model_path).transform(
        build_customer_features(orders, as_of, horizon_days)
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select(
        "customer_id", "order_count", "recency_days", "bought_again", probability
    )


def fit_repeat_purchases(
    orders: DataFrame, as_of: date, horizon_days: int
) -> PipelineModel:
    """Fit a logistic regression on customer features at ``as_of`` to predict an order within the horizon."""
    feature_columns = [f"log_{name}" for name in _REPEAT_PURCHASE_FEATURES]
    features = build_customer_features(orders, as_of, horizon_days)
    training_df = features.selectExpr(
        *feature_columns, "double(bought_again) AS label", "1D AS weight"
    )
    # Add one low-weight example per class so the fit is defined even when the history is too short to contain both.
    prior_rows = [(*[0.0] * len(feature_columns), label, 0.01) for label in (0.0, 1.0)]
    training_df = training_df.union(
        from_records(orders.sparkSession, prior_rows, training_df.schema.toDDL())
    )
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(training_df, "examples"))


def build_customer_features(
    orders: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build the features and the ``bought_again`` label for each customer with orders before ``as_of``."""
    age_days = datediff(lit(as_of), "order_date")
    past_age_days = when(age_days > 0, age_days)
    return (
        _drop_incomplete_orders(orders)
        .groupBy("customer_id")
        .agg(
            count(past_age_days).alias("order_count"),
            F.min(past_age_days).alias("recency_days"),
            F.max(past_age_days).alias("tenure_days"),
            count_if(past_age_days <= horizon_days).alias("recent_orders"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .where("order_count > 0")
        .withColumns(
            {f"log_{name}": _log_transform(name) for name in _REPEAT_PURCHASE_FEATURES}
        )
    )


def _drop_incomplete_orders(orders: DataFrame) -> DataFrame:
    return orders.dropna(subset=["customer_id", "order_date"])


def _log_transform(column: str) -> Column:
    return log1p(greatest(col(column).cast("double"), lit(0.0)))
