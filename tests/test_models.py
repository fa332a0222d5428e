"""Test model features against reference SQL and predictions against holdout data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.support.compare import assert_matches_sql, collect_row_counts
from tidewake.analytics.customer_models import (
    predict_repeat_purchases,
    segment_customers,
)
from tidewake.plans import models, sql
from tidewake.sources.dataset import Dataset

DATED_ORDERS_SQL = f"(FROM {sql.silver('orders')} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"
SOLD_ITEMS_SQL = (
    f"(FROM {sql.silver('items')} i JOIN {sql.silver('orders')} o USING (order_id))"
)


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_customer_segments_form_compact_clusters(spark, sample):
    segments_df = models.customer_segments(spark, sample.folder)
    rfm_sql = f"""
        SELECT customer_id, CAST(max(max(order_date)) OVER () - max(order_date) AS INT) AS recency_days,
            count(*) AS order_count, {sql.total("total_amount")} AS revenue
        FROM {DATED_ORDERS_SQL} GROUP BY customer_id
    """
    assert_matches_sql(segments_df.drop("segment"), sample.duck, rfm_sql)
    if not sample.is_realistic:
        return
    pdf = segments_df.toArrow().to_pandas()
    log_features = np.log1p(
        pdf[["recency_days", "order_count", "revenue"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    squared_distances = (
        (
            scaled_features.to_numpy()[:, None]
            - scaled_features.groupby(pdf.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert set(pdf.segment) == set(range(5))
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def test_identical_customers_share_segment_and_model_is_saved(spark, tmp_path):
    orders_df = spark.range(3).selectExpr(
        "id AS customer_id", "DATE '2024-01-01' AS order_date", "9.99 AS total_amount"
    )
    assert (
        segment_customers(orders_df, str(tmp_path / "model"))
        .select("segment")
        .distinct()
        .count()
        == 1
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_repeat_purchase_model_outperforms_constant_baseline(spark, sample):
    predictions_df = models.repeat_purchase_model(spark, sample.folder)
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (age > 0) AS order_count, min(age) FILTER (age > 0) AS recency_days,
            bool_or(age BETWEEN -89 AND 0) AS bought_again
        FROM (SELECT *, CAST(DATE '{models.PREDICT_FROM}' - order_date AS INT) AS age FROM {DATED_ORDERS_SQL})
        GROUP BY customer_id HAVING order_count > 0
    """
    assert_matches_sql(predictions_df.drop("probability"), sample.duck, expected_sql)
    pdf = predictions_df.toArrow().to_pandas()
    assert pdf.probability.between(0, 1).all()
    if sample.is_realistic:
        probabilities = pdf.probability.to_numpy()
        labels = pdf.bought_again.to_numpy()
        assert ((probabilities - labels) ** 2).mean() < labels.var()
        assert (
            area_under_curve(probabilities, labels)
            >= area_under_curve(-pdf.recency_days.to_numpy(), labels) - 0.05
        )


def test_future_orders_do_not_leak_into_predictions(spark, shop, tmp_path):
    orders_df = Dataset(spark, shop.folder).silver("orders")["orders"]
    as_of = models.PREDICT_FROM

    def predict_probabilities(input_df: DataFrame, model_name: str) -> dict[int, float]:
        predictions_df = predict_repeat_purchases(
            input_df, as_of, str(tmp_path / model_name)
        )
        return dict(predictions_df.select("customer_id", "probability").collect())

    assert predict_probabilities(orders_df, "all") == pytest.approx(
        predict_probabilities(orders_df.where(col("order_date") < as_of), "past")
    )


def test_demand_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    forecast_df = models.category_demand_forecast(spark, sample.folder)
    expected_sql = f"""
        WITH sold AS (SELECT category, order_date - DATE '{models.FORECAST_FROM}' AS day FROM {SOLD_ITEMS_SQL})
        SELECT category, DATE '{models.FORECAST_FROM}' + CAST(step AS INT) AS forecast_date,
            count(*) FILTER (day = step) AS actual, count(*) FILTER (day = step % 7 - 7) AS naive
        FROM (SELECT *, unnest(range(28)) AS step FROM sold)
        WHERE category IS NOT NULL GROUP BY category, step HAVING min(day) < 0
    """
    assert_matches_sql(forecast_df.drop("forecast"), sample.duck, expected_sql)
    pdf = forecast_df.toArrow().to_pandas()
    assert np.isfinite(pdf.forecast).all() and (pdf.forecast >= 0).all()
    if sample.is_realistic:
        assert ((pdf.forecast - pdf.actual) ** 2).sum() < (
            (pdf.naive - pdf.actual) ** 2
        ).sum()


def test_recommendations_rank_unpurchased_products_with_hit_rate_near_popularity_baseline(
    spark, sample
):
    purchases_sql = f"""
        SELECT DISTINCT customer_id, item_name, order_date < DATE '{models.RECOMMEND_FROM}' FROM {SOLD_ITEMS_SQL}
        WHERE customer_id IS NOT NULL AND item_name IS NOT NULL AND order_date IS NOT NULL
    """
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer_id, name, is_train in sample.duck.sql(purchases_sql).fetchall():
        (train_purchases if is_train else holdout_purchases)[customer_id].add(name)
    buyer_counts = Counter(name for names in train_purchases.values() for name in names)
    best_sellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    for customer_id, *rec in sorted(
        collect_row_counts(
            models.product_recommendations(spark, sample.folder)
        ).elements()
    ):
        recs_by_customer[customer_id].append(rec)

    assert recs_by_customer.keys() == {
        customer_id
        for customer_id, names in train_purchases.items()
        if names != buyer_counts.keys()
    }
    hits = baseline_hits = 0
    for customer_id, recs in recs_by_customer.items():
        ranks, names, scores = zip(*recs)
        unpurchased = [
            name for name in best_sellers if name not in train_purchases[customer_id]
        ]
        assert ranks == tuple(range(1, len(unpurchased[:10]) + 1))
        assert len(set(names) & set(unpurchased)) == len(names)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(holdout_purchases[customer_id].intersection(names))
        baseline_hits += len(
            holdout_purchases[customer_id].intersection(unpurchased[:10])
        )
    if sample.is_realistic:
        assert hits >= 0.75 * baseline_hits > 0
