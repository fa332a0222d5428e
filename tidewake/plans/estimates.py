"""Sketch-based approximations for queries that would need a full shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from tidewake.analytics import estimates
from tidewake.session import materialize
from tidewake.sources.dataset import Dataset


def approx_changed_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the distinct changed rows per table by day, by month and overall from stored daily sketches.

    Sketches are written to the new directory ``target``, where later runs can merge them, or to scratch space if unset.
    """
    sketches = materialize(
        estimates.build_daily_id_sketches(Dataset(spark, data_dir).logs()),
        "id-sketches",
        target,
    )
    return estimates.estimate_changed_rows(sketches)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from database commit to arrival, per table and month."""
    return estimates.lag_percentiles(Dataset(spark, data_dir).logs())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of their topic's messages and would skew downstream jobs."""
    return estimates.dominant_keys(Dataset(spark, data_dir).read("change_messages"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers for every combination of product category and country, for dashboard filters."""
    return estimates.category_reach(
        Dataset(spark, data_dir).silver("orders", "items", "customers")
    )
