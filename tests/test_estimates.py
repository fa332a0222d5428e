"""Test approximate aggregations against exact results."""

import math

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import collect_records, collect_row_counts
from tidewake.analytics.estimates import dominant_keys
from tidewake.plans import estimates, sql


def assert_distinct_counts_are_close(
    estimated_df: DataFrame, exact_rows: list[tuple]
) -> None:
    """Assert that the distinct count (last column) is within tolerance and all other columns match exactly."""
    actual, expected = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_row_counts(estimated_df), exact_rows)
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - count) <= max(0.05 * count, 2)
        for group, count in expected.items()
    )


def test_approx_changed_rows(spark, sample):
    day = sql.utc_date("kafka_ts")
    exact_sql = " UNION ALL ".join(
        f"""SELECT table_name, '{grain}', {period_start}, count(*), count(DISTINCT row_id) FROM {sql.EVENTS}
            WHERE op <> 'r' AND row_id IS NOT NULL GROUP BY ALL"""
        for grain, period_start in {
            "day": day,
            "month": sql.month(day),
            "all": "NULL",
        }.items()
    )
    estimated_df = estimates.approx_changed_rows(spark, sample.folder)
    assert_distinct_counts_are_close(
        estimated_df, sample.duck.sql(exact_sql).fetchall()
    )


def test_approx_category_reach(spark, sample):
    exact_sql = f"""
        SELECT ['both', 'category', 'country', 'total'][1 + grouping(category, country)], category, country, count(*),
            count(DISTINCT customer_id)
        FROM {sql.silver("items")} i JOIN {sql.silver("orders")} o USING (order_id)
        LEFT JOIN {sql.silver("customers")} c USING (customer_id)
        GROUP BY CUBE (category, country)
    """
    estimated_df = estimates.approx_category_reach(spark, sample.folder)
    assert_distinct_counts_are_close(
        estimated_df, sample.duck.sql(exact_sql).fetchall()
    )


def test_approx_lag_percentiles(spark, sample):
    exact_sql = f"""
        SELECT table_name, {sql.month(sql.utc_date("kafka_ts"))}, list_sort(list({sql.epoch_millis("kafka_ts")} - source.ts_ms))
        FROM {sql.EVENTS} WHERE op <> 'r' AND source.ts_ms IS NOT NULL GROUP BY ALL
    """
    lags_by_month = {
        (table, month): lags
        for table, month, lags in sample.duck.sql(exact_sql).fetchall()
    }
    rows = collect_records(estimates.approx_lag_percentiles(spark, sample.folder))
    assert len(rows) == len(lags_by_month)
    for row in rows:
        lags = lags_by_month[row["table_name"], row["arrival_month"]]
        assert (row["event_count"], row["max_lag_ms"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            min_rank, max_rank = (
                (percentile + tolerance) * len(lags) / 100 for tolerance in (-0.5, 0.5)
            )
            assert (
                lags[max(math.floor(min_rank), 1) - 1]
                <= row[f"p{percentile}_ms"]
                <= lags[math.ceil(max_rank) - 1]
            )


def test_approx_hot_keys(spark, sample):
    exact_sql = """
        SELECT topic, hex(key), count(*), sum(count(*)) OVER (PARTITION BY topic)
        FROM change_messages WHERE key IS NOT NULL GROUP BY topic, key
    """
    reported = {
        row[:2]: row[2:]
        for row in collect_row_counts(estimates.approx_hot_keys(spark, sample.folder))
    }
    for topic, key, count, topic_total in sample.duck.sql(exact_sql).fetchall():
        if (topic, key) in reported:
            assert count >= 0.005 * topic_total
            assert reported.pop((topic, key)) == (
                pytest.approx(count, abs=0.005 * topic_total),
                topic_total,
            )
        else:
            assert count < 0.01 * topic_total
    assert not reported


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 201 = 0 THEN 'warm' ELSE string(id) END"
    messages_df = spark.range(400_000).selectExpr(
        "'orders' AS topic", f"binary({key_expr}) AS key"
    )
    (hot_key,) = dominant_keys(messages_df).collect()
    assert (hot_key.key_hex, hot_key.approx_messages) == (
        b"hot".hex().upper(),
        pytest.approx(4_000, abs=400),
    )
