"""Approximate aggregations using fixed-size sketches. Each task shuffles one sketch per group, regardless of row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tidewake.functions.events import event_field
from tidewake.functions.instants import truncate_to_month, utc_day, utc_month
from tidewake.operators.star import Silver
from tidewake.operators.tables import Tables, union_tables, with_null_row
from tidewake.shop import KEYS

# HyperLogLog sketches with 2^14 buckets: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

# Percentiles have a relative rank error of at most 1/2000.
PERCENTILE_ACCURACY = 2_000


def build_daily_id_sketches(logs: Tables) -> DataFrame:
    """Return the change count and a mergeable HyperLogLog sketch of the affected ids, per table and arrival day."""

    def select_changed_ids(table: str, log: DataFrame) -> DataFrame:
        return log.where(col("op") != "r").select(
            event_field(KEYS[table]).cast("string").alias("row_id"), "kafka_ts"
        )

    daily_groups = (
        union_tables(logs, select_changed_ids)
        .dropna(subset="row_id")
        .groupBy("table_name", utc_day("kafka_ts").alias("day"))
    )
    return daily_groups.agg(
        count("*").alias("event_count"), _build_hll_sketch("row_id").alias("ids")
    )


def estimate_changed_rows(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_daily_id_sketches` into change counts and approximate distinct ids by day, month and overall."""
    grain = (
        when(grouping("month") == 1, "all")
        .when(grouping("day") == 1, "month")
        .otherwise("day")
    )
    grouping_sets = [
        ["table_name", "month", "day"],
        ["table_name", "month"],
        ["table_name"],
    ]
    return (
        sketches.withColumn("month", truncate_to_month("day"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            F.sum("event_count").alias("event_count"),
            _estimate_distinct_count("ids").alias("approx_ids"),
        )
        .select(
            "table_name",
            "grain",
            coalesce("day", "month").alias("period_start"),
            "event_count",
            "approx_ids",
        )
    )


def lag_percentiles(logs: Tables) -> DataFrame:
    """Estimate commit-to-arrival lag percentiles per table and month. Snapshot reads have no such lag and are excluded."""
    percents = (50, 95, 99)
    estimates = percentile_approx(
        "lag_ms", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        union_tables(
            logs,
            lambda _, log: log.selectExpr(
                "op", "kafka_ts", "unix_millis(kafka_ts) - source.ts_ms AS lag_ms"
            ),
        )
        .where("op != 'r' AND lag_ms IS NOT NULL")
        .groupBy("table_name", utc_month("kafka_ts").alias("arrival_month"))
        .agg(
            count("*").alias("event_count"),
            *[
                estimates[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ],
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def dominant_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find hot keys: every key with at least ``share`` of its topic's messages, and none below ``share / 2``."""
    # A frequent-items sketch of this size keeps each key's frequency error below a tenth of ``share``.
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(50 / share)
    top_keys = expr(f"approx_top_k(hex(key), {k}, {max_items_tracked})")
    return (
        messages.dropna(subset="key")
        .groupBy("topic")
        .agg(count("*").alias("topic_messages"), top_keys.alias("top"))
        .select(
            "topic", inline("top").alias("key_hex", "approx_messages"), "topic_messages"
        )
        .where(col("approx_messages") >= 0.75 * share * col("topic_messages"))
    )


def category_reach(silver: Silver) -> DataFrame:
    """Return order lines sold and approximate distinct buyers by product category and country, with subtotals and a total."""
    # Pre-aggregate before each join to limit skew: every order or customer has at most one row per category.
    purchases = (
        silver["items"]
        .groupBy("order_id", "category")
        .agg(count("*").alias("lines"))
        .join(silver["orders"].select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("lines").alias("lines"))
        .join(
            silver["customers"].select("customer_id", "country"), "customer_id", "left"
        )
    )
    return (
        with_null_row(purchases)
        .groupBy("category", "country")
        .agg(
            F.sum("lines").alias("lines"),
            _build_hll_sketch("customer_id").alias("buyers"),
        )
        .cube("category", "country")
        .agg(
            lit(["both", "category", "country", "total"])[
                grouping_id().cast("int")
            ].alias("grain"),
            coalesce(F.sum("lines"), lit(0)).alias("lines_sold"),
            _estimate_distinct_count("buyers").alias("approx_buyers"),
        )
        .where("grain = 'total' OR lines_sold > 0")
        .select("grain", "category", "country", "lines_sold", "approx_buyers")
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first because hll_sketch_agg supports few types and ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
