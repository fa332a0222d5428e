"""Sessionization: split each key's events into sessions wherever inactivity exceeds a gap.

Spark's ``session_window`` sends every event of a key to one task, and in streaming it needs a watermark, which drops
late events. This module pre-aggregates events into time buckets as long as the gap, so the row count per key is
bounded by the time range, and sessions can be merged with new events however late they arrive.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tidewake.functions.columns import Keys, to_key_list, alias_columns
from tidewake.functions.instants import duration_ms


def to_spans(
    events: DataFrame,
    keys: Keys,
    ts_ms_column: str,
    gap: timedelta,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into spans from ``start_ms`` to ``end_ms`` that contain no inactivity longer than ``gap``."""
    bucket_start = col(ts_ms_column) - pmod(ts_ms_column, lit(duration_ms(gap)))
    bounds = [
        F.min(ts_ms_column).alias("start_ms"),
        F.max(ts_ms_column).alias("end_ms"),
    ]
    return (
        events.groupBy(*to_key_list(keys), bucket_start.alias("_cell"))
        .agg(*bounds, *alias_columns(aggs))
        .drop("_cell")
    )


def merge_spans(spans: DataFrame, keys: Keys, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing all other columns."""
    keys = to_key_list(keys)
    sums = {
        name: F.sum(name)
        for name in spans.columns
        if name not in (*keys, "start_ms", "end_ms")
    }
    window = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    prev_max_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens",
            when(col("start_ms") - prev_max_end_ms > duration_ms(gap), 1).otherwise(0),
        )
        .withColumn("_burst", F.sum("_opens").over(window))
        .groupBy(*keys, "_burst")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *alias_columns(sums)
        )
        .drop("_burst")
    )
