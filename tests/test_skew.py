"""Tests that skew-aware joins and windows match native Spark results and distribute hot keys across tasks."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, last, lit

from tests.support.compare import assert_rows, assert_dataframes_equal
from tests.support.faults import largest_task_share
from tidewake.operators import narrowing
from tidewake.operators.joins import (
    ChildTable,
    find_hot_keys,
    join_children,
    lookup_join,
)
from tidewake.operators.narrowing import SmallSide, prefilter
from tidewake.operators.ordered import (
    lead,
    last_non_null,
    max_before,
    order_within,
    lag,
    row_number,
    running_sum,
)
from tidewake.streaming.orders import match_payments

pytestmark = pytest.mark.usefixtures("as_if_large")

# An even distribution over eight tasks gives each 12.5% of the rows, while the hot key alone has a third.
MAX_TASK_SHARE = 0.25


@pytest.fixture
def many(spark) -> DataFrame:
    """Return skewed data: key 7 has a third of the rows (many identical except for id) and the null key a tenth."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 > 0 THEN id % 500 END AS key"
    return spark.range(6000, numPartitions=8).selectExpr(
        key_expr, "if(id % 9 = 0, NULL, id * 7919 % 1009) AS value", "id"
    )


@pytest.fixture
def one(spark) -> DataFrame:
    return spark.range(400).selectExpr("int(nullif(id, 0)) AS key", "-id AS detail")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_native_join(many, one, how, null_safe):
    df = many.drop("id")
    expected_df = df.join(
        one, df.key.eqNullSafe(one.key) if null_safe else df.key == one.key, how
    ).drop(one.key)
    assert_dataframes_equal(
        lookup_join(df, one, "key", how, null_safe=null_safe), expected_df
    )


def test_lookup_join_distributes_hot_key(many, one):
    assert largest_task_share(many.join(one, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(many.drop("id"), one, "key")) < MAX_TASK_SHARE


def test_join_children_distributes_fan_out_without_duplicating_unmatched_parents(spark):
    parents_df = spark.range(300).toDF("key")
    child_a_df = spark.range(900).selectExpr(
        "if(id < 300, 1, if(id < 303, 2, id % 280)) AS key", "id AS a"
    )
    child_b_df = spark.range(700).selectExpr(
        "if(id < 4, 1, if(id < 400, 2, id % 250)) AS key", "id AS b"
    )
    joined_df = join_children(
        parents_df, "key", [ChildTable(child_a_df, "inner"), ChildTable(child_b_df)]
    )
    assert_dataframes_equal(
        joined_df, parents_df.join(child_a_df, "key").join(child_b_df, "key", "left")
    )
    assert largest_task_share(joined_df) < MAX_TASK_SHARE


def test_join_children_computes_max_per_parent_across_salted_and_replicated_rows(spark):
    parents_df = spark.range(300).toDF("key")
    child_a_df = spark.range(900).selectExpr(
        "if(id < 300, 1, if(id < 303, 2, nullif(id % 280, 5))) AS key", "id AS a"
    )
    child_b_df = spark.range(700).selectExpr(
        "if(id < 4, 1, if(id < 400, 2, id % 250)) AS key", "nullif(id, 460) AS b"
    )
    joined_df = join_children(
        parents_df,
        "key",
        [
            ChildTable(child_a_df, "inner", greatest="a"),
            ChildTable(child_b_df, greatest="b"),
        ],
    )
    native_df = parents_df.join(child_a_df, "key").join(child_b_df, "key", "left")
    assert_dataframes_equal(
        joined_df,
        native_df.selectExpr(
            "key", *[f"max({name}) OVER (PARTITION BY key) AS {name}" for name in "ab"]
        ),
    )
    assert largest_task_share(joined_df) < MAX_TASK_SHARE


def test_null_join_keys_do_not_mask_hot_key(spark):
    parents_df = spark.range(300).toDF("key")
    child_a_df = spark.range(1000).selectExpr(
        "if(id < 100, NULL, if(id < 400, 1, id % 280)) AS key", "id AS a"
    )
    child_b_df = spark.range(400).selectExpr("if(id < 300, id, NULL) AS key", "id AS b")
    assert (
        largest_task_share(
            join_children(
                parents_df,
                "key",
                [ChildTable(child_a_df, "inner"), ChildTable(child_b_df)],
            )
        )
        < MAX_TASK_SHARE
    )


def test_find_hot_keys_detects_frequent_key_alongside_higher_fan_out_key(spark):
    child_a_df = spark.range(3000).selectExpr(
        "if(id < 1000, 1, if(id < 1200, 2, id)) AS key"
    )
    child_b_df = spark.range(1000).selectExpr("if(id < 200, 2, id) AS key")
    assert {key.key_hash for key in find_hot_keys([child_a_df, child_b_df], "key")} == {
        1,
        2,
    }


def test_hot_key_with_fewer_children_than_salts_produces_no_unmatched_rows(spark):
    parents_df = spark.range(2).toDF("key")
    child_dfs = [spark.range(4).selectExpr("1L AS key", f"id {c}") for c in "ab"]
    assert (
        join_children(parents_df, "key", [ChildTable(df) for df in child_dfs]).count()
        == 4 * 4 + 1
    )


@pytest.mark.parametrize(
    "keys, descending", [(["key"], False), (["key"], True), ([], False)]
)
def test_ordered_scan_matches_native_window_functions(many, keys, descending):
    scan_result = order_within(many, keys, ["id"], descending=descending).scan(
        number=row_number(),
        total=running_sum("value"),
        peak=max_before("value"),
        known=last_non_null("value"),
        earlier=lag("value"),
        later=lead("value"),
    )
    window = Window.partitionBy(*keys).orderBy(desc("id") if descending else "id")
    expected_columns = {
        "number": F.row_number().over(window).cast("long"),
        "total": coalesce(F.sum("value").over(window), lit(0)),
        "peak": F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "known": last("value", ignorenulls=True).over(window),
        "earlier": F.lag("value").over(window),
        "later": F.lead("value").over(window),
    }
    assert_dataframes_equal(scan_result.rows, many.withColumns(expected_columns))
    assert largest_task_share(scan_result.rows) < MAX_TASK_SHARE


def test_tied_rows_are_distributed_and_numbered_without_gaps(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "'hot' AS key", "0 AS time"
    )
    numbered_df = (
        order_within(duplicates_df, "key", ["time"]).scan(number=row_number()).rows
    )
    assert_rows(numbered_df.select("number"), [(number,) for number in range(1, 4001)])
    assert largest_task_share(numbered_df) < MAX_TASK_SHARE


@pytest.mark.parametrize("limit, fits", [(1_000_000, True), (100, False)])
def test_small_side_is_broadcast_only_within_size_limit(many, monkeypatch, limit, fits):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_BYTES", limit)
    predicate = "coalesce(key IN (7, 8, 20), true)"
    small_side = SmallSide.measure(many.where(predicate).select("key"))
    assert small_side.fits == fits
    assert_dataframes_equal(small_side.pick(many), many.where(predicate))
    assert_dataframes_equal(small_side.omit(many), many.where(f"NOT {predicate}"))


@pytest.mark.parametrize("limit, most_kept", [(100, 19_981), (1_000_000, 1_000)])
def test_prefilter_keeps_all_matching_rows_even_above_broadcast_limit(
    spark, monkeypatch, limit, most_kept
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_BYTES", limit)
    join_keys_df = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    retained_ids = {
        row.id
        for row in prefilter({"table": spark.range(20_000)}, join_keys_df, "id")[
            "table"
        ].collect()
    }
    assert retained_ids >= set(range(0, 20_000, 20)) and len(retained_ids) <= most_kept


def test_lookup_join_distributes_hot_key_with_map_and_variant_columns(spark):
    columns = (
        "0 AS key",
        "id",
        "struct(map(id, id)) AS tags",
        "parse_json('1') AS extra",
    )
    joined_df = lookup_join(
        spark.range(4000).selectExpr(*columns), spark.range(1).toDF("key"), "key"
    ).select("id")
    assert (
        joined_df.count() == 4000 and largest_task_share(joined_df) < 2 * MAX_TASK_SHARE
    )


def test_match_payments_distributes_payments_for_same_order_and_day(spark):
    placements_df = spark.range(6_000).selectExpr("id AS order_id", "0L AS placed_ms")
    payments_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS order_id",
        "id AS payment_id",
        "1 AS payment_amount",
        "id AS paid_ms",
    )
    matched_df = match_payments(placements_df, payments_df, timedelta(days=1))
    expected = [(n if n % 3 else 7, "paid", n) for n in range(6_000)]
    expected += [(n, "unpaid", None) for n in range(0, 6_000, 3)]
    assert_rows(matched_df.select("order_id", "status", "wait_ms"), expected)
    assert largest_task_share(matched_df.where("status = 'paid'")) < MAX_TASK_SHARE
