"""Tests for reports, erasure and change capture on synthetic rows, with hand-computed expected results."""

from datetime import date
from unittest.mock import patch

from tests.support.compare import assert_rows
from tests.support.events import make_event, frame, log
from tidewake.analytics.reports import customer_growth, order_backlog
from tidewake.functions.instants import DAY_MS
from tidewake.jobs.retention import erase_from_gold
from tidewake.operators import capture
from tidewake.operators.star import Silver
from tidewake.sources.dataset import WAREHOUSE_SCHEMA


def test_customer_growth_includes_months_without_orders(spark):
    purchases = [(1, 1), (2, 1), (1, 4)]
    orders = [
        make_event("c", (n, customer_id, date(2024, month, 9)), ms=1)
        for n, (customer_id, month) in enumerate(purchases)
    ]
    items = [make_event("c", (f"i{n}", n), ms=1) for n in range(3)]
    silver = Silver.from_logs(
        {"orders": log(spark, "orders", *orders), "items": log(spark, "items", *items)}
    )
    # Monthly (active, new, retained, returning, lost) customer counts, starting in January.
    expected = [(2, 2, 0, 0, 0), (0, 0, 0, 0, 2), (0, 0, 0, 0, 0), (1, 0, 0, 1, 0)]
    assert_rows(
        customer_growth(silver),
        [(date(2024, month, 1), *counts) for month, counts in enumerate(expected, 1)],
    )


def test_order_backlog_includes_every_day_and_subtracts_deleted_orders(spark):
    orders = [
        *(make_event("c", (n,), ms=1) for n in (1, 2, 3)),
        make_event("d", (1,), 3 * DAY_MS),
        make_event("d", (2,), 3 * DAY_MS),
    ]
    logs = {
        "orders": log(spark, "orders", *orders),
        "payments": log(spark, "payments", make_event("c", (1, 1), 2 * DAY_MS)),
        "shippings": log(spark, "shippings", make_event("c", (1, 3), 4 * DAY_MS)),
    }
    # Daily (placed, done, cancelled, backlog) order counts, starting on the first day.
    expected = {
        "pay": [(3, 0, 0, 3), (0, 0, 0, 3), (0, 1, 0, 2), (0, 0, 1, 1), (0, 0, 0, 1)],
        "ship": [(3, 0, 0, 3), (0, 0, 0, 3), (0, 0, 0, 3), (0, 0, 2, 1), (0, 1, 0, 0)],
    }
    expected_rows = [
        (step, date(1970, 1, day), *counts)
        for step in expected
        for day, counts in enumerate(expected[step], 1)
    ]
    assert_rows(order_backlog(logs), expected_rows)


def test_erasure_covers_orders_predating_the_log_and_preserves_current_customers(
    spark, tmp_path
):
    day = date(2023, 1, 1)
    other_day = date(2023, 2, 2)
    deleted_customer_events = [
        make_event("r", (1, "Ana", "Lyon", None, None, day), ms=1),
        make_event("d", (1,), ms=2, lsn=5),
    ]
    bo_fields = ("Bo", "Lyon", None, None, day)
    key_change_events = [
        make_event("r", (2, *bo_fields), ms=1),
        make_event("d", (2,), ms=2, lsn=7),
        make_event("c", (3, *bo_fields), ms=2, lsn=7),
    ]
    orders = [
        make_event("r", (order_id, customer_id), ms=1)
        for order_id, customer_id in ((12, 2), (13, 1), (14, 1))
    ]
    gold_rows = [
        (10, " ANA", day),
        (11, "Ana", other_day),
        (12, "Bo", day),
        (13, "Bo", day),
        (14, "Former name", day),
    ]
    columns = ("order_id", "customer_name", "customer_registration_date")
    gold_df = frame(
        spark,
        [dict(zip(columns, row), customer_city="Nice") for row in gold_rows],
        WAREHOUSE_SCHEMA,
    )
    customers = log(spark, "customers", *deleted_customer_events, *key_change_events)
    erased_df = erase_from_gold(
        gold_df, customers, log(spark, "orders", *orders), str(tmp_path / "erased")
    )
    assert_rows(
        erased_df.select(*columns),
        [(10, None, None), *gold_rows[1:4], (14, None, None)],
    )


def test_captures_changes_when_dumps_exceed_broadcast_limit(spark, as_if_large):
    dumps = spark.range(3_000).selectExpr(
        "1L AS order_id", "id DIV 1000 AS total", "timestamp_millis(id) AS dumped_at"
    )
    with patch.object(capture, "MAX_BROADCAST_BYTES", 0):
        changes = capture.capture_changes(dumps, "order_id", "orders")
    assert_rows(
        changes.select("before.total", "after.total", "event_ts_ms"),
        [(0, 1, 1_000), (1, 2, 2_000)],
    )
