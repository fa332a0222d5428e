"""Test star schema surrogate keys, placeholder rows and retries against hand-computed results."""

from tests.support.compare import assert_rows, collect_row_counts
from tests.support.events import make_event, log
from tests.support.faults import crash_before_commit
from tidewake.jobs.dimensional import StarSchema
from tidewake.operators.star import Silver
from tidewake.operators.state import to_silver_rows


def make_silver(spark, **rows_by_table: list[tuple]) -> Silver:
    logs = {
        table: log(spark, table, *[make_event("c", row, ms=1) for row in rows])
        for table, rows in rows_by_table.items()
    }
    return Silver(
        {table: to_silver_rows(events_df) for table, events_df in logs.items()}
    )


def test_surrogate_keys_are_stable_across_failure_retry_and_rerun(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    items = [("a", 1, "pen"), ("b", 2, "Pen"), ("orphan", 99, "ink")]
    star.load(
        make_silver(spark, customers=[], orders=[(1, 50), (2, None)], items=items)
    )
    assert_rows(star.products.read(), [(1, "Pen", None), (2, "pen", None)])
    assert_rows(
        star.customers.read(), [(0, None, None, None, True), (1, 50, None, None, True)]
    )

    items = [("a", 1, "pen"), ("c", 3, "Ink"), ("d", 3, None)]
    updated_silver = make_silver(
        spark,
        customers=[(50, "Ada"), (None, "Nobody")],
        orders=[(1, 50), (3, 7)],
        items=items,
    )
    with crash_before_commit(star.facts):
        star.load(updated_silver)
    assert_rows(
        star.read().select("item_id", "item_name", "customer_name"),
        [("a", "pen", "Ada"), ("b", "Pen", None)],
    )

    star = StarSchema(spark, str(tmp_path))
    tables = star.tables.values()
    assert star.load(updated_silver) == {"facts": 3, "products": 4, "customers": 3}
    assert_rows(
        star.products.read().drop("item_category"),
        [(1, "Pen"), (2, "pen"), (3, None), (4, "Ink")],
    )
    customers_df = star.customers.read().drop("customer_country")
    assert_rows(
        customers_df, [(0, None, None, True), (1, 50, "Ada", False), (2, 7, None, True)]
    )
    assert_rows(
        star.facts.read().drop("order_date", "item_price"),
        [("a", 1, 2, 1), ("c", 3, 4, 2), ("d", 3, 3, 2)],
    )

    rows_before_rerun = [collect_row_counts(table.read()) for table in tables]
    star.load(updated_silver)
    assert [collect_row_counts(table.read()) for table in tables] == rows_before_rerun
