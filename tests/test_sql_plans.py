"""Tests that every plan expressible in SQL matches its reference query on realistic, skewed and empty data."""

import sys
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import duckdb
import pyarrow as pa
import pytest

from tests.support.compare import assert_equal_tables
from tests.support.faults import treated_as_large
from tidewake.plans import gold, history, warehouse
from tidewake.plans.catalog import all_plans

PLANS = all_plans()

# These plans compute the same result as another plan in a different way, so they reuse its reference SQL.
EQUIVALENT_SQL = {
    "gold_full_load": gold.GOLD_ORDER_LINES_SQL,
    "stream_live_gold": gold.GOLD_LIVE_WITH_KEYS_SQL,
    "stream_customer_history": history.CUSTOMER_HISTORY_SQL,
    "gold_csv_export": warehouse.WAREHOUSE_ROWS_SQL,
}

REFERENCE_SQL = EQUIVALENT_SQL | {
    name: stated
    for name, plan in PLANS.items()
    if (stated := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["shop", "skewed", "empty"])
def computed(request, spark) -> tuple[duckdb.DuckDBPyConnection, dict[str, Future]]:
    """Run the selected plans on a dataset. They run concurrently because small jobs leave most cores idle."""
    sample = request.getfixturevalue(request.param)
    selected_plans = {
        test.callspec.params["name"]
        for test in request.session.items
        if "computed" in test.fixturenames
    }

    def run_plan(name: str) -> pa.Table:
        return PLANS[name](spark, sample.folder).toArrow()

    with (
        treated_as_large(spark) if request.param == "skewed" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return sample.duck, {
            name: pool.submit(run_plan, name) for name in sorted(selected_plans)
        }


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_plan_matches_reference_sql(computed, name):
    duckdb_conn, futures = computed
    assert_equal_tables(
        futures[name].result(), duckdb_conn.sql(REFERENCE_SQL[name]).to_arrow_table()
    )
