"""Tests for deriving current state from CDC logs and CDC events from snapshots."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tests.support.compare import (
    assert_rows,
    assert_dataframes_equal,
    collect_row_counts,
)
from tests.support.events import ms_to_datetime, make_event, log
from tidewake.functions.events import LOG_ORDER, event_field
from tidewake.functions.instants import utc
from tidewake.jobs.retention import (
    PII_FIELDS,
    compact_bronze,
    compact_log,
    erase_deleted,
)
from tidewake.operators.allocation import item_facts
from tidewake.operators.capture import (
    capture_changes,
    build_repair_events,
    snapshot_as_changes,
)
from tidewake.operators.star import Silver
from tidewake.operators.state import current_state
from tidewake.operators.tables import from_records, union_all
from tidewake.shop import ROW_SCHEMAS
from tidewake.sources.dataset import Dataset

DUMP_SCHEMA = "order_id BIGINT, customer_id BIGINT, dumped_at TIMESTAMP"


def owners(events_df: DataFrame, **options) -> dict:
    return dict(
        collect_row_counts(
            current_state(events_df, "order_id", **options), "order_id", "customer_id"
        ).keys()
    )


def test_events_are_ranked_by_timestamp_then_lsn_then_offset_with_nulls_lowest(spark):
    events_df = log(
        spark,
        "orders",
        *[
            make_event("u", (1, 11), ms=20, lsn=1),
            make_event("u", (1, 10), ms=10, lsn=2),
            make_event("u", (1, 12), ms=None, lsn=3),
        ],
        *[
            make_event("u", (2, 21), ms=10, lsn=5),
            make_event("u", (2, 20), ms=10, lsn=4),
            make_event("u", (2, 22), ms=10),
        ],
        *[
            make_event("u", (None, 30), ms=10, lsn=6),
            make_event("u", (None, 31), ms=10, lsn=6),
        ],
    )
    assert owners(events_df) == {1: 11, 2: 21, None: 31}
    assert owners(events_df, order=LOG_ORDER) == {1: 12, 2: 21, None: 31}


def test_deletes_are_ignored_by_default_and_applied_on_request(spark):
    events_df = log(
        spark,
        "orders",
        *[make_event("c", (1, 10), ms=1), make_event("d", (1,), ms=2)],
        *[make_event("d", (2,), ms=1), make_event("c", (2, 20), ms=2)],
        make_event("d", (3,), ms=1),
    )
    assert owners(events_df) == {1: 10, 2: 20}
    assert owners(events_df, deletes="apply") == {2: 20}
    with pytest.raises(ValueError):
        owners(events_df, deletes="keep")


def test_current_state_handles_minimal_log_with_composite_key_and_existing_updated_at(
    spark,
):
    records = [
        (("eu", 1, "old"), 2_147_483_648_001),
        (("eu", 1, "new"), 2_147_483_648_002),
        (("us", 1, "only"), -1),
    ]
    schema = "after STRUCT<`sales region` STRING, `order` INT, updated_at STRING>, event_ts_ms BIGINT"
    assert_rows(
        current_state(from_records(spark, records, schema), ["sales region", "order"]),
        [
            ("eu", 1, datetime(2038, 1, 19, 3, 14, 8, 2000), 2_147_483_648_002),
            ("us", 1, datetime(1969, 12, 31, 23, 59, 59, 999_000), -1),
        ],
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 2), min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_replaying_captured_changes_reproduces_latest_snapshot(spark, snapshots):
    rows = [
        (*row, ms_to_datetime(index))
        for index, snapshot in enumerate(snapshots)
        for row in snapshot.items()
    ]
    events_df = capture_changes(
        from_records(spark, rows, DUMP_SCHEMA), "order_id", "orders", with_snapshot=True
    )
    assert owners(events_df, deletes="apply") == snapshots[-1]


def test_repair_backfills_missing_events_and_preserves_later_changes(spark):
    events_df = log(
        spark,
        "orders",
        make_event("c", (1, 10), ms=1),
        make_event("c", (2, 20), ms=500, commit_ms=1),
        make_event("c", (3, 30), ms=1),
        make_event("u", (4, 41), ms=200),
    )
    snapshot_df = from_records(
        spark,
        [(*row, ms_to_datetime(100)) for row in {1: 10, 2: 21, 4: 40, 5: 50}.items()],
        DUMP_SCHEMA,
    )
    repaired_df = union_all(
        [events_df, build_repair_events(events_df, snapshot_df, "order_id", "orders")]
    )
    assert owners(repaired_df, deletes="apply") == {1: 10, 2: 21, 4: 41, 5: 50}
    assert build_repair_events(repaired_df, snapshot_df, "order_id", "orders").isEmpty()


def test_compaction_preserves_state_and_is_idempotent(spark, awkward, tmp_path):
    events_df = Dataset(spark, awkward.folder).log("orders")
    cutoff = utc("2024-08-01")
    compacted_df = compact_bronze(
        events_df, "order_id", cutoff, str(tmp_path / "compacted")
    )
    assert compacted_df.count() < events_df.count()
    for delete_mode in ("ignore", "apply"):
        assert_dataframes_equal(
            current_state(compacted_df, "order_id", delete_mode),
            current_state(events_df, "order_id", delete_mode),
        )
    assert_dataframes_equal(compact_log(compacted_df, "order_id", cutoff), compacted_df)


def test_compaction_keeps_distinct_events_without_log_position(spark):
    snapshot_df = from_records(
        spark,
        [(order_id, 0, ms_to_datetime(100)) for order_id in range(3)],
        DUMP_SCHEMA,
    )
    events_df = union_all(
        [
            log(spark, "orders", make_event("c", (9, 90), ms=1)),
            snapshot_as_changes(snapshot_df, "orders"),
        ]
    )
    assert_dataframes_equal(
        compact_log(union_all([events_df, events_df]), "order_id", ms_to_datetime(50)),
        events_df,
    )


def test_pii_erasure_preserves_schema_and_is_idempotent(spark, tmp_path):
    # The customer names are fictional.
    events_df = log(
        spark,
        "customers",
        *[make_event("c", (1, "Ana"), ms=1), make_event("d", (1, "Ana"), ms=2)],
        *[make_event("d", (2, "Bo"), ms=1), make_event("c", (2, "Bo"), ms=2)],
    )
    erased_df = erase_deleted(
        events_df, "customer_id", PII_FIELDS, str(tmp_path / "once")
    )
    assert spark.read.parquet(str(tmp_path / "once")).schema == events_df.schema
    names_df = erased_df.select(
        event_field("customer_id"), event_field("customer_name")
    )
    assert_rows(names_df, [(1, None), (1, None), (2, "Bo"), (2, "Bo")])
    assert_dataframes_equal(
        erase_deleted(erased_df, "customer_id", PII_FIELDS, str(tmp_path / "twice")),
        erased_df,
    )


def test_revenue_shares_sum_exactly_to_order_total(spark):
    def make_df(table: str, rows: list[tuple]) -> DataFrame:
        return from_records(spark, rows, ROW_SCHEMAS[table])

    prices = {
        "a": (1, Decimal(5)),
        "b": (1, Decimal(5)),
        "c": (1, Decimal(5)),
        "d": (2, None),
        "e": (2, Decimal(-1)),
    }
    tables = {
        "orders": make_df(
            "orders",
            [(1, None, None, Decimal("10.00")), (2, None, None, Decimal("-0.03"))],
        ),
        "items": make_df(
            "items",
            [
                (item_id, order_id, None, None, price)
                for item_id, (order_id, price) in prices.items()
            ],
        ),
        "payments": make_df("payments", []),
    }
    expected_shares = {
        "a": "3.33",
        "b": "3.33",
        "c": "3.34",
        "d": "-0.01",
        "e": "-0.02",
    }
    facts_df = item_facts(Silver(tables)).select("item_id", "revenue_share")
    assert_rows(
        facts_df,
        [(item_id, Decimal(share)) for item_id, share in expected_shares.items()],
    )
