"""Tests for the silver refresh and the gold load, targeting a directory and an embedded database (no open port)."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
)
from tests.support.events import ms_to_datetime, make_event, log
from tests.support.faults import crash_before_commit, get_parquet_mtimes
from tidewake.jobs.gold import upsert_gold
from tidewake.jobs.silver import refresh_silver
from tidewake.jobs.validation import get_valid_rows, validate_silver
from tidewake.operators.star import Silver, build_gold
from tidewake.operators.state import to_silver_rows
from tidewake.operators.tables import has_rows
from tidewake.plans.warehouse import WAREHOUSE_UPSERT_SQL
from tidewake.session import run_concurrently
from tidewake.shop import TABLES
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.dataset import Dataset
from tidewake.sources.files import write_parquet
from tidewake.sources.lake import Lake


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def write_silver_tables(lake: Lake, order_event_times: dict[int, int]) -> None:
    """Write silver tables with orders at the given event times and two matching items for each of orders 1 to 4."""
    events = {
        "orders": [
            make_event("u", (order_id,), ms)
            for order_id, ms in order_event_times.items()
        ],
        "items": [
            make_event("c", (f"{n}{suffix}", n, "pen"), ms=1)
            for n in range(1, 5)
            for suffix in "ab"
        ],
    }

    def write_table(table: str) -> None:
        silver_df = to_silver_rows(log(lake.spark, table, *events.get(table, [])))
        write_parquet(silver_df.coalesce(1), lake.silver_path(table), "overwrite")

    run_concurrently(lake.spark, write_table, TABLES)


def test_refresh_skips_unusable_tables_and_preserves_their_silver_data(spark, lake):
    write_silver_tables(lake, {1: 10})
    mtimes_before = get_parquet_mtimes(lake.silver_path("items"))
    lake.bronze("orders").append(
        log(spark, "orders", make_event("c", (2,), ms=1), make_event("u", (2,), ms=2))
    )
    lake.bronze("items").append(log(spark, "items", make_event("d", ("1a",), ms=2)))
    lake.bronze("payments").append(log(spark, "shippings", make_event("c", (1,), ms=1)))
    Path(lake.bronze("shippings").path).mkdir()
    assert {
        result.table: (result.status, result.reason, result.rows_written)
        for result in refresh_silver(lake)
    } == {
        "customers": ("skipped", "missing", 0),
        "orders": ("refreshed", None, 1),
        "items": ("skipped", "no_after_images", 0),
        "payments": ("skipped", "missing_key", 0),
        "shippings": ("skipped", "no_after_images", 0),
    }
    assert get_parquet_mtimes(lake.silver_path("items")) == mtimes_before
    assert_rows(
        spark.read.parquet(f"{lake.root}/silver/orders_current").select(
            "order_id", "event_ts_ms"
        ),
        [(2, 2)],
    )


def test_refresh_skips_table_with_missing_archive(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), {"orders": str(tmp_path / "gone")})
    lake.bronze("orders").append(log(spark, "orders", make_event("c", (1,), ms=1)))
    assert [
        result.reason for result in refresh_silver(lake, {"orders": "order_id"})
    ] == ["missing"]


def test_refresh_accepts_external_bronze_without_validation_or_offset_columns(
    spark, lake
):
    events_df = log(
        spark, "orders", make_event("c", (1, 10), ms=1), make_event("u", (1, 11), ms=2)
    )
    events_df.drop("kafka_partition", "kafka_offset").write.parquet(
        lake.bronze("orders").path
    )
    lake.bronze("orders").append(log(spark, "orders", make_event("c", (2, 20), ms=1)))
    refresh_silver(lake, {"orders": "order_id"})
    assert_rows(
        lake.read_silver(["orders"])["orders"].select("order_id", "customer_id"),
        [(1, 11), (2, 20)],
    )


def test_corrupt_bronze_raises_and_preserves_silver(spark, lake):
    write_silver_tables(lake, {1: 10})
    for order_id in range(2):
        lake.bronze("orders").append(
            log(spark, "orders", make_event("c", (order_id,), ms=1)).coalesce(1)
        )
    # Corrupt only the first column so that nothing fails until the job that overwrites silver.
    with max(get_parquet_mtimes(lake.bronze("orders").added_path)).open("r+b") as file:
        file.write(b"damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh_silver(lake, {"orders": "order_id"})
    assert_rows(
        lake.read_silver(["orders"])["orders"].select("order_id", "event_ts_ms"),
        [(1, 10)],
    )


def test_gold_builds_from_valid_rows_only(spark, lake):
    write_silver_tables(lake, {1: 10})
    orders_df = log(
        spark,
        "orders",
        *[
            make_event("c", (n, 7, None, Decimal(amount)), ms=1)
            for n, amount in ((1, 5), (2, -5))
        ],
    )
    items_df = log(
        spark,
        "items",
        *[make_event("c", (f"i{n}", n, "pen", None, Decimal(5)), ms=1) for n in (1, 2)],
    )
    silver = Silver(
        {
            **lake.read_silver().tables,
            "orders": to_silver_rows(orders_df),
            "items": to_silver_rows(items_df),
        }
    )
    validated = validate_silver(spark, silver, lake.path("validated"))
    assert_rows(build_gold(get_valid_rows(validated)).select("order_id"), [(1,)])


def test_has_rows_short_circuits_without_scanning_later_partitions(spark):
    df = spark.range(8, numPartitions=8)
    assert has_rows(df.where("if(id = 0, true, raise_error('read too far'))"))
    assert has_rows(df.where("id = 7").selectExpr("NULL AS id"))
    assert not has_rows(df.where("id > 7"))


def test_in_place_upsert_is_atomic_and_idempotent(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward.folder)
    target = AtomicParquetTable(spark, str(tmp_path / "warehouse"))
    target.append(dataset.read("warehouse_rows"))
    with crash_before_commit(target):
        upsert_gold(target.read(), dataset.logs(), target)
    assert_dataframes_equal(target.read(), dataset.read("warehouse_rows"))
    for _ in range(2):
        upsert_gold(target.read(), dataset.logs(), target)
        assert_matches_sql(target.read(), awkward.duck, WAREHOUSE_UPSERT_SQL)
