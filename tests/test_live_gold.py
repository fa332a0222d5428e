"""Test LiveGold edge cases and table scan counts. All names and events are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import unix_millis

from tests.support.compare import assert_rows
from tests.support.events import make_event, log
from tests.support.faults import written_plans
from tidewake.jobs.live_gold import LiveGold
from tidewake.operators import joins
from tidewake.shop import TABLES
from tidewake.sources.dataset import Dataset
from tidewake.sources.files import list_names
from tidewake.sources.merged import StateTable
from tidewake.streaming.upsert import start_live_gold

INITIAL_EVENTS = {
    "customers": [
        make_event("c", (1, "Ana"), ms=2),
        make_event("c", (None, "Nobody"), ms=90),
    ],
    "orders": [
        make_event("c", (1, 1), ms=1),
        make_event("c", (2, None), ms=1),
        make_event("c", (None, 1), ms=90),
    ]
    * 2,
    "items": [
        make_event("c", ("a", 1), ms=3),
        make_event("c", ("b", 1), ms=7),
        {**make_event("c", (None, 2), ms=1), "event_ts_ms": None},
        make_event("c", ("c", None), ms=90),
    ],
    "payments": [make_event("c", (1, 1), ms=5), make_event("c", (2, None), ms=90)],
    "shippings": [],
}


@pytest.fixture
def job(spark, tmp_path) -> LiveGold:
    return LiveGold(spark, str(tmp_path / "job"), stamp_any_change=True)


def apply(job: LiveGold, **events: list[dict]) -> None:
    job.apply({table: log(job.spark, table, *rows) for table, rows in events.items()})


def read_update_times(job: LiveGold) -> DataFrame:
    return job.read().select(
        "order_id", "item_id", "customer_name", unix_millis("updated_at")
    )


def test_updated_at_tracks_active_related_rows_despite_nulls_and_duplicates(job):
    apply(job, **INITIAL_EVENTS)
    assert_rows(
        read_update_times(job),
        [(1, "a", "Ana", 7), (1, "b", "Ana", 7), (2, None, None, 1)],
    )
    order_updates = [make_event("u", (1, None), ms=4), make_event("u", (2, 1), ms=4)]
    apply(
        job,
        orders=order_updates * 2,
        items=[make_event("d", ("b",), ms=9)],
        shippings=[],
    )
    assert_rows(read_update_times(job), [(1, "a", None, 5), (2, None, "Ana", 4)])


def test_build_with_change_timestamps_scans_each_table_once(job):
    with written_plans() as plans:
        apply(job, **INITIAL_EVENTS)
    assert plans[f"{job.table.folder.path}/commit=1-0"].count("FileScan") == len(TABLES)


def test_incremental_update_looks_up_orders_once_without_cache_warmup_job(job):
    apply(job, **INITIAL_EVENTS)
    orders_state = job.states["orders"]
    with (
        patch.object(orders_state, "stored", wraps=orders_state.stored) as mock_stored,
        patch.object(DataFrameWriter, "save") as mock_save,
    ):
        apply(job, payments=[make_event("c", (3, 2), ms=8)])
    # Change detection passes the commits to read by keyword; a full-state lookup has no keyword arguments.
    assert sum(not call.kwargs for call in mock_stored.call_args_list) == 1
    assert not mock_save.called
    assert_rows(read_update_times(job).where("order_id = 2"), [(2, None, None, 8)])


def test_rebuild_plan_does_not_repeat_affected_order_lookup(job):
    apply(job, **INITIAL_EVENTS)
    with written_plans() as plans:
        apply(job, customers=[make_event("u", (1, "Bo"), ms=8)])
    assert "max_by" not in plans[f"{job.table.folder.path}/commit=2-0"]
    assert sorted(list_names(job.spark, job.path)) == ["gold", "state"]
    assert_rows(
        read_update_times(job),
        [(1, "a", "Bo", 8), (1, "b", "Bo", 8), (2, None, None, 1)],
    )


def test_stream_scans_batch_once_and_reuses_it_for_hot_key_detection(
    spark, job, tmp_path
):
    for table, events in INITIAL_EVENTS.items():
        log(spark, table, *events).write.parquet(f"{tmp_path}/bronze_{table}.parquet")
    streams = Dataset(spark, str(tmp_path)).log_streams()
    original_merge = StateTable.merge
    cache_loaded_flags = []

    def record_cache_status_and_merge(state: StateTable, events: DataFrame) -> None:
        cache = (
            events._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
            .head()
            .cacheBuilder()
        )
        cache_loaded_flags.append(cache.isCachedColumnBuffersLoaded())
        original_merge(state, events)

    with (
        patch.object(StateTable, "merge", record_cache_status_and_merge),
        patch.object(
            joins, "find_hot_keys", wraps=joins.find_hot_keys
        ) as mock_find_hot_keys,
    ):
        start_live_gold(streams, job, f"{tmp_path}/checkpoint").awaitTermination()
    assert cache_loaded_flags == [True] * len(TABLES)
    assert [
        df.inputFiles()
        for call in mock_find_hot_keys.call_args_list
        for df in call.args[0]
    ] == [[]] * 4
    assert_rows(
        read_update_times(job),
        [(1, "a", "Ana", 7), (1, "b", "Ana", 7), (2, None, None, 1)],
    )


def test_find_hot_keys_estimates_row_count_from_precomputed_sample(spark):
    skewed_df = spark.range(100_000).selectExpr("if(id % 5 = 0, 7, id) AS key")
    (hot_key,) = joins.find_hot_keys(
        [joins.with_sample_flag(skewed_df)], joins.key_hash(skewed_df, "key")
    )
    assert hot_key.rows == pytest.approx(20_000, rel=0.25)


def test_stream_salts_join_for_order_with_many_items(spark, job, tmp_path):
    items = [
        make_event("c", (f"i{n}", 1 if n % 5 == 0 else n + 2), ms=n)
        for n in range(30_000)
    ]
    for table, events in {**INITIAL_EVENTS, "items": items}.items():
        log(spark, table, *events).write.parquet(f"{tmp_path}/bronze_{table}.parquet")
    with written_plans() as plans:
        start_live_gold(
            Dataset(spark, str(tmp_path)).log_streams(), job, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert "_salt" in plans[f"{job.table.folder.path}/commit=1-0"]
    assert_rows(read_update_times(job).drop("item_id"), [(1, "Ana", 29_995)] * 6_000)
