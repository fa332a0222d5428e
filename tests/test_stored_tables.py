"""Tests for Parquet tables with atomic commits and the table types built on them."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_rows, assert_dataframes_equal
from tests.support.events import make_event, log
from tests.support.faults import crash_before_commit, get_parquet_mtimes
from tidewake.operators.tables import from_records
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.csv import export_csv
from tidewake.sources.files import MissingTableError, read_parquet, write_parquet
from tidewake.sources.merged import AppendTable, GroupTable, StateTable
from tidewake.sources.monthly import MonthlyTable


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_unwritten_table_does_not_exist_and_raises_on_read(spark, path):
    assert not AtomicParquetTable(spark, path).exists()
    with pytest.raises(MissingTableError):
        AtomicParquetTable(spark, path).read()


def test_new_reader_sees_every_commit_and_can_read_commit_ranges(spark, path):
    writer = AtomicParquetTable(spark, path)
    for version in range(1, 7):
        writer.append(
            spark.range(version, version + 1, numPartitions=1), {"last": version}
        )
        assert AtomicParquetTable(spark, path).head().progress == {"last": version}
    assert ids(AtomicParquetTable(spark, path).read(after=2, through=4)) == [3, 4]
    assert ids(writer.read(after=6)) == []


def test_failed_writes_are_not_visible_to_readers(spark, path):
    table = AtomicParquetTable(spark, path)
    table.append(spark.range(1))
    with crash_before_commit(table):
        table.append(spark.range(10, 20))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('bad row')) AS id")
        )
    assert ids(table.read()) == [0]
    table.append(spark.range(1, 2))
    assert ids(AtomicParquetTable(spark, path).read()) == [0, 1]
    assert f"{path}/commit=2-0" in table.unused_folders()


def test_replace_can_read_own_table_and_preserves_snapshot_isolation(spark, path):
    table = AtomicParquetTable(spark, path)
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [10, 11, 12])
    assert table.unused_folders() == [f"{path}/commit=1-0"]


def test_slower_writer_fails_on_commit_conflict(spark, path):
    slow_writer = AtomicParquetTable(spark, path)
    fast_writer = AtomicParquetTable(spark, path)
    staged = slow_writer.stage(spark.range(1))
    fast_writer.append(spark.range(5, 6))
    with pytest.raises(FileExistsError):
        slow_writer.publish(staged)
    assert ids(slow_writer.read()) == [5]


def test_schema_evolution_supports_added_and_dropped_nested_fields(spark, path):
    table = AtomicParquetTable(spark, path)
    for fields in ("1 AS id, 'x' AS old", "2 AS id, true AS new"):
        table.append(spark.sql(f"SELECT struct({fields}) AS image"))
    assert_rows(table.read().select("image.*"), [(1, "x", None), (2, None, True)])


def test_append_does_not_commit_temporary_files_from_killed_job(spark, path):
    spark.range(5, 6).write.parquet(
        f"{path}/_temporary/0/task_202401010000000000000000000_0000_m_000000"
    )
    assert write_parquet(spark.range(2), path, "append") == 2
    assert ids(read_parquet(spark, path)) == [0, 1]


@pytest.mark.parametrize("max_appends", [1, 200])
def test_out_of_order_event_does_not_overwrite_newer_update_or_delete(
    spark, path, max_appends
):
    state = StateTable(spark, path, "order_id")
    state.max_appends = max_appends
    batches = [
        [make_event("c", (order_id, 0), ms=1) for order_id in range(30)],
        [make_event("u", (1, 11), ms=5), make_event("d", (2,), ms=5)],
        [make_event("u", (1, 10), ms=3), make_event("u", (2, 20), ms=3)],
    ]
    for batch in batches:
        state.merge(log(spark, "orders", *batch))
        state.compact_if_due()
    assert_rows(
        state.read().where("order_id < 4").select("order_id", "customer_id"),
        [(0, 0), (1, 11), (3, 0)],
    )
    assert state.folder.head().table_rows == (30 if max_appends == 1 else 34)


@pytest.mark.parametrize("max_appends", [1, 200])
def test_replace_groups_overwrites_and_deletes_entire_groups(spark, path, max_appends):
    def make_df(*rows: tuple) -> DataFrame:
        return from_records(spark, rows, "key INT, line STRING")

    table = GroupTable(spark, path, "key")
    table.max_appends = max_appends
    table.replace_groups(make_df((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.replace_groups(
        make_df((1, "f"), (1, "f")), groups=make_df((1, None), (2, None), (None, None))
    )
    table.compact_if_due()
    table.replace_groups(make_df((2, "g")))
    assert_rows(table.read(), [(1, "f"), (1, "f"), (2, "g"), (3, "d")])
    assert_rows(table.read(table.keys_of(make_df((2, None), (None, None)))), [(2, "g")])


def test_compaction_merges_small_appends_without_rewriting_large_part(spark, path):
    table = AppendTable(spark, path, "id")
    table.max_appends, table.min_rows_to_compact = 3, 100
    table.append(spark.range(1_000))
    for row_id in range(1_000, 1_008):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        table.compact_if_due()
        parts = table.folder.head().parts
        assert parts[0].number == 1 and len(parts) <= 3
    assert ids(table.read()) == list(range(1_008))


def test_refresh_rewrites_only_changed_month_partitions(spark, path):
    def make_df(*rows: tuple) -> DataFrame:
        return from_records(
            spark,
            [(n, month and date(2024, month, 1)) for n, month in rows],
            "id INT, month DATE",
        )

    table = MonthlyTable(spark, path, "month")
    expected_df = make_df((1, 1), (2, 2), (3, 2), (4, None), (5, 4))
    table.refresh(make_df((1, 1), (2, 2), (3, 3), (4, None)))
    mtimes_before = get_parquet_mtimes(path)
    actions = {
        change.month and change.month.month: change.action
        for change in table.refresh(expected_df)
    }
    assert actions == {1: "kept", 2: "replaced", 3: "removed", 4: "added", None: "kept"}
    assert_dataframes_equal(table.read(), expected_df)
    assert_dataframes_equal(spark.read.parquet(path), expected_df)
    unchanged_files = get_parquet_mtimes(path).items() & mtimes_before.items()
    assert {file.parent.name for file, _ in unchanged_files} == {
        "month=2024-01-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    }
    assert {change.action for change in table.refresh(expected_df)} == {"kept"}


def test_csv_export_writes_header_per_file_and_distinguishes_null_from_empty_string(
    spark, path
):
    df = from_records(
        spark, [(1, None), (2, ""), (3, 'say "hi", \\')], "id INT, text STRING"
    )
    export_csv(df.coalesce(1), path, rows_per_file=2)
    file_contents = sorted(file.read_text() for file in Path(path).glob("*.csv"))
    assert file_contents == ['id,text\n1,\n2,""\n', 'id,text\n3,"say ""hi"", \\"\n']
    with pytest.raises(Exception, match="already exists"):
        export_csv(df, path)
