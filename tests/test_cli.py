"""End-to-end CLI tests, from message ingestion to exports and reports."""

import io
import json
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_matches_sql, assert_dataframes_equal
from tests.support.decoded import include_decoded_messages
from tidewake.cli import analysis, main
from tidewake.cli.streams import STREAMS
from tidewake.functions.instants import utc
from tidewake.operators.capture import latest_snapshot
from tidewake.operators.tables import has_rows
from tidewake.plans import sql
from tidewake.plans.gold import GOLD_AS_OF_SQL, PAST_INSTANT
from tidewake.plans.warehouse import WAREHOUSE_NEWEST_VERSIONS_SQL
from tidewake.shop import TABLES, get_column_names
from tidewake.sources.csv import read_csv
from tidewake.sources.dataset import WAREHOUSE_SCHEMA, Dataset


def run(*args) -> dict:
    with redirect_stdout(io.StringIO()) as stdout:
        assert main(list(map(str, args))) == 0
    return json.loads(stdout.getvalue())


@pytest.fixture(scope="module")
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward.folder)


@pytest.fixture(scope="module")
def topics(data) -> list[str]:
    return [
        "--feed",
        data.path("change_messages"),
        "--registry",
        data.path("registry_replies"),
    ]


@pytest.fixture(scope="module")
def lake(topics, tmp_path_factory) -> Path:
    """Build a lake with the dataset's messages loaded into bronze and silver."""
    root = tmp_path_factory.mktemp("lake")
    run("ingest", *TABLES, "--lake", root, *topics)
    assert {table["status"] for table in run("silver", "--lake", root).values()} == {
        "refreshed"
    }
    return root


def test_ingest_requires_table_argument(topics, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["ingest", "--lake", str(tmp_path), *topics])
    assert exc_info.value.code == 2 and "required: table" in capsys.readouterr().err


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            [
                "gold",
                "--lake",
                str(tmp_path / "nowhere"),
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        == 1
    )


def test_gold_loads_into_database_and_exports_to_csv(
    spark, awkward, lake, database_url, tmp_path
):
    assert run("gold", "--lake", lake, "--warehouse", database_url)["outcome"] == "full"
    assert (
        run("refresh", "--lake", lake, "--warehouse", database_url)["gold"][
            "rows_appended"
        ]
        == 0
    )
    run("export", "--warehouse", database_url, "--output", tmp_path / "csv")
    exported_df = read_csv(spark, str(tmp_path / "csv"), WAREHOUSE_SCHEMA)
    assert_matches_sql(
        exported_df,
        awkward.duck,
        f"FROM {sql.gold_orders_query(sql.silver)}".replace("bronze_", "decoded_"),
    )


def test_silver_accepts_custom_table_and_composite_key(spark, awkward, data, tmp_path):
    table_args = [
        "--archive",
        f"buyers={data.path('bronze_orders')}",
        "--key",
        "buyers=customer_id,order_date",
    ]
    keys_sql = "SELECT DISTINCT after.customer_id, after.order_date FROM bronze_orders WHERE after IS NOT NULL"
    assert run("silver", "--lake", tmp_path, *table_args)["buyers"]["rows"] == len(
        awkward.duck.sql(keys_sql)
    )


def test_published_dumps_can_be_ingested_and_need_no_repair(spark, data, tmp_path):
    dump_args = ["--dumps", data.path("order_dumps")]
    registry_args = ["--registry", data.path("registry_replies")]
    run("publish", "orders", *dump_args, *registry_args, "--output", tmp_path / "feed")
    run(
        "ingest",
        "orders",
        "--strict",
        "--lake",
        tmp_path,
        "--feed",
        tmp_path / "feed",
        *registry_args,
    )
    path_args = [
        "--lake",
        tmp_path,
        "--feed",
        tmp_path / "feed",
        "--output",
        tmp_path / "balance",
    ]
    run("inspect", "reconcile-ingest", "--tables", "orders", *path_args)
    reconciliation_df = spark.read.parquet(str(tmp_path / "balance"))
    assert reconciliation_df.selectExpr(
        "every(in_bronze = messages - tombstones)"
    ).first()[0]
    run("silver", "--lake", tmp_path, "--key", "orders=order_id", "--deletes", "apply")
    orders_df = spark.read.parquet(str(tmp_path / "silver" / "orders_current")).select(
        get_column_names("orders")
    )
    assert_dataframes_equal(
        orders_df, latest_snapshot(data.read("order_dumps")).drop("dumped_at")
    )
    assert run("repair", "orders", "--lake", tmp_path, *dump_args) == {"repairs": 0}


def test_log_bootstrapped_from_snapshot_merges_incrementally(spark, data, tmp_path):
    dumps_df = data.read("order_dumps")
    dumps_df.where(col("dumped_at") < utc("2024-04-01")).write.parquet(
        str(tmp_path / "first")
    )
    run("snapshot", "orders", "--lake", tmp_path, "--dumps", tmp_path / "first")
    run("merge", "orders", "--lake", tmp_path)
    run("repair", "orders", "--lake", tmp_path, "--dumps", data.path("order_dumps"))
    run("merge", "orders", "--lake", tmp_path, "--output", tmp_path / "result")
    orders_df = spark.read.parquet(str(tmp_path / "result")).select(
        get_column_names("orders")
    )
    assert_dataframes_equal(orders_df, latest_snapshot(dumps_df).drop("dumped_at"))


def test_new_lake_accepts_compacted_log_as_archive(
    spark, awkward, data, topics, tmp_path
):
    old_lake_args = [
        "--lake",
        tmp_path / "old",
        "--archive",
        f"orders={data.path('bronze_orders')}",
    ]
    new_lake_args = [
        "--lake",
        tmp_path / "new",
        "--archive",
        f"orders={tmp_path / 'compacted'}",
    ]
    run(
        "compact",
        "orders",
        *old_lake_args,
        "--keep-from",
        "2024-08-01",
        "--output",
        tmp_path / "compacted",
    )
    run("merge", "orders", *new_lake_args)
    run("ingest", "orders", *new_lake_args, *topics)
    run("merge", "orders", *new_lake_args, "--output", tmp_path / "result")
    expected_sql = include_decoded_messages(f"FROM {sql.live('orders')}")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), awkward.duck, expected_sql
    )


def test_export_newest_writes_latest_versions(spark, awkward, data, tmp_path):
    run(
        "export",
        "--warehouse",
        data.path("warehouse_rows"),
        "--newest",
        "--output",
        tmp_path / "csv",
    )
    exported_df = read_csv(spark, str(tmp_path / "csv"), WAREHOUSE_SCHEMA)
    assert_matches_sql(exported_df, awkward.duck, WAREHOUSE_NEWEST_VERSIONS_SQL)


def test_gold_as_of_writes_point_in_time_snapshot(spark, awkward, lake, tmp_path):
    run(
        "gold-as-of", PAST_INSTANT.date(), "--lake", lake, "--output", tmp_path / "gold"
    )
    expected_sql = GOLD_AS_OF_SQL.replace("bronze_", "decoded_")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gold")), awkward.duck, expected_sql
    )


def test_star_exports_tables_as_parquet(spark, lake, tmp_path):
    row_counts = run("star", "--lake", lake, "--output", tmp_path)
    assert row_counts["facts"] and row_counts == {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in row_counts
    }


def test_undo_full_history_deletes_all_rows(spark, lake, tmp_path):
    window_args = ["--start", "1900-01-01", "--end", "2100-01-01"]
    result = run("undo", "payments", "--lake", lake, *window_args, "--output", tmp_path)
    assert result["corrections"].keys() == {"d"} and not has_rows(
        spark.read.parquet(str(tmp_path / "table"))
    )


def test_drift_reports_schema_fields_for_selected_table(spark, topics, tmp_path):
    run("drift", "--tables", "orders", *topics, "--output", tmp_path / "drift")
    fields = [
        row.field_name for row in spark.read.parquet(str(tmp_path / "drift")).collect()
    ]
    assert sorted(fields) == sorted([*get_column_names("orders"), "note"])


def test_maintenance_commands(data, lake, tmp_path):
    assert run(
        "replay", "items", "--lake", lake, "--registry", data.path("registry_replies")
    ) == {"recovered": 0}
    assert run(
        "compact",
        "items",
        "--lake",
        lake,
        "--keep-from",
        "2024-08-01",
        "--output",
        tmp_path / "a",
    )["events"]
    assert run("erase", "customers", "--lake", lake, "--output", tmp_path / "b")
    assert run("validate", "--lake", lake, "--output", tmp_path / "c")[
        "items"
    ].keys() == {"valid", "quarantine"}


def test_erase_warehouse_redacts_deleted_customers(spark, data, lake, tmp_path):
    run(
        "erase-warehouse",
        "--lake",
        lake,
        "--warehouse",
        data.path("warehouse_rows"),
        "--output",
        tmp_path / "copy",
    )
    before_df = data.read("warehouse_rows")
    after_df = spark.read.parquet(str(tmp_path / "copy"))
    assert after_df.count() == before_df.count()
    assert (
        after_df.dropna(subset="customer_name").count()
        < before_df.dropna(subset="customer_name").count()
    )


@pytest.mark.parametrize("name", analysis.TOPIC_REPORTS)
def test_every_topic_report_produces_rows(spark, data, lake, name, tmp_path):
    run(
        "inspect",
        name,
        "--lake",
        lake,
        "--feed",
        data.path("change_messages"),
        "--output",
        tmp_path / "result",
    )
    assert has_rows(spark.read.parquet(str(tmp_path / "result")))


def test_monitor_reports_no_lag_when_lake_is_up_to_date(data, lake):
    alerts = run("monitor", "--lake", lake, "--feed", data.path("change_messages"))[
        "open_alerts"
    ]
    assert not [alert for alert in alerts if alert.endswith("lagging")]


@pytest.mark.parametrize("seed", [[], ["--seed"]])
def test_upsert_from_topic_with_and_without_seed(
    spark, awkward, lake, topics, seed, tmp_path
):
    path_args = [
        "--lake",
        tmp_path,
        "--bronze-root",
        lake / "bronze",
        "--output",
        tmp_path / "result",
    ]
    run("upsert", "payments", *path_args, *topics, *seed)
    expected_sql = f"FROM {sql.live('payments')}".replace("bronze_", "decoded_")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), awkward.duck, expected_sql
    )
    assert run("unused", tmp_path / "streams" / "upsert-payments" / "state") == {
        "folders": []
    }


@pytest.mark.parametrize("name", STREAMS)
def test_every_stream_produces_rows_from_bronze(spark, lake, name, tmp_path):
    run("stream", name, "--lake", lake, "--output", tmp_path / "result")
    assert has_rows(spark.read.parquet(str(tmp_path / "result")))


@pytest.mark.parametrize(
    "command",
    [
        *[f"report {name}" for name in analysis.SILVER_REPORTS | analysis.LOG_REPORTS],
        *[f"history {name} items" for name in analysis.HISTORY_VIEWS],
        "predict demand --as-of 2024-08-01",
    ],
)
def test_every_analysis_command_writes_output(spark, lake, command, tmp_path):
    run(*command.split(), "--lake", lake, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).columns


def test_predefined_query_writes_csv(data, tmp_path):
    run(
        "query",
        "audit_offset_gaps",
        "--dataset",
        data.folder,
        "--output",
        tmp_path / "gaps",
        "--csv",
    )
    assert (
        next((tmp_path / "gaps").glob("*.csv"))
        .read_text()
        .startswith("topic,kafka_partition,gap_start")
    )
