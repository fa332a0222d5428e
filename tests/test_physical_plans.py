"""Tests for the physical plan properties that keep the main jobs efficient at scale."""

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from tests.support.events import make_event, log
from tidewake.functions.instants import utc
from tidewake.operators.narrowing import SmallSide
from tidewake.operators.state import current_state
from tidewake.plans import gold, reports, topics
from tidewake.shop import topic_of
from tidewake.sources.dataset import Dataset
from tidewake.sources.merged import StateTable

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def explain(spark, capsys) -> Iterator[Callable[[DataFrame], str]]:
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield get_physical_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_current_state_shuffles_once_after_map_side_deduplication(spark, shop, explain):
    plan = explain(current_state(Dataset(spark, shop.folder).log("orders"), "order_id"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert "before" not in plan


def test_report_prunes_unused_columns(spark, shop, explain):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)", explain(reports.report_executive(spark, shop.folder))
        )
    )
    assert "total_amount" in read_schemas
    assert not re.search("item_name|price|before|txid", read_schemas)


def test_gold_uses_equi_joins_with_no_shuffle_after_fan_out(spark, shop, explain):
    plan = explain(gold.gold_order_lines(spark, shop.folder))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
    assert plan.partition("Exchange")[0].count("Join") == 3


def test_decoding_pushes_down_topic_filter_and_runs_once_without_shuffle(
    spark, shop, explain
):
    plan = explain(topics.decode_schema_versions(spark, shop.folder))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and f"EqualTo(topic,{topic_of('items')})" in plan


def test_state_lookup_prunes_partitions_by_key_range(spark, tmp_path, explain):
    state = StateTable(spark, str(tmp_path), "payment_id", parent_key="order_id")
    range_size = 2**20
    state.merge(
        log(
            spark,
            "payments",
            *[
                make_event("c", (n * range_size, (9 - n) * range_size), ms=1)
                for n in range(10)
            ],
        )
    )
    boundary_keys_df = spark.range(0, 10 * range_size, 9 * range_size)
    by_key_df = state.read(state.keys_of(boundary_keys_df.toDF("payment_id")))
    by_parent_df = state.referring(SmallSide.measure(boundary_keys_df.toDF("order_id")))
    for df, column in (
        (by_key_df, "payment_id_range"),
        (by_parent_df, "order_id_range"),
    ):
        (partition_filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", explain(df))
        assert sorted(re.findall(rf"{column}#\d+ = (\d+)", partition_filters)) == [
            "0",
            "9",
        ]
        assert sorted(row.payment_id for row in df.collect()) == [0, 9 * range_size]
