"""Helpers for injecting faults and inspecting Spark partition skew and physical plans."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from tidewake.operators import joins
from tidewake.sources.committed import AtomicParquetTable


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before_commit(folder: AtomicParquetTable) -> Iterator[None]:
    """Inject a crash after the table's files are written but before the commit, and assert that the block fails."""
    original_publish = AtomicParquetTable.publish

    def publish_or_crash(self: AtomicParquetTable, *args):
        if self.path == folder.path:
            raise SimulatedCrash("crashed on cue")
        return original_publish(self, *args)

    with patch.object(AtomicParquetTable, "publish", publish_or_crash), pytest.raises(
        Exception, match="crashed on cue"
    ):
        yield


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths by disabling automatic broadcast joins and lowering the hot key threshold."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with patch.multiple(joins, SAMPLE_RATE=1.0, MIN_HOT_ROWS=2):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, with AQE disabled to prevent rebalancing."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each Parquet write in the block, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        self: DataFrameWriter, path: str, *args, **kwargs
    ) -> None:
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        original_write(self, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def get_parquet_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}
