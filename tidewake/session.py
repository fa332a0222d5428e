"""Helpers for Spark sessions, shared scratch space and running independent Spark jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, microsecond timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let tasks that write to only a few partitions use concurrent writers instead of sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streams rerun the same plans every micro-batch, and their generated classes exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Inputs this small don't justify running a job to detect skewed keys.
TINY_INPUT_BYTES = 2 * 1024 * 1024


def object_store_options(endpoint: str) -> dict[str, str]:
    """Return session options that point ``s3a://`` at an S3-compatible store. Credentials come from the cluster."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http://")
        ).lower(),
    }


def build_session(
    app_name: str, master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this project's jobs. Job results don't depend on this tuning."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned_option(spark: SparkSession, key: str) -> Iterator[None]:
    """Temporarily apply one of ``SESSION_OPTIONS``, unless the session already sets it."""
    with ExitStack() as cleanup:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, SESSION_OPTIONS[key])
            cleanup.callback(spark.conf.unset, key)
        yield


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is small enough for a single task. Does not trigger a job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes <= min(TINY_INPUT_BYTES, broadcast_threshold)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that every executor can reach and that outlives them."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tidewake-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, target: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to the new directory ``target`` (default: shared scratch space) and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    path = target or new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, *metrics: Column
) -> tuple[Any, ...]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass and return ``(df, *values)``."""
    observation = Observation()
    result_df = materialize(
        rows.observe(observation, *[m.alias(f"m{i}") for i, m in enumerate(metrics)]),
        label,
    )
    metric_values = observation.get
    return result_df, *[metric_values[f"m{i}"] for i in range(len(metrics))]


@contextmanager
def caching(lazily: bool = False) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists a DataFrame until the context exits.

    Streams use this instead of :func:`materialize`, which would leave a directory behind for every micro-batch.
    With ``lazily``, the first job to read the DataFrame populates the cache. That saves a pass over the data, but is
    only suitable if no two jobs start reading it concurrently.
    """
    with ExitStack() as cleanup:

        def cache(rows: DataFrame) -> DataFrame:
            cleanup.callback(rows.persist().unpersist)
            if not lazily:
                rows.write.format("noop").mode("overwrite").save()
            return rows

        yield cache


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark job per item concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
