"""Parquet I/O, small-file I/O and directory listing on any Hadoop-compatible file system."""

import secrets
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tidewake.functions.columns import Keys

# Cap the micro-batch size so that a failure during a large backfill doesn't lose all progress.
MAX_BATCH_BYTES = 256 * 1024**3


class MissingTableError(FileNotFoundError):
    """Raised when no table has been written at a path."""

    def __init__(self, path: str):
        super().__init__(f"no table at {path}")
        self.path = path


def read_parquet(
    spark: SparkSession, path: str, merge_schemas: bool = False
) -> DataFrame | None:
    """Read a Parquet directory or file. Return None if it is missing or has no data files; other errors propagate."""
    return (
        spark.read.option("mergeSchema", merge_schemas).parquet(path)
        if has_files(spark, path)
        else None
    )


def write_parquet(
    df: DataFrame, path: str, mode: str = "error", partition_by: Keys | None = None
) -> int:
    """Write a DataFrame with the given save mode and return the row count, computed in the same pass."""
    observation = Observation()
    writer = df.observe(observation, expr("count(*) AS rows")).write
    # Writes to a path share a staging directory by default, so an append would commit files left by a killed job.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)).parquet(
        path, mode, partition_by
    )
    return observation.get["rows"]


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a growing Parquet directory or a single file. ``options`` are passed to Spark's file source."""
    options = dict(options or {})
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # The file source only accepts directories and glob patterns.
        directory, _, file_name = path.rpartition("/")
        path = f"{directory or '.'}/{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains anything other than the hidden entries that Spark ignores."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory that is deleted on success and left in place on failure."""
    path = f"{parent}/work-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a directory's entries. A missing path yields nothing, and a file yields its own name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            yield status.getPath().getName()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
