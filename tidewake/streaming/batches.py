"""Helpers for starting streaming queries and processing each micro-batch exactly once."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewake.operators.tables import Tables, union_tables
from tidewake.session import shuffle_partitions
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.files import read_text

# Trigger interval, such as "30 seconds". With None, the query processes all available input and then stops.
Interval = str | None

# Each state store partition costs a task and a file per micro-batch, even if it is empty.
SMALL_STATE_PARTITIONS = 8

_IMAGES = "_images"


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. After a failure, Spark replays it with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """Progress metadata to commit with the batch's output, checked by :meth:`is_in`."""
        return {self.stream_id: self.number}

    def is_in(self, table: AtomicParquetTable) -> bool:
        """Return whether this batch is already committed to ``table``.

        A new checkpoint gets a new stream ID, so its batches aren't mistaken for earlier ones.
        """
        return table.head().progress.get(self.stream_id, -1) >= self.number


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: Interval = None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    interval: Interval = None,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each batch. Without ``cache``, the handler should read it only once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            read_text(batch_df.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        try:
            handler(
                Batch(batch_df.persist() if cache else batch_df, stream_id, batch_id)
            )
        finally:
            batch_df.unpersist()

    return start_stream(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def with_small_state(stream: DataFrame) -> DataFrame:
    """Return the stream in an isolated session that caps state store partitions regardless of cluster size."""
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_spark = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if isolated_spark.conf.isModifiable(key):
            isolated_spark.conf.set(key, value)
    isolated_spark.conf.set(
        "spark.sql.shuffle.partitions",
        min(shuffle_partitions(spark), SMALL_STATE_PARTITIONS),
    )
    stream.createGlobalTempView(view_name)
    try:
        return isolated_spark.readStream.table(
            f"{isolated_spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def combine_logs(logs: Tables) -> DataFrame:
    """Union change logs. Their row image schemas differ, so each table gets its own ``<table>_images`` column."""

    def nest_images(table: str, events: DataFrame) -> DataFrame:
        return events.withColumn(table + _IMAGES, struct("before", "after")).drop(
            "before", "after"
        )

    return union_tables(logs, nest_images)


def image_columns(combined_df: DataFrame) -> dict[str, str]:
    """Map each table to its row image column in the output of :func:`combine_logs`."""
    return {
        name.removesuffix(_IMAGES): name
        for name in combined_df.columns
        if name.endswith(_IMAGES)
    }


def split_logs(combined_df: DataFrame) -> dict[str, DataFrame]:
    """Split the output of :func:`combine_logs` back into per-table change logs."""
    image_column_by_table = image_columns(combined_df)
    shared_columns = [
        name
        for name in combined_df.columns
        if name not in image_column_by_table.values()
    ]
    return {
        table: combined_df.where(col("table_name") == table).select(
            f"{column}.*", *shared_columns
        )
        for table, column in image_column_by_table.items()
    }
