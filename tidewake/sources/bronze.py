"""The bronze layer for one table: its full change log, stored as Parquet that any Spark job can read.

    orders/verdict=valid/         events from the topic, appended by Spark's streaming file sink
    orders/verdict=quarantine/    undecodable messages, written in the same atomic batches
    orders/_schemas/<version>     columns and defaults for each version of the topic's schema
    orders_added/                 events from batch jobs: snapshots, backfills, replays and repairs

Readers of a file sink's directory see only files committed by the sink, so batch jobs need a separate directory.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidewake.functions.columns import quoted
from tidewake.functions.events import GENERATION_COLUMN, POSITION_COLUMNS
from tidewake.operators.state import as_later_log
from tidewake.operators.tables import covering_schema, empty_dataframe, union_all
from tidewake.operators.wire import (
    QUARANTINE_SCHEMA,
    quarantined_messages,
    valid_events,
)
from tidewake.sources import files


@dataclass(frozen=True)
class Bronze:
    """A bronze table. ``archive`` is a read-only Parquet path whose events are ordered before all others."""

    spark: SparkSession
    path: str
    archive: str | None = None

    @property
    def added_path(self) -> str:
        return f"{self.path}_added"

    def read(self) -> DataFrame:
        """Read the full change log, merging schemas. Raises ``MissingTableError`` if it or its archive is missing."""
        return self._history(self._stored)

    def stream(self) -> DataFrame:
        """Stream the full change log and all later appends, using the schema known at call time."""
        schema = (
            self.read().drop(GENERATION_COLUMN).selectExpr("*", "'' AS verdict").schema
        )
        for path in (self.path, self.added_path):
            files.make_folder(self.spark, path)
        return self._history(
            lambda path: files.stream_parquet(self.spark, path, schema)
        )

    def stream_arrivals(self) -> DataFrame:
        """Stream the ``kafka_ts`` of every ingested message, whether valid or quarantined."""
        files.make_folder(self.spark, self.path)
        return files.stream_parquet(
            self.spark, self.path, "kafka_ts TIMESTAMP, verdict STRING"
        ).drop("verdict")

    def quarantined(self) -> DataFrame:
        """Return quarantined messages that no replay has recovered, each with its original failure reason."""
        ingested_df = self._stored(self.path)
        added_df = self.added()
        if ingested_df is None or "rejected" not in ingested_df.columns:
            return empty_dataframe(self.spark, QUARANTINE_SCHEMA)
        messages = quarantined_messages(ingested_df)
        if added_df is None or not set(POSITION_COLUMNS) <= set(added_df.columns):
            return messages
        return messages.join(
            added_df.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "anti"
        ).select(messages.columns)

    def added(self) -> DataFrame | None:
        """Return the events appended by batch jobs, or None if nothing has been appended."""
        return self._stored(self.added_path)

    def append(self, events: DataFrame) -> int:
        """Append events from a batch job and return the row count. Safe to call while ingestion is running."""
        return files.write_parquet(events, self.added_path, "append")

    def sink(
        self, df: DataFrame, schema_version: int, defaults: dict, checkpoint: str
    ) -> DataStreamWriter:
        """Return an exactly-once writer for a stream from :func:`tidewake.operators.wire.with_validation_status`."""
        self._check_belongs_to(checkpoint)
        if not files.exists(
            self.spark, schema_path := f"{self.path}/_schemas/{schema_version}"
        ):
            files.create_text(
                self.spark,
                schema_path,
                df.withMetadata("after", {"defaults": defaults}).schema.json(),
            )
        return (
            df.writeStream.format("parquet")
            .partitionBy("verdict")
            .option("path", self.path)
        )

    def _check_belongs_to(self, checkpoint: str) -> None:
        """Check that the checkpoint and the output directory are consistent.

        With a new checkpoint Spark silently drops the first batches; with a new directory it corrupts the sink's
        metadata log.
        """
        has_sink_metadata = files.has_files(self.spark, f"{self.path}/_spark_metadata")
        if has_sink_metadata and not files.has_files(
            self.spark, f"{checkpoint}/offsets"
        ):
            raise FileNotFoundError(
                f"{self.path} was written by a stream whose checkpoint is not at {checkpoint}"
            )
        if not has_sink_metadata and files.has_files(
            self.spark, f"{checkpoint}/commits"
        ):
            raise FileNotFoundError(
                f"the batches of the checkpoint {checkpoint} are not in {self.path}"
            )

    def _history(self, load: Callable[[str], DataFrame | None]) -> DataFrame:
        logs = [
            valid_events(df)
            for df in map(load, (self.path, self.added_path))
            if df is not None
        ]
        if self.archive:
            if (archive_df := load(self.archive)) is None:
                raise files.MissingTableError(self.archive)
            logs = [valid_events(archive_df), *map(as_later_log, logs)]
        if not logs:
            raise files.MissingTableError(self.path)
        return self._with_defaults(union_all(logs))

    def _with_defaults(self, events: DataFrame) -> DataFrame:
        """Fill in defaults for row images written before a field was added. Such fields can't otherwise be null."""
        schemas = self._schemas(self.path)
        defaults = schemas[0]["after"].metadata.get("defaults", {}) if schemas else {}
        for image, name in product(("before", "after"), defaults):
            default = lit(defaults[name]).cast(
                events.schema[image].dataType[name].dataType
            )
            # Keep the field nullable, like every other field in a row image.
            filled = when(isnotnull(image), coalesce(col(image)[name], default))
            events = events.withColumn(
                image, col(image).withField(quoted(name), filled)
            )
        return events

    def _schemas(self, path: str) -> list[StructType]:
        """Load the saved schemas, latest version first."""
        schema_dir = f"{path}/_schemas"
        versions = sorted(
            filter(str.isdigit, files.list_names(self.spark, schema_dir)),
            key=int,
            reverse=True,
        )
        return [
            StructType.fromJson(
                json.loads(files.read_text(self.spark, f"{schema_dir}/{v}"))
            )
            for v in versions
        ]

    def _stored(self, path: str) -> DataFrame | None:
        """Read ``path`` using any saved schemas, which avoids footer reads and provides columns for an empty topic."""
        if not (schemas := self._schemas(path)):
            return files.read_parquet(self.spark, path, merge_schemas=True)
        return self.spark.read.schema(covering_schema(self.spark, schemas)).parquet(
            path
        )
