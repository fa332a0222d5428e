"""Kafka and file sources for raw CDC messages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewake.sources.files import stream_parquet

MESSAGE_SCHEMA = "kafka_offset BIGINT, kafka_partition INT, topic STRING, key BINARY, value BINARY, timestamp TIMESTAMP"

# By default the Kafka source runs one task per partition, and a skewed partition may hold most of a topic.
_KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}

# Without a limit, the first micro-batch would cover the whole topic, and a failure would mean reprocessing all of it.
_KAFKA_STREAM_DEFAULTS = {"maxOffsetsPerTrigger": "1000000000"}


class Feed(Protocol):
    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream the topics' messages in ``MESSAGE_SCHEMA``, starting from the earliest offset."""

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the messages currently in the topics as a batch."""


@dataclass(frozen=True)
class KafkaSource:
    """Kafka source; requires Spark's Kafka connector. ``options`` are reader options, e.g. ``maxOffsetsPerTrigger``."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, topics: Sequence[str]) -> dict[str, str]:
        required_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
        }
        return {**_KAFKA_DEFAULTS, **self.options, **required_options}

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        options = {**_KAFKA_STREAM_DEFAULTS, **self.source_options(topics)}
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return from_kafka_columns(
            spark.read.format("kafka").options(**self.source_options(topics)).load()
        )


@dataclass(frozen=True)
class FileFeed:
    """Parquet source, such as a topic archive. ``options`` are stream reader options, e.g. ``maxBytesPerTrigger``."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.options).where(
            col("topic").isin(*topics)
        )

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.path)
            .where(col("topic").isin(*topics))
        )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    position_columns = [
        col("offset").alias("kafka_offset"),
        col("partition").alias("kafka_partition"),
    ]
    return kafka_df.select(*position_columns, "topic", "key", "value", "timestamp")
