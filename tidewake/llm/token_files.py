"""Parquet storage for token ids that lets a trainer read selected documents, or only lengths, without a full scan.

    tokens/   one row per document, in ascending id order: shard, doc_id, offset in the shard, n_tokens, ids
    shards/   one row per shard: its id range, its size, and its global token offset

Row groups and pages have a configured size and include statistics and page indexes, so a filter on ``doc_id`` can skip
both.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, xxhash64

from tidewake.llm.arrays import list_array
from tidewake.llm.rows import sanitized_text
from tidewake.llm.tokenizing import BLOCK_BYTES, Encoder
from tidewake.llm.workers import Batches, Columns, map_batches, iter_text_blocks
from tidewake.session import shuffle_partitions

TOKENS_SCHEMA = (
    "shard INT, doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
SHARDS_SCHEMA = "shard INT, first_id BIGINT, last_id BIGINT, n_documents BIGINT, n_tokens BIGINT, start BIGINT"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet settings: the token id encoding, and the row group and page sizes used for data skipping."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024**2
    page_bytes: int = 256 * 1024
    page_documents: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # Parquet v2 stores integers as bit-packed deltas when they aren't dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            # One document can fill many pages, so check sizes more often than the default of every 100 rows.
            "parquet.page.size.row.check.min": "1",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize full texts and write the token ids to a new directory, by default as one shard per shuffle partition.

    A null or empty text produces only the end-of-document token. Null ids sort first, and rows with the same id are
    ordered by text hash; duplicate rows are all written. Other columns are ignored. Empty input produces empty files.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), sanitized_text())
    # The source partition id is the last range key, so even a heavily duplicated row can be spread across shards.
    keyed = texts.select(
        "*", xxhash64("text").alias("content"), spark_partition_id().alias("source")
    )
    partitioned = keyed.repartitionByRange(
        shards or shuffle_partitions(spark), "doc_id", "content", "source"
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "content").withColumn(
        "shard", spark_partition_id()
    )
    encoded = map_batches(
        ordered.select("shard", "doc_id", "text"),
        partial(_encode_shard, encoder),
        TOKENS_SCHEMA,
    )
    encoded.write.options(**layout.options()).parquet(f"{path}/tokens")

    shard_stats = (
        _read_parquet(spark, path, "tokens", TOKENS_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start_offset).write.parquet(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard manifest. It is written last, so its presence means the dataset is complete."""
    return _read_parquet(spark, path, "shards", SHARDS_SCHEMA)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the files, and ``ids`` is read only if selected.
    """
    # Safe to broadcast: there is only one row per shard.
    shard_offsets = broadcast(read_shards(spark, path).select("shard", "start"))
    tokens = _read_parquet(spark, path, "tokens", TOKENS_SCHEMA).join(
        shard_offsets, "shard"
    )
    return tokens.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` in :func:`read_tokens` output with ``ids_crc32``, their CRC-32 as little-endian int32 values."""
    return map_batches(
        tokens,
        _checksum_ids,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT",
    )


def _checksum_ids(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
            "ids_crc32": checksums
        }


def _read_parquet(
    spark: SparkSession, path: str, subdir: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{subdir}")


def _encode_shard(encoder: Encoder, batches: Batches) -> Iterator[Columns]:
    tokens_written = 0
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        ids, bounds = encoder.encode(block["text"])
        yield {
            "shard": block["shard"],
            "doc_id": block["doc_id"],
            "offset": tokens_written + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": list_array(ids.view(np.int32), bounds),
        }
        tokens_written += len(ids)
