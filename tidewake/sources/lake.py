"""Storage layout of the data lake's layers."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewake.operators.star import Silver
from tidewake.operators.tables import empty_dataframe
from tidewake.session import run_concurrently
from tidewake.shop import TABLES
from tidewake.sources.bronze import Bronze
from tidewake.sources.files import create_text, exists, read_text


@dataclass(frozen=True)
class Lake:
    """A Parquet data lake under one root, which can be any URI that Spark supports:

        bronze/<table>            append-only change log
        silver/<table>_current    latest row for each key
        checkpoints/<name>        progress of streams and loads

    ``bronze_root`` and ``silver_root`` override a layer's location, e.g. to use a separate bucket. ``archives`` maps
    tables to read-only Parquet paths of historical events, which are prepended to the table's bronze data on read.
    """

    spark: SparkSession
    root: str
    archives: Mapping[str, str] = field(default_factory=dict)
    bronze_root: str | None = None
    silver_root: str | None = None

    def bronze(self, table: str) -> Bronze:
        return Bronze(
            self.spark,
            f"{self.bronze_root or self.path('bronze')}/{table}",
            self.archives.get(table),
        )

    def silver_path(self, table: str) -> str:
        return f"{self.silver_root or self.path('silver')}/{table}_current"

    def checkpoint(self, *segments: str) -> str:
        return self.path("checkpoints", *segments)

    def path(self, *segments: str) -> str:
        return "/".join([self.root.rstrip("/"), *segments])

    def read_logs(self, tables: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        return run_concurrently(
            self.spark, lambda table: self.bronze(table).read(), tables
        )

    def read_quarantines(self, tables: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        return run_concurrently(
            self.spark, lambda table: self.bronze(table).quarantined(), tables
        )

    def stream_logs(self, tables: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        return run_concurrently(
            self.spark, lambda table: self.bronze(table).stream(), tables
        )

    def read_silver(self, tables: Iterable[str] = TABLES) -> Silver:
        """Read the silver tables. A missing table raises an error unless a refresh has marked it as empty."""

        def read_table(table: str) -> DataFrame:
            path = self.silver_path(table)
            marker = self._empty_note(table)
            if not exists(self.spark, path) and exists(self.spark, marker):
                return empty_dataframe(
                    self.spark,
                    StructType.fromJson(json.loads(read_text(self.spark, marker))),
                )
            return self.spark.read.parquet(path)

        return Silver(run_concurrently(self.spark, read_table, tables))

    def note_empty(self, table: str, schema: StructType) -> None:
        """Write a marker file with the schema of a table that has no rows yet, so it doesn't block the gold build."""
        if not exists(self.spark, self.silver_path(table)) and not exists(
            self.spark, self._empty_note(table)
        ):
            create_text(self.spark, self._empty_note(table), schema.json())

    def _empty_note(self, table: str) -> str:
        return self.checkpoint("empty-tables", table)
