"""Parquet tables with atomic commits, for results that are read while they are being updated.

Plain Parquet has no transactions: a failed write leaves partial output, and overwriting a directory that the same job
reads destroys it. So each write attempt goes to a new subdirectory and is visible only once its commit marker exists:

    totals/commit=7-0/part-....parquet      commit 7, first attempt
    totals/_commits/7

The marker also stores the writer's progress, so progress and data are committed atomically. Files are never deleted,
so in-flight reads stay valid. Each table supports one writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewake.operators.tables import covering_schema
from tidewake.sources.files import (
    MissingTableError,
    create_text,
    exists,
    list_names,
    read_text,
    write_parquet,
)

Progress = Mapping[str, Any] | None

_DATA_PREFIX = "commit="


class Part(NamedTuple):
    """Metadata for one commit's data files: commit number, write attempt and row count."""

    number: int
    attempt: int
    rows: int

    @property
    def subfolder(self) -> str:
        return f"{_DATA_PREFIX}{self.number}-{self.attempt}"


@dataclass(frozen=True)
class Commit:
    """A commit marker's contents. ``parts`` lists the table's data, oldest first. Numbers are consecutive from 1."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    schema: dict | None = None
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, marker_json: str) -> "Commit":
        fields = json.loads(marker_json)
        return cls(
            **{**fields, "parts": tuple(Part(*part) for part in fields["parts"])}
        )

    @property
    def table_rows(self) -> int:
        return sum(part.rows for part in self.parts)


class AtomicParquetTable:
    """A Parquet table with atomic appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._head = Commit()

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        # Use exponential search to avoid listing the markers, since a stream writes one per micro-batch.
        number, step = self._head.number, 1
        while step:
            found = exists(self.spark, self._marker(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        self._head = self._load(number)
        return self._head

    def exists(self) -> bool:
        return bool(self._head.number or self.head().number)

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the table as of commit ``through``. With ``after``, return only rows written since that commit."""
        commit = self.head() if through is None else self._load(through)
        if not commit.number:
            raise MissingTableError(self.path)
        reader = self.spark.read.schema(StructType.fromJson(commit.schema)).option(
            "basePath", self.path
        )
        part_paths = [
            f"{self.path}/{part.subfolder}"
            for part in commit.parts
            if part.number > after
        ]
        return reader.parquet(*part_paths).drop("commit")

    def read_last(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        number = self.head().number
        return self.read(after=number - 1, through=number)

    def append(self, df: DataFrame, progress: Progress = None) -> Commit:
        """Append rows, allowing schema evolution: fields may be added or missing, including nested ones."""
        return self.publish(self.stage(df), progress)

    def replace(self, df: DataFrame, progress: Progress = None) -> Commit:
        """Overwrite the table. ``df`` may be derived from the table's current contents."""
        return self.publish(self.stage(df, kept_parts=0), progress)

    def stage(
        self,
        df: DataFrame,
        kept_parts: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> Commit:
        """Write the next commit's files without publishing them. They replace all but the first ``kept_parts``."""
        head = self.head()
        number = head.number + 1
        retained_parts = head.parts[:kept_parts]
        candidate_parts = (Part(number, attempt, 0) for attempt in count())
        part = next(
            p
            for p in candidate_parts
            if not exists(self.spark, f"{self.path}/{p.subfolder}")
        )
        existing_schemas = [StructType.fromJson(head.schema)] if retained_parts else []
        schema = covering_schema(
            self.spark, [*existing_schemas, df.schema.toNullable()]
        ).jsonValue()
        row_count = write_parquet(
            df, f"{self.path}/{part.subfolder}", partition_by=list(partition_by) or None
        )
        return Commit(
            number,
            (*retained_parts, part._replace(rows=row_count)),
            schema,
            head.progress,
        )

    def publish(self, staged: Commit, progress: Progress = None) -> Commit:
        """Make a staged commit visible to readers. ``progress`` is merged into the previous commit's progress.

        Raises ``FileExistsError`` if another job has committed in the meantime.
        """
        marker_json = json.dumps(
            asdict(replace(staged, progress={**staged.progress, **(progress or {})}))
        )
        create_text(self.spark, self._marker(staged.number), marker_json)
        self._head = Commit.parse(marker_json)
        return self._head

    def unused_folders(self) -> list[str]:
        """List subdirectories left by superseded or failed writes. They are safe to delete while no job is running."""
        active = {part.subfolder for part in self.head().parts}
        names = list_names(self.spark, self.path)
        return sorted(
            f"{self.path}/{name}"
            for name in names
            if name.startswith(_DATA_PREFIX) and name not in active
        )

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number}"

    def _load(self, number: int) -> Commit:
        if number == self._head.number:
            return self._head
        return (
            Commit.parse(read_text(self.spark, self._marker(number)))
            if number
            else Commit()
        )
