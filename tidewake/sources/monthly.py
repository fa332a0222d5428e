"""A plain Parquet table partitioned by month, where a refresh overwrites only the changed partitions."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, xxhash64

from tidewake.functions.columns import serialize_columns
from tidewake.sources.files import MissingTableError, has_files

# The directory name that Spark uses for a null partition value.
_NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class MonthChange:
    """The refresh result for one monthly partition: ``added``, ``replaced``, ``removed`` or ``kept``."""

    month: date | None
    action: str
    rows_before: int
    rows_after: int


class _PartitionStats(NamedTuple):
    rows: int
    fingerprint: str


@dataclass(frozen=True)
class MonthlyTable:
    """A table with one Hive-style ``<month_column>=`` partition per month, readable by any Spark job.

    Partitions are replaced one at a time, so don't read the table during a refresh. Changes are detected by comparing
    against the stored data alone, so a failed refresh is safe to rerun.
    """

    spark: SparkSession
    path: str
    month_column: str

    def refresh(self, df: DataFrame) -> list[MonthChange]:
        """Update the table to match ``df``, which is evaluated twice and must not be derived from this table."""
        new = self._contents(df)
        old = self._contents(self.read()) if has_files(self.spark, self.path) else {}
        if changed_months := [month for month in new if new[month] != old.get(month)]:
            # Rebalance to produce well-sized files and split partitions that are too large for one task.
            changed_df = df.where(self._folder_name().isin(changed_months)).hint(
                "rebalance", self.month_column
            )
            writer = changed_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, "overwrite", self.month_column)
        # Dynamic overwrite skips partitions with no input rows, so truncate them explicitly. An empty partition also
        # preserves the schema when the whole table is empty.
        for month in old.keys() - new.keys() if old or new else [_NULL_MONTH]:
            empty_df = df.drop(self.month_column).limit(0)
            empty_df.write.parquet(
                f"{self.path}/{self.month_column}={month}", "overwrite"
            )
        return [
            _build_month_change(month, old.get(month), new.get(month))
            for month in sorted({*old, *new})
        ]

    def read(self) -> DataFrame:
        if not has_files(self.spark, self.path):
            raise MissingTableError(self.path)
        # The partition column's type can't be inferred when only the null partition exists.
        data_schema = self.spark.read.parquet(self.path).drop(self.month_column).schema
        return self.spark.read.schema(
            data_schema.add(self.month_column, "date")
        ).parquet(self.path)

    def _folder_name(self) -> Column:
        return coalesce(col(self.month_column).cast("string"), lit(_NULL_MONTH))

    def _contents(self, df: DataFrame) -> dict[str, _PartitionStats]:
        serialized_row = serialize_columns(*sorted(df.columns))
        checksums = [
            F.sum(xxhash64(lit(seed), serialized_row).cast("decimal(20,0)"))
            for seed in (0, 1)
        ]
        stats_df = df.groupBy(self._folder_name()).agg(
            count("*"), concat_ws(" ", *checksums)
        )
        return {month: _PartitionStats(*stats) for month, *stats in stats_df.collect()}


def _build_month_change(
    month: str, old: _PartitionStats | None, new: _PartitionStats | None
) -> MonthChange:
    action = (
        "added"
        if not old
        else "removed" if not new else "kept" if old == new else "replaced"
    )
    month_start = None if month == _NULL_MONTH else date.fromisoformat(month)
    return MonthChange(
        month_start, action, old.rows if old else 0, new.rows if new else 0
    )
