"""Helpers for creating, combining and inspecting DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns and nested fields with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_table_name(df: DataFrame, table: str) -> DataFrame:
    """Add ``table_name`` as the first column, replacing any existing one."""
    return df.drop("table_name").select(lit(table).alias("table_name"), "*")


def union_tables(
    tables: Tables, transform: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Transform each table to a common schema and union the results, tagged with a ``table_name`` column."""
    return union_all(
        with_table_name(transform(table, df), table) for table, df in tables.items()
    )


def null_row(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with a single all-null row."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1, numPartitions=1).select().to(struct_type.toNullable())


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which column aggregates ignore, so a rollup emits its grand total even for empty input."""
    return df.unionByName(null_row(df.sparkSession, df.schema))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return null_row(spark, schema).where("false")


def covering_schema(spark: SparkSession, schemas: Sequence[StructType]) -> StructType:
    """Merge schemas into one that contains all their fields, including nested fields."""
    if all(schema == schemas[0] for schema in schemas):
        return schemas[0]
    return union_all(empty_dataframe(spark, schema) for schema in schemas).schema


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    if not rows:
        return empty_dataframe(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def has_rows(df: DataFrame) -> bool:
    """Return whether the DataFrame is non-empty, stopping at the first row instead of running a full count."""
    # ``isEmpty`` would launch a task on every partition, whereas ``take`` scans a few partitions at a time.
    return len(df.select().take(1)) > 0
