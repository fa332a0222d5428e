"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewake.sources.dataset import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples, with timestamps normalized to naive UTC."""
    return _to_multiset((df.select(*columns) if columns else df).toArrow())


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_row_counts(df) == Counter(expected)


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_equal_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, column order, types and rows match the query result, ignoring row order."""
    assert_equal_tables(actual.toArrow(), connection.sql(sql).to_arrow_table())


def assert_equal_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra + missing
    ), f"{len(extra)} extra, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                "timestamp"
                if pa.types.is_timestamp(field.type)
                else str(field.type).partition("<")[0]
            ),
        )
        for field in table.schema
    ]


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value
