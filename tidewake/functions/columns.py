"""Helpers for naming, selecting and comparing columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

# A single key column name, or the column names of a composite key.
Keys = str | Sequence[str]

_FULL_PRECISION_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def quoted(*names: str) -> str:
    """Return the column names as comma-separated, backtick-quoted SQL identifiers."""
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def parse_expressions(*expressions: str) -> list[Column]:
    return [expr(expression) for expression in expressions]


def flatten_struct(struct_col: str, names: Iterable[str]) -> list[Column]:
    """Select the given struct fields as top-level columns named ``<column>_<field>``."""
    return [
        expr(f"{struct_col}.{quoted(name)} AS {quoted(f'{struct_col}_{name}')}")
        for name in names
    ]


def exact_json(value: Column) -> Column:
    """Serialize a struct or array to JSON losslessly. By default, Spark truncates timestamps to milliseconds."""
    return to_json(value, _FULL_PRECISION_JSON_OPTIONS)


def serialize_columns(*columns: Column | str) -> Column:
    """Serialize columns to a string that is equal for two rows if and only if their values are equal.

    Spark's hash functions can't be used for this because they ignore the position of nulls.
    """
    return exact_json(struct(*columns))
