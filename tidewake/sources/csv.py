"""Lossless CSV export and import, with RFC 4180 quoting for compatibility with spreadsheets and BI tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields and empty strings become ``""``.

    Values may contain line breaks, so the files aren't splittable; ``rows_per_file`` keeps them small instead.
    """
    df.write.options(**_FORMAT, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on malformed records or a header that doesn't match the schema."""
    # With the default nullValue (the empty string), Spark would also read a quoted empty string as null.
    read_options = {
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    return (
        spark.read.schema(schema)
        .options(**_FORMAT, **read_options, multiLine="true")
        .csv(path)
    )
