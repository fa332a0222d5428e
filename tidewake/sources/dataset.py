"""Reader for a dataset directory: an extract of the shop's CDC data, with one Parquet file or directory per table.

bronze_<table>.parquet     decoded change log for each of the five tables
change_messages.parquet    raw messages from all topics, not yet ingested into bronze
registry_replies.parquet   schema registry response for each subject and version
order_dumps.parquet        full snapshots of the source orders table
warehouse_rows.parquet     the existing warehouse table
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewake.operators.star import Silver
from tidewake.operators.state import DeleteMode
from tidewake.session import new_scratch_path
from tidewake.shop import ROW_SCHEMAS, TABLES
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.feeds import MESSAGE_SCHEMA, FileFeed
from tidewake.sources.files import stream_parquet
from tidewake.sources.lake import Lake
from tidewake.sources.registry import Registry

SOURCE_FIELDS = (
    "db STRING, schema STRING, table STRING, lsn BIGINT, txid BIGINT, ts_ms BIGINT"
)

WAREHOUSE_SCHEMA = (
    "order_id BIGINT, order_date DATE, order_total_amount DECIMAL(12,2), item_name STRING, item_category STRING, "
    "item_price DECIMAL(12,2), customer_name STRING, customer_city STRING, customer_state STRING, "
    "customer_country STRING, customer_registration_date DATE, payment_amount DECIMAL(12,2), payment_method STRING, "
    "shipping_method STRING, updated_at TIMESTAMP"
)


def bronze_schema(row_schema: str) -> str:
    """Return the DDL schema of a change log whose before and after images use ``row_schema``."""
    return (
        f"kafka_offset BIGINT, kafka_partition INT, before STRUCT<{row_schema}>, after STRUCT<{row_schema}>, "
        f"op STRING, source STRUCT<{SOURCE_FIELDS}>, event_ts_ms BIGINT, kafka_ts TIMESTAMP, table_name STRING"
    )


# Explicit schemas avoid a schema inference job on every read, and streaming reads require them.
SCHEMAS = {
    **{
        f"bronze_{table}": bronze_schema(row_schema)
        for table, row_schema in ROW_SCHEMAS.items()
    },
    "change_messages": MESSAGE_SCHEMA,
    "registry_replies": "subject STRING, version BIGINT, reply STRING",
    "order_dumps": f"{ROW_SCHEMAS['orders']}, dumped_at TIMESTAMP",
    "warehouse_rows": WAREHOUSE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Read access to a dataset directory. Methods that accept multiple table names default to all five."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def log(self, table: str) -> DataFrame:
        return self.read(f"bronze_{table}")

    def logs(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self.log(table) for table in tables or TABLES}

    def log_stream(self, table: str) -> DataFrame:
        return stream_parquet(
            self.spark, self.path(f"bronze_{table}"), SCHEMAS[f"bronze_{table}"]
        )

    def log_streams(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self.log_stream(table) for table in tables or TABLES}

    def silver(self, *tables: str, deletes: DeleteMode = "ignore") -> Silver:
        """Compute silver tables on the fly from the change logs."""
        return Silver.from_logs(self.logs(*tables), deletes)

    def feed(self) -> FileFeed:
        return FileFeed(self.path("change_messages"))

    def registry(self) -> Registry:
        return Registry.from_replies(self.read("registry_replies"))

    def scratch_table(self, label: str) -> AtomicParquetTable:
        return AtomicParquetTable(self.spark, new_scratch_path(self.spark, label))

    def scratch_lake(self, with_history: bool = True) -> Lake:
        """Create a scratch lake. ``with_history`` uses the dataset's change logs as archives without copying them."""
        archives = {
            table: self.path(f"bronze_{table}") for table in TABLES if with_history
        }
        return Lake(self.spark, new_scratch_path(self.spark, "lake"), archives)
