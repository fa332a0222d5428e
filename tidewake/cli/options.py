"""Shared CLI options and the lake, feed, registry and warehouse objects built from them."""

import os
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidewake.functions.columns import Keys
from tidewake.shop import KEYS, SOURCE_SCHEMA, TABLES, TOPIC_PREFIX, topic_of
from tidewake.sources.csv import export_csv
from tidewake.sources.feeds import Feed, FileFeed, KafkaSource
from tidewake.sources.jdbc import Database
from tidewake.sources.lake import Lake
from tidewake.sources.registry import Registry
from tidewake.sources.warehouse import DatabaseWarehouse, FolderWarehouse, Warehouse

# Maps each option's flag to its keyword arguments for ``ArgumentParser.add_argument``.
Options = Mapping[str, Mapping[str, Any]]

# Environment variable for the warehouse password. A command-line argument would expose it in process lists.
PASSWORD_VARIABLE = "TIDEWAKE_JDBC_PASSWORD"


def pairs(metavar: str, help_text: str) -> dict[str, Any]:
    """Return the argparse settings for a repeatable ``name=value`` option."""
    return {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": metavar,
        "help": help_text,
    }


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value


SESSION_OPTIONS = {
    "--s3-endpoint": {"help": "URL of an S3-compatible store that serves s3a:// paths"}
}

TABLE_OPTIONS = {"table": {"help": "name of the source table"}}

TABLE_LIST_OPTIONS = {
    "--tables": {
        "nargs": "+",
        "default": TABLES,
        "help": "default: the five tables of the shop",
    }
}

LAKE_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--bronze-root": {"help": "folder of the bronze tables, if not <lake>/bronze"},
    "--silver-root": {"help": "folder of the silver tables, if not <lake>/silver"},
    "--archive": pairs(
        "TABLE=PATH", "earlier events of a table, read in front of its bronze"
    ),
}

KEY_MAP_OPTIONS = {
    "--key": pairs(
        "TABLE=COLUMN[,COLUMN]",
        "a table and its key; default: the five tables of the shop",
    )
}

TRIGGER_OPTIONS = {
    "--every": {
        "help": "keep running with a batch this often, such as '30 seconds'; default: catch up and stop"
    }
}

_TOPIC_OPTIONS = {
    "--topic-prefix": {
        "default": TOPIC_PREFIX,
        "help": "first part of the topics' names (default: %(default)s)",
    },
    "--source-schema": {
        "default": SOURCE_SCHEMA,
        "help": "second part of the topics' names (default: %(default)s)",
    },
}

FEED_OPTIONS = {
    "--feed": {
        "required": True,
        "help": "kafka://host:port[,host:port], or a folder of Parquet files of messages",
    },
    "--feed-option": pairs(
        "NAME=VALUE", "an option of Spark's source, such as maxOffsetsPerTrigger"
    ),
    **_TOPIC_OPTIONS,
}

REGISTRY_OPTIONS = {
    "--registry": {
        "required": True,
        "help": "URL of the schema registry, or a Parquet path with its saved replies",
    },
    **_TOPIC_OPTIONS,
}

WAREHOUSE_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": f"a folder, or a JDBC URL with the password in ${PASSWORD_VARIABLE}",
    },
    "--jdbc-table": {
        "default": "gold_orders",
        "help": "the database table (default: %(default)s)",
    },
    "--jdbc-option": pairs(
        "NAME=VALUE", "an option of Spark's JDBC source, such as user"
    ),
    "--jdbc-connections": {
        "type": int,
        "default": Database.max_connections,
        "help": "default: %(default)s",
    },
}

OUTPUT_OPTIONS = {"--output": {"required": True, "help": "a new folder to write"}}

RESULT_OPTIONS = {
    **OUTPUT_OPTIONS,
    "--csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
}


@dataclass
class Run:
    """Context for one command invocation: the Spark session, parsed arguments and resources built from them."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def lake(self) -> Lake:
        return Lake(
            self.spark,
            self.args.lake,
            dict(self.args.archive),
            self.args.bronze_root,
            self.args.silver_root,
        )

    @cached_property
    def keys(self) -> Mapping[str, Keys]:
        return {table: columns.split(",") for table, columns in self.args.key} or KEYS

    @cached_property
    def feed(self) -> Feed:
        location = self.args.feed
        options = dict(self.args.feed_option)
        if location.startswith("kafka://"):
            return KafkaSource(location.removeprefix("kafka://"), options)
        return FileFeed(location, options)

    @cached_property
    def registry(self) -> Registry:
        if self.args.registry.startswith(("http://", "https://")):
            return Registry.at_url(self.args.registry)
        return Registry.from_replies(self.spark.read.parquet(self.args.registry))

    @cached_property
    def warehouse(self) -> Warehouse:
        if not self.args.warehouse.startswith("jdbc:"):
            return FolderWarehouse(self.spark, self.args.warehouse)
        options = dict(self.args.jdbc_option)
        if PASSWORD_VARIABLE in os.environ:
            options["password"] = os.environ[PASSWORD_VARIABLE]
        database = Database(
            self.args.warehouse, options, max_connections=self.args.jdbc_connections
        )
        return DatabaseWarehouse(self.spark, database, self.args.jdbc_table)

    def warehouse_rows(self) -> DataFrame:
        if (df := self.warehouse.read()) is None:
            raise FileNotFoundError("the warehouse table doesn't exist")
        return df

    def topic(self, table: str) -> str:
        return topic_of(table, self.args.topic_prefix, self.args.source_schema)

    def deliver(self, result: DataFrame) -> dict[str, str]:
        """Write a result using the output path and format set through ``RESULT_OPTIONS``."""
        if self.args.csv:
            export_csv(result, self.args.output)
        else:
            result.write.parquet(self.args.output)
        return {"output": self.args.output}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its action function's name and docstring."""

    action: Callable[[Run], Mapping[str, Any]]
    options: Options
    epilog: str | None = None

    @property
    def name(self) -> str:
        return command_name(self.action)

    @property
    def summary(self) -> str:
        return _get_doc_summary(self.action)


def command_name(function: Callable) -> str:
    return function.__name__.replace("_", "-")


def format_command_list(functions: Mapping[str, Callable]) -> str:
    """Format a help listing of names, each followed by the first line of its function's docstring."""
    return "\n".join(
        f"{name}\n    {_get_doc_summary(function)}"
        for name, function in functions.items()
    )


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
