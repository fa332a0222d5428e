"""Shared Spark session and dataset fixtures for testing plans."""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables, write_dataset
from tests.support.compare import connect
from tests.support.decoded import add_decoded_tables
from tests.support.faults import treated_as_large
from tidewake.session import build_session


@dataclass
class SampleDataset:
    """A dataset directory with a DuckDB connection to its tables. Only realistic datasets have learnable patterns."""

    folder: str
    is_realistic: bool = False

    @cached_property
    def duck(self) -> duckdb.DuckDBPyConnection:
        connection = connect(self.folder)
        add_decoded_tables(connection)
        return connection


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
    }
    session = build_session("tidewake-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(spark, data_root) -> SampleDataset:
    return SampleDataset(str(data_root / "sf0.01"), is_realistic=True)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> SampleDataset:
    return SampleDataset(
        write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        )
    )


@pytest.fixture(scope="session")
def skewed(spark, tmp_path_factory) -> SampleDataset:
    return SampleDataset(
        write_dataset(
            tmp_path_factory.mktemp("skewed"),
            generate_edge_case_tables(seed=2, hot_share=1 / 3),
        )
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> SampleDataset:
    return SampleDataset(write_dataset(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with treated_as_large(spark):
        yield


@pytest.fixture(params=["shop", "skewed", "empty"])
def sample(request) -> SampleDataset:
    if request.param == "skewed":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def database_url(spark) -> str:
    """Return the JDBC URL of a new in-memory database in Spark's JVM. Uses Derby, which is bundled with Spark."""
    # Derby would otherwise write derby.log to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
