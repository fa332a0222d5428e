"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import create_documents_df


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return create_documents_df(spark, [])
