"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return documents with nulls, empty and very long texts, duplicates and conflicting column names."""
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    """Return an empty documents DataFrame."""
    return make_documents(spark, [])
