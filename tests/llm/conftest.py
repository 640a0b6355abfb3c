"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.made_up import make_df, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_df(spark, make_edge_case_rows()).coalesce(3))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
