"""Corpus fixtures shared by the LLM operator tests."""

import pytest

from moodline.llm import jobs
from moodline.session import stage
from tests.llm.corpus import SCHEMA, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd(spark):
    return stage(with_clashing_columns(spark.createDataFrame(edge_case_rows(), SCHEMA)))


@pytest.fixture(scope="session")
def empty(odd):
    return stage(odd.limit(0))


@pytest.fixture(scope="session")
def sample_rows(spark, sample):
    return jobs.read_table(spark, sample).collect()
