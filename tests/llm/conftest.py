"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import BROADCAST_ENTRIES_SETTING
from tests.conftest import STRESS_SETTINGS
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasting disabled to force shuffle joins, as on a large corpus."""
    session = spark.newSession()
    for name, value in (STRESS_SETTINGS | {BROADCAST_ENTRIES_SETTING: "-1"}).items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
