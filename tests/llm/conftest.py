"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from tests.conftest import configure_large_data_session


def _with_few_partitions(spark: SparkSession) -> SparkSession:
    """Return a new session with few shuffle partitions.

    The operators run many stages, so on tiny corpora extra partitions only add overhead.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="package")
def spark(spark: SparkSession) -> SparkSession:
    return _with_few_partitions(spark)


@pytest.fixture
def crowded_spark(spark: SparkSession) -> SparkSession:
    return configure_large_data_session(_with_few_partitions(spark))
