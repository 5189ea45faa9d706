"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from seatwright import build_session
from tests import networks

pytest.register_assert_rewrite("tests.laws", "tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # The tests run thousands of tiny jobs, so tune for fast start-up rather than peak throughput.
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as ``sf0.01`` to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


def configure_large_data_session(session: SparkSession) -> SparkSession:
    """Force large-data code paths on small inputs by disabling auto-broadcast and lowering the group size limit."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.seatwright.groupRows", "5")
    return session


@pytest.fixture
def crowded_spark(spark: SparkSession) -> SparkSession:
    return configure_large_data_session(spark.newSession())


@pytest.fixture(scope="session")
def background(spark: SparkSession) -> Callable[..., Future]:
    """Yield a function that submits ``job(session, *args)`` in a new session, so slow jobs can run concurrently."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield lambda job, *args: pool.submit(job, spark.newSession(), *args)
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def two_schools(tmp_path_factory) -> str:
    return networks.write(
        tmp_path_factory.mktemp("two-schools"), networks.make_two_school_network()
    )


@pytest.fixture(scope="session")
def lopsided(tmp_path_factory) -> str:
    return networks.write(
        tmp_path_factory.mktemp("lopsided"), networks.make_skewed_network()
    )
