"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from wardsight import runtime
from wardsight.operators.series import MIN_SPLIT_ROWS_CONFIG_KEY


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny queries, so code generation and UI bookkeeping dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    session = runtime.build_session("wardsight-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    if SparkSession.getActiveSession() is not None:
        runtime.cleanup_scratch_dir(session)
        session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that splits even short series, disables runtime broadcasts and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_CONFIG_KEY, "1")
    session.conf.set(runtime.MAX_BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        odd_tables.build_tables(odd_tables.SEED), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables, except for the saved scaler and trees, which are always complete."""
    tables = odd_tables.build_tables(odd_tables.SEED)
    tables |= {
        name: [] for name in tables if name not in ("saved_scaler", "saved_trees")
    }
    return odd_tables.write(tables, tmp_path_factory.mktemp("empty"))
