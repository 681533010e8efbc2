"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flightlag.models.tabular import TabularModel
from tests.roughening import write_dirty_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone far from UTC to expose accidental dependencies on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # Allow extra retries: one test module loses shuffle output far more often than a real cluster.
    "spark.stage.maxConsecutiveAttempts": "100",
    # The overhead of these features outweighs their benefit across thousands of tiny jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config(map=SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(small_tables, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def saved_model(spark, small_tables) -> TabularModel:
    return TabularModel.load(spark, small_tables)
