"""Test recovery from executor loss, simulated by dropping all shuffle output and cached blocks."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from flightlag.models.boosted import Boosting
from flightlag.models.training import split_examples, train
from flightlag.plans.prepare import prepare_reports
from flightlag.queries import (
    preparation_sql,
)
from flightlag.sources.tables import read_table
from tests.comparing import assert_rows, collect_rows, run_sql

FAILURE_INTERVAL_SECONDS = 0.4


@contextmanager
def repeated_losses(
    spark: SparkSession, seconds_apart: float = FAILURE_INTERVAL_SECONDS
) -> Iterator[None]:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(seconds_apart):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_executor_loss_does_not_double_count_rows(spark, rough_tables, tmp_path):
    source = f"{rough_tables}/flight_reports.parquet"
    with repeated_losses(spark):
        prepared = prepare_reports(
            spark, source, f"{tmp_path}/clean", f"{tmp_path}/sample"
        )
    counts = (prepared.raw_rows, prepared.distinct_rows, prepared.clean_rows)
    assert_rows(run_sql(preparation_sql.ROW_COUNTS, rough_tables), [counts])


def test_training_is_deterministic_under_executor_loss(spark, small_tables):
    examples = split_examples(read_table(spark, small_tables, "flight_history"))
    boosting = Boosting(n_trees=12, max_depth=2)
    baseline_model = train(examples, boosting=boosting)
    with repeated_losses(spark):
        model_with_failures = train(examples, boosting=boosting)
    assert_rows(
        model_with_failures.score(examples),
        collect_rows(baseline_model.score(examples)),
    )
