"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql import DataFrame

from flightlag.queries import analysis, evaluation, steps, training
from flightlag.session import get_shared_dir


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def plans_in_full(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query, columns",
    [
        (analysis.class_balance, {"ArrDelay"}),
        (analysis.top_late_routes, {"Operating_Airline", "Origin", "Dest", "ArrDelay"}),
        (analysis.approx_delay_quantiles, {"Origin", "ArrDelay"}),
        (training.train_test_split, {"flight_id", "Year", "Month", "ArrDelay"}),
        (
            evaluation.threshold_sweep,
            {"score_id", "model_version", "probability", "ArrDelay"},
        ),
    ],
)
def test_query_uses_single_scan_with_column_pruning(
    spark, small_tables, query, columns
):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(query(spark, small_tables))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    "query",
    [
        training.derive_features,
        training.train_test_split,
        steps.coerce_with_defaults,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, small_tables, query
):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(query(spark, small_tables))
    )


def test_on_time_reports_are_filtered_before_deduplication(spark, small_tables):
    plan = get_executed_plan(analysis.delays_by_weekday(spark, small_tables))
    assert plan.rindex("Exchange") < plan.index("Filter")


def test_delay_filter_is_pushed_down_to_scan(spark, small_tables):
    plan = get_executed_plan(analysis.delay_causes_by_airline(spark, small_tables))
    assert "GreaterThan(ArrDelay,15.0)" in plan
    assert "Broadcast" not in plan


def test_flights_are_scored_once_and_partially_aggregated_before_shuffle(
    spark, small_tables
):
    plan = get_executed_plan(evaluation.departure_delay_what_if(spark, small_tables))
    assert plan.count("ArrowEvalPython") == plan.count("Exchange") == 1
    assert (
        plan.index("Exchange")
        < plan.index("partial_count")
        < plan.index("ArrowEvalPython")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    class FakeClusterSession:
        """Stub for a cluster session with no checkpoint directory configured."""

        master, conf = "yarn", {}

        def __init__(self):
            self.sparkContext = self

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(FakeClusterSession())
