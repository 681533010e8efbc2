"""Tests for the salted join of rows to their group totals, checked against an unsalted join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id, when

from flightlag.llm.hot_groups import salted_join_totals
from flightlag.session import temporary_settings
from tests.comparing import assert_rows, collect_rows

SHUFFLE_ONLY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    """Build skewed rows: half have key -1, a quarter have key -2, and the rest form small groups."""
    row_id = col("id")
    key = (
        when(row_id % 2 == 0, -1)
        .when(row_id % 4 == 1, -2)
        .otherwise(floor(row_id / 20))
    )
    return spark.range(8000).select(row_id.alias("doc_id"), key.alias("key"))


def aggregate_by_key(df):
    return df.groupBy("key").agg(F.min("doc_id").alias("first"), count("*").alias("n"))


@pytest.mark.parametrize("max_hot_groups", [1, 10])
def test_salted_join_matches_unsalted_join(rows, max_hot_groups):
    totals = aggregate_by_key(rows).filter(col("key") != 7)
    joined = salted_join_totals(
        rows, totals, ["key"], "n", max_hot_groups=max_hot_groups
    )
    assert joined.columns == ["key", "doc_id", "first", "n"]
    assert_rows(joined, collect_rows(rows.join(totals, "key")))


def test_hot_key_is_spread_across_partitions(spark, rows):
    with temporary_settings(spark, SHUFFLE_ONLY_CONF):
        joined = salted_join_totals(rows, aggregate_by_key(rows), ["key"], "n").filter(
            col("first") == 0
        )
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1400


def test_empty_input_returns_no_rows(rows):
    empty_df = rows.limit(0)
    assert salted_join_totals(
        empty_df, aggregate_by_key(empty_df), ["key"], "n"
    ).isEmpty()
