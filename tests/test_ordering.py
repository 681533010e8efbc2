"""Check running totals, percentiles, ranks, samples and splits against brute-force results."""

import math
import random

import pytest
from pyspark.sql.functions import col, desc, lit

from flightlag.operators.ordering import exact_percentiles, running_totals
from flightlag.operators.sampling import take_sample, with_split
from flightlag.session import literal_table
from tests.builders import make_flight, flights
from tests.comparing import assert_rows, collect_rows

ROWS_SCHEMA = {"group": "string", "value": "double", "n": "bigint"}


def make_skewed_rows() -> list[tuple]:
    """Build skewed rows that include a hot key, a null key and a single-row group."""
    rng = random.Random(1)
    groups = ["hub"] * 300 + [None] * 60 + ["small"] * 5 + ["single"]
    return [(group, rng.random(), rng.randint(0, 3)) for group in groups]


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_running_totals_carry_across_partition_boundaries(spark, slices):
    rows = make_skewed_rows()
    expected = [
        (
            group,
            value,
            n,
            sum(m for g, v, m in rows if g == group and v < value),
            sum(m for g, _, m in rows if g == group),
        )
        for group, value, n in rows
    ]
    df = literal_table(spark, rows, ROWS_SCHEMA)
    assert_rows(running_totals(df, ["group"], ["value"], ["n"], slices), expected)


def test_ungrouped_running_totals_in_descending_order(spark):
    df = spark.range(100).withColumn("n", lit(2))
    totals_df = running_totals(df, [], [desc("id")], ["n"], slices=6)
    assert_rows(totals_df, [(i, 2, 2 * (99 - i), 200) for i in range(100)])


def test_exact_percentiles_use_nearest_rank(spark):
    rows = [
        (group, float(round(value * 20)), n) for group, value, n in make_skewed_rows()
    ]
    expected = []
    for group in {row[0] for row in rows}:
        values = sorted(value for g, value, _ in rows if g == group)
        percentiles = [
            values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 90, 100)
        ]
        expected.append((group, len(values), *percentiles))
    df = literal_table(spark, rows, ROWS_SCHEMA)
    assert_rows(exact_percentiles(df, ["group"], "value", (1, 50, 90, 100)), expected)


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        make_flight(flight_id=n % 400, Origin=None if n % 3 else "") for n in range(500)
    ]
    sample = collect_rows(take_sample(flights(spark, *rows), size=20))
    assert len(sample) == 20
    assert_rows(
        take_sample(flights(spark, *reversed(rows)).repartition(5), size=20), sample
    )


def test_sample_has_requested_size_when_all_rows_are_duplicates(spark):
    duplicates_df = spark.range(5000).select(lit(1).alias("flight_id"))
    assert take_sample(duplicates_df, size=10).count() == 10
    assert take_sample(spark.range(3), size=10).count() == 3


def test_each_flight_is_assigned_to_one_split(spark):
    df = spark.range(20_000).select((col("id") % 10_000).alias("flight_id"), "id")
    splits_df = with_split(df).select("flight_id", "side").distinct()
    split_sizes = dict(splits_df.groupBy("side").count().collect())
    assert sum(split_sizes.values()) == 10_000
    assert split_sizes["test"] / 10_000 == pytest.approx(0.2, abs=0.02)
