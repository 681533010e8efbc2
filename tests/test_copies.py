"""Tests that deduplicating large, wide tables keeps partition sizes bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from flightlag.operators import cleaning
from flightlag.plans.prepare import prepare_reports
from tests.builders import NAN, make_report, reports
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def raw(spark, monkeypatch):
    """Return 400 distinct reports, one heavily duplicated, and set a target of 20 rows per task."""
    rows = [make_report(flight_id=n) for n in range(397)] + [
        make_report(flight_id=0)
    ] * 197
    edge_case_rows = [
        make_report(flight_id=-1, TaxiIn=value)
        for value in (NAN, NAN, None, None, 0.0, -0.0)
    ]
    df = reports(spark, *rows, *edge_case_rows)
    monkeypatch.setattr(
        cleaning, "FIELDS_PER_TASK", 20 * len(df.columns), raising=False
    )
    return df


def test_prepare_counts_rows_and_writes_bounded_partitions(spark, raw, tmp_path):
    raw.write.parquet(f"{tmp_path}/raw")
    prepared = prepare_reports(
        spark, f"{tmp_path}/raw", f"{tmp_path}/clean", f"{tmp_path}/sample"
    )
    assert (prepared.raw_rows, prepared.distinct_rows, prepared.clean_rows) == (
        600,
        400,
        398,
    )
    assert_rows(prepared.flights, collect_rows(cleaning.clean(raw.distinct())))
    assert (
        max(len(f.read_text().splitlines()) for f in tmp_path.glob("clean/*.csv")) <= 40
    )


def test_deduplication_bounds_partitions_and_drops_frequent_duplicates_before_shuffle(
    raw,
):
    deduplicated_df = cleaning.drop_duplicates(raw)
    partition_ids = [
        row.task
        for row in deduplicated_df.withColumn("task", spark_partition_id()).collect()
    ]
    assert (
        len(partition_ids) == 400
        and max(map(partition_ids.count, set(partition_ids))) <= 40
    )
    assert (
        deduplicated_df.columns == raw.columns
        and raw.exceptAll(deduplicated_df).count() == 200
    )
    assert "Union" in deduplicated_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("first_field", ["id % 3000", "0"])
def test_full_rows_are_sampled_only_if_leading_columns_are_skewed(
    spark, monkeypatch, first_field
):
    monkeypatch.setattr(cleaning, "FIELDS_PER_TASK", 10_000)
    column_exprs = [*[first_field] * 19, "id % 3000"]
    df = spark.range(6000).selectExpr(
        *(f"{expr} AS c{n}" for n, expr in enumerate(column_exprs))
    )
    sampled_column_counts = []
    original_sample = type(df).sample

    def sample_spy(self, *args, **kwargs):
        sampled_column_counts.append(len(self.columns))
        return original_sample(self, *args, **kwargs)

    monkeypatch.setattr(type(df), "sample", sample_spy)
    duplicate_counts = (
        cleaning.count_duplicates(df).select("c19", cleaning.COPY_COUNT_COL).collect()
    )
    assert sorted(map(tuple, duplicate_counts)) == [(n, 2) for n in range(3000)]
    assert sampled_column_counts == ([8, 20] if first_field == "0" else [8])
