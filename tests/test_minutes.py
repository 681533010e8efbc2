"""Tests for estimating arrival delay in minutes, evaluated on a holdout year."""

import pytest
from pyspark.sql.functions import col, lit, when

from flightlag.cli import main
from flightlag.models.minutes import ESTIMATE_COLUMNS
from flightlag.queries.training import estimate_delay_minutes
from flightlag.sources.tables import read_table, table_path
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(scope="module")
def estimated(spark, tables):
    return estimate_delay_minutes(spark, tables)


def test_estimates_beat_departure_delay_baseline_with_80_percent_interval_coverage(
    estimated,
):
    pdf = estimated.toPandas()
    assert pdf.estimate.between(pdf.low, pdf.high).all()
    mae = pdf[["estimate", "dep_delay"]].sub(pdf.arr_delay, axis=0).abs().mean()
    assert mae.estimate < 0.9 * mae.dep_delay
    assert 0.73 <= pdf.arr_delay.between(pdf.low, pdf.high).mean() <= 0.87
    assert (pdf.high - pdf.low).mean() <= 35


def test_holdout_year_labels_do_not_leak_into_training(
    spark, tables, estimated, tmp_path
):
    flights = read_table(spark, tables, "flight_history")
    modified_delay = when(col("Year") == 2022, 300.0).otherwise(col("ArrDelay"))
    flights.withColumn("ArrDelay", modified_delay).write.parquet(
        table_path(tmp_path, "flight_history")
    )
    result_df = estimate_delay_minutes(spark, str(tmp_path))
    assert_rows(result_df.drop("arr_delay"), collect_rows(estimated.drop("arr_delay")))


def test_single_year_of_history_returns_no_rows(
    spark, small_tables, estimated, tmp_path
):
    flights = read_table(spark, small_tables, "flight_history").where("Year = 2022")
    flights.write.parquet(table_path(tmp_path, "flight_history"))
    result_df = estimate_delay_minutes(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.dtypes == estimated.dtypes


def test_model_trained_on_one_flight_scores_all_flights_across_midnight(
    spark, small_tables, tmp_path
):
    flights = read_table(spark, small_tables, "flight_history")
    delays = {"DepDelay": lit(-1410.0), "ArrDelay": lit(23.0)}
    flights.limit(1).withColumns(delays).write.parquet(f"{tmp_path}/one")
    flights.withColumns(delays).write.parquet(f"{tmp_path}/all")
    main(["train-minutes", f"{tmp_path}/one", f"{tmp_path}/model"])
    main(["estimate", f"{tmp_path}/all", f"{tmp_path}/model", f"{tmp_path}/out"])
    scored = spark.read.parquet(f"{tmp_path}/out").select("DepDelay", *ESTIMATE_COLUMNS)
    assert_rows(scored, [(-1410.0, 23.0, 23.0, 23.0)] * flights.count())
