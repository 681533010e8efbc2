"""Test approximate and randomized queries against exact results and documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, count_distinct, desc, lit, when

from flightlag.queries import (
    analysis,
    analysis_sql,
    evaluation,
    evaluation_sql,
    training,
)
from flightlag.reports.punctuality import approx_busiest_routes
from flightlag.sources.tables import read_table
from tests.builders import make_flight, flights
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["tables", "rough_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_key(result, n_key_columns: int) -> dict:
    """Collect rows into a dict keyed by the first `n_key_columns` columns."""
    return {row[:n_key_columns]: row[n_key_columns:] for row in collect_rows(result)}


def test_approx_quantiles_are_within_rank_error(spark, folder):
    exact = dict(collect_rows(run_sql(analysis_sql.SORTED_DELAYS, folder)))
    estimated = collect_rows(analysis.approx_delay_quantiles(spark, folder))
    assert len(estimated) == len(exact)
    for origin, n_rows, *quantiles in estimated:
        delays = exact[origin]
        tolerance = 0.001 * n_rows + 1
        assert n_rows == len(delays)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n_rows <= max_rank + tolerance
            )


def test_approx_busiest_routes_matches_exact_result(spark, folder):
    exact = collect_by_key(run_sql(analysis_sql.EXACT_LATE_ROUTES, folder), 2)
    busiest = {
        route: (n, total) for route, (n, total) in exact.items() if n >= 0.0025 * total
    }
    assert collect_by_key(analysis.approx_busiest_routes(spark, folder), 2) == busiest


def test_approx_busiest_routes_finds_heavy_hitters_beyond_sketch_capacity(spark):
    bucket = col("id") % 1000
    unique_origin = col("id").cast("string")
    origin = when(bucket < 3, "busy").when(bucket < 5, "quiet").otherwise(unique_origin)
    late_df = spark.range(400_000, numPartitions=8).select(
        origin.alias("Origin"), lit("X").alias("Dest"), lit(60.0).alias("ArrDelay")
    )
    ((name, _, n_late, n_total),) = approx_busiest_routes(late_df).collect()
    assert (name, n_total) == ("busy", 400_000)
    assert n_late == pytest.approx(1200, abs=0.0003 * n_total)


def test_approx_busiest_routes_is_empty_without_late_flights(spark):
    assert approx_busiest_routes(flights(spark, make_flight())).collect() == []


def test_binned_roc_points_lie_on_exact_curves(spark, folder):
    exact_points = set(collect_rows(run_sql(evaluation_sql.FULL_ROC_CURVES, folder)))
    points = evaluation.auc_roc_binned(spark, folder).orderBy("point_no").collect()
    auc_rows = collect_rows(run_sql(evaluation_sql.AUC_BY_VERSION, folder))
    for version, n_late, n_on_time, exact_auc in auc_rows:
        curve = [point for point in points if point.model_version == version]
        rates = [point[2:4] for point in curve]
        binned_auc = sum(
            (x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(rates, rates[1:])
        )
        assert len(curve) <= 1002 and rates == sorted(rates)
        assert rates[0] == (0, 0) and rates[-1] == (1, 1)
        assert {(version, *point) for point in rates[1:]} <= exact_points
        assert curve[0][4:] == pytest.approx((n_late, n_on_time, binned_auc))
        assert binned_auc == pytest.approx(exact_auc, abs=0.003)


def test_departure_delay_has_highest_permutation_importance(spark, tables):
    importances = (
        evaluation.permutation_importance(spark, tables)
        .sort(desc("importance"))
        .collect()
    )
    full_model_row = collect_rows(
        run_sql(f"{evaluation_sql.LOSS_BY_TREE} ORDER BY n_trees", tables)
    )[-1]
    assert len(importances) == 8 and importances[0].feature == "DepDelay"
    assert importances[0].importance > 10 * importances[1].importance
    assert importances[0].base_loss == pytest.approx(full_model_row[1])


def test_split_holds_out_20_percent_of_each_month_and_class(spark, tables):
    split_df = training.train_test_split(spark, tables)
    assert split_df.count() == read_table(spark, tables, "flight_history").count()
    holdout_count = count_distinct(when(col("side") == "test", col("flight_id")))
    groups = split_df.groupingSets(
        [[], ["Year", "Month"], ["delayed"]], "Year", "Month", "delayed"
    )
    for *_, n_test, n_flights in groups.agg(
        holdout_count, count_distinct("flight_id")
    ).collect():
        assert n_test / n_flights == pytest.approx(0.2, abs=2 / n_flights**0.5)
