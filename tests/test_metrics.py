"""Test evaluation metrics against worked examples, brute-force calculations and MLlib."""

import random
import statistics

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from flightlag.operators.metrics import METRIC_COLUMNS, auc_interval, evaluate
from flightlag.reports import score_log
from flightlag.session import literal_table
from tests.builders import NAN, timestamp_at, table
from tests.comparing import assert_rows

SCORES_SCHEMA = {"model_version": "string", "probability": "double", "delayed": "int"}
SCORE_LOG_SCHEMA = {
    "score_id": "bigint",
    "flight_id": "bigint",
    "model_version": "string",
    "scored_at": "timestamp",
    "probability": "double",
    "ArrDelay": "double",
}


def make_scores_df(spark, late, on_time, version="v"):
    rows = [(version, p, 1) for p in late] + [(version, p, 0) for p in on_time]
    return literal_table(spark, rows, SCORES_SCHEMA)


def random_scores(count: int, mean: float) -> list[float]:
    rng = random.Random(count)
    return [round(min(1.0, max(0.0, rng.gauss(mean, 0.25))), 2) for _ in range(count)]


def pairwise_concordance(late_score: float, on_time_score: float) -> float:
    return (
        1.0
        if late_score > on_time_score
        else 0.5 if late_score == on_time_score else 0.0
    )


@pytest.mark.parametrize(
    "late, on_time, auc",
    [([0.5, 0.9], [0.1, 0.5], 0.875), ([0.3] * 2, [0.3] * 3, 0.5), ([0.3], [], None)],
)
def test_auc_counts_ties_as_half(spark, late, on_time, auc):
    assert_rows(evaluate(make_scores_df(spark, late, on_time)).select("auc"), [(auc,)])


@pytest.mark.parametrize(
    "late, expected",
    [([0.9, 0.5], (0.8, 0.780952, 0.85, 0.8)), ([0.1, 0.5], (0.6, 0.45, 0.36, 0.6))],
)
def test_weighted_metrics(spark, late, expected):
    metrics = (
        evaluate(make_scores_df(spark, late, [0.1] * 3)).select(*METRIC_COLUMNS).first()
    )
    assert tuple(metrics) == pytest.approx(expected, abs=1e-6)


def test_metrics_match_mllib(spark):
    scores_df = make_scores_df(spark, random_scores(80, 0.6), random_scores(300, 0.3))
    predictions_df = scores_df.selectExpr(
        "delayed", "double(probability > 0.5) AS prediction"
    )
    expected = [
        MulticlassClassificationEvaluator(labelCol="delayed", metricName=name).evaluate(
            predictions_df
        )
        for name in ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    ]
    assert_rows(evaluate(scores_df).select(*METRIC_COLUMNS), [expected])


def test_auc_interval_matches_delong_method(spark):
    late = random_scores(40, 0.6)
    on_time = random_scores(150, 0.3)
    late_placements = [
        statistics.mean(pairwise_concordance(a, b) for b in on_time) for a in late
    ]
    on_time_placements = [
        statistics.mean(pairwise_concordance(a, b) for a in late) for b in on_time
    ]
    auc = statistics.mean(late_placements)
    std_error = (
        sum(
            statistics.variance(p) / len(p)
            for p in (late_placements, on_time_placements)
        )
        ** 0.5
    )
    expected = (40, 150, auc, std_error, auc - 1.96 * std_error, auc + 1.96 * std_error)
    assert_rows(auc_interval(make_scores_df(spark, late, on_time)), [expected])


def test_auc_interval_requires_two_samples_per_class(spark):
    assert_rows(
        auc_interval(make_scores_df(spark, [0.9], [0.1, 0.2])),
        [(1, 2, 1.0, None, None, None)],
    )


def test_threshold_sweep_is_exact_at_boundaries(spark):
    # In floating point, 0.07 * 100 is just above 7 and 0.29 * 100 is just below 29.
    late = [0.0, 0.07, 0.29, 0.29 + 1e-16, 0.57, 0.58, 1.0]
    sweep = score_log.threshold_sweep(make_scores_df(spark, late, [0.07]))
    expected = [
        (t, sum(p > t / 100 for p in late), int(0.07 > t / 100)) for t in range(101)
    ]
    assert_rows(sweep.select("threshold_pct", "tp", "fp"), expected)


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_roc_curve_handles_rare_class_in_narrow_score_range(spark, max_broadcast):
    rng = random.Random(5)
    on_time = [0.5 + rng.random() * 1e-9 for _ in range(8000)]
    late = sorted(on_time)[4000:4003] + [0.5 + 2e-9]
    scores_df = make_scores_df(spark, late, on_time).union(
        make_scores_df(spark, [0.4], [], version="one class")
    )
    points = (
        score_log.roc_curves(scores_df, max_broadcast).orderBy("point_no").collect()
    )
    exact_auc = statistics.mean(
        pairwise_concordance(a, b) for a in late for b in on_time
    )
    assert {point.model_version for point in points} == {"v"}
    assert [point.point_no for point in points] == list(range(len(points)))
    assert points[0][2:4] == (0.0, 0.0) and points[-1][2:4] == (1.0, 1.0)
    assert points[0].auc == pytest.approx(exact_auc, abs=0.003)


def test_version_comparison_uses_latest_valid_labeled_score(spark):
    def make_score(score_id, version, minutes, probability, flight_id=1):
        values = (
            score_id,
            flight_id,
            version,
            timestamp_at(minutes),
            probability,
            60.0,
        )
        return dict(zip(SCORE_LOG_SCHEMA, values))

    log_rows = [
        make_score(1, "a", 0, 0.9),
        make_score(2, "a", 5, 0.2),
        make_score(3, "a", 9, NAN),
        make_score(4, "b", 5, 0.1),
        make_score(5, "b", 5, 0.8),
        make_score(5, "b", 5, 0.8),
        make_score(6, "c", 0, 1.0),
        make_score(7, "d", 0, 1.0, flight_id=None),
    ]
    expected = [
        ("a", "b", 1, 0, 0, 1, 0, 0.64, 0.04),
        ("a", "c", 1, 0, 0, 1, 0, 0.64, 0.0),
        ("b", "c", 1, 1, 0, 0, 0, 0.04, 0.0),
    ]
    assert_rows(
        score_log.version_comparison(table(spark, log_rows, SCORE_LOG_SCHEMA)), expected
    )
