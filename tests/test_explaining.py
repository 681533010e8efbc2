"""Tests for explaining the saved model's predictions and recalibrating logged scores."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightlag.plans.score import recalibrate
from flightlag.queries import evaluation, evaluation_sql
from flightlag.session import literal_table, temporary_settings
from tests.builders import NAN
from tests.comparing import assert_rows, collect_rows, run_sql

SCORES_SCHEMA = {
    "score_id": "bigint",
    "model_version": "string",
    "probability": "double",
    "ArrDelay": "double",
}


def test_base_value_and_feature_contributions_sum_to_margin(spark, rough_tables):
    explained = evaluation.explain_predictions(spark, rough_tables)
    total = sum(col(name) for name in explained.columns[2:])
    margins = run_sql(
        f"SELECT flight_id, margin, margin AS total FROM ({evaluation_sql.HISTORY_SCORES})",
        rough_tables,
    )
    assert len(explained.columns) == 12
    assert_rows(explained.select("flight_id", "margin", total), collect_rows(margins))


def reference_isotonic_regression(labeled_scores):
    """Fit isotonic regression by brute force, using the max-min formula over interval means."""
    probabilities, inverse = np.unique(
        [probability for probability, _ in labeled_scores], return_inverse=True
    )
    counts = np.bincount(inverse)
    late_counts = np.bincount(inverse, [delay > 25 for _, delay in labeled_scores])
    indices = range(len(probabilities))
    means = {
        (i, j): late_counts[i : j + 1].sum() / counts[i : j + 1].sum()
        for i in indices
        for j in indices[i:]
    }
    return probabilities, [
        max(min(means[i, j] for j in indices[k:]) for i in indices[: k + 1])
        for k in indices
    ]


def test_recalibration_matches_isotonic_regression(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        (-1, "unjudged", 0.4, None),
        (-2, "v1", NAN, 30.0),
        (-3, "v1", None, 1.0),
    ]
    for score_id in range(900):
        probability = rng.randint(3, 60) / 64
        delay = 26.0 if rng.random() < probability**2 else 25.0
        if score_id % 5 == 0:
            probability = rng.choice([0.0, 1.0, rng.random()])
            delay = rng.choice([None, NAN])
        rows.append((score_id, rng.choice(["v1", "V1"]), probability, delay))
    literal_table(spark, rows + rows[:300], SCORES_SCHEMA).write.parquet(
        f"{tmp_path}/log"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        calibrated_df = recalibrate(spark, f"{tmp_path}/log", f"{tmp_path}/correction")

    expected = [(-1, "unjudged", 0.4, None)]
    for version in ("v1", "V1"):
        version_rows = [row for row in rows[3:] if row[1] == version]
        curve = reference_isotonic_regression(
            [row[2:] for row in version_rows if row[3] in (25.0, 26.0)]
        )
        expected += [
            (*row[:3], float(np.interp(row[2], *curve))) for row in version_rows
        ]
    assert_rows(calibrated_df, expected)
    saved_curves_df = spark.read.parquet(f"{tmp_path}/correction")
    assert saved_curves_df.agg(F.min("probability")).first()[0] == pytest.approx(3 / 64)
