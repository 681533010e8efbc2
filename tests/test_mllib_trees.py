"""Test that scoring trees by lookup instead of traversal matches MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from flightlag.models import training
from flightlag.models.boosted import BoostedModel, Boosting
from flightlag.models.inputs import CORRECTED_FEATURES
from flightlag.models.mllib_trees import to_leaf_masks
from flightlag.models.registry import load_model
from flightlag.plans import experiments
from tests.builders import flights, make_learnable_flights
from tests.comparing import assert_rows, collect_rows

SMALL_BOOSTING_CONFIG = Boosting(n_trees=3)


@pytest.fixture(scope="module")
def history(spark):
    return flights(spark, *make_learnable_flights(400))


def collect_mllib_margins(model, examples):
    scored = model.classifier.transform(model.features.apply(examples))
    return collect_rows(scored.select("flight_id", vector_to_array("rawPrediction")[1]))


def test_backtest_matches_mllib_margins_without_tree_traversal(history, monkeypatch):
    examples = training.split_by_year(history)
    model = training.train(
        examples, boosting=SMALL_BOOSTING_CONFIG, fit_features_on_all=False
    )
    expected = collect_mllib_margins(model, training.get_test_split(examples))
    monkeypatch.setattr(GBTClassificationModel, "transform", None)
    assert_rows(
        experiments.backtest(history, SMALL_BOOSTING_CONFIG).select(
            "flight_id", "margin"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def noise(spark):
    """Return random features and labels, so trees grow to their maximum depth."""
    rng = np.random.default_rng(0)
    rows = [
        (Vectors.dense(rng.integers(0, 5, 9)), int(rng.integers(2))) for _ in range(900)
    ]
    return spark.createDataFrame(rows, ["features", "delayed"])


def test_trees_with_too_many_leaves_fall_back_to_mllib(history, noise):
    examples = training.split_examples(history)
    deep_classifier = GBTClassifier(labelCol="delayed", maxIter=1, maxDepth=10).fit(
        noise
    )
    model = BoostedModel(
        training.train(examples, boosting=Boosting(1, 1)).features, deep_classifier
    )
    assert to_leaf_masks(deep_classifier) is None
    assert_rows(
        model.score(examples).select("flight_id", "margin"),
        collect_mllib_margins(model, examples),
    )


def test_categorical_splits_fall_back_to_mllib(noise):
    indexed_df = (
        VectorIndexer(inputCol="features", outputCol="codes")
        .fit(noise)
        .transform(noise)
    )
    classifier = GBTClassifier(
        featuresCol="codes", labelCol="delayed", maxIter=1, maxDepth=2
    )
    assert to_leaf_masks(classifier.fit(indexed_df)) is None


def test_boosting_curve_matches_mllib_losses_without_tree_traversal(
    history, monkeypatch
):
    examples = training.split_examples(history)
    model = training.train(
        examples, boosting=SMALL_BOOSTING_CONFIG, fit_features_on_all=False
    )
    splits = training.get_train_split(examples), training.get_test_split(examples)
    deviances = [
        model.classifier.evaluateEachIteration(model.features.apply(s)) for s in splits
    ]
    monkeypatch.setattr(GBTClassificationModel, "evaluateEachIteration", None)
    curve = sorted(experiments.boosting_curve(history, SMALL_BOOSTING_CONFIG).collect())
    losses = np.array([(row.train_loss, row.holdout_loss) for row in curve])
    assert 2 * losses.T == pytest.approx(np.array(deviances), rel=1e-12)


def test_reloaded_corrected_model_scores_without_tree_traversal(
    history, monkeypatch, tmp_path
):
    spark = history.sparkSession
    examples = training.split_examples(history, CORRECTED_FEATURES)
    model = training.train(examples, CORRECTED_FEATURES, SMALL_BOOSTING_CONFIG)
    expected = collect_mllib_margins(model, examples)
    model.save(spark, str(tmp_path))
    monkeypatch.setattr(GBTClassificationModel, "transform", None)
    scored = load_model(spark, str(tmp_path)).score(examples)
    assert_rows(scored.select("flight_id", "margin"), expected)
