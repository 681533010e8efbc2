"""Tests that binned boosting, used for large training sets, produces the same trees as MLlib."""

import uuid

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, lit, pmod, xxhash64

from flightlag.models import binned_boosting, boosted, training
from flightlag.models.boosted import Boosting
from flightlag.models.features import fit_features
from flightlag.models.inputs import CORRECTED_FEATURES, STANDARD_FEATURES
from flightlag.models.registry import ModelRegistry, load_model
from flightlag.plans import experiments
from tests.builders import flights, make_learnable_flights
from tests.comparing import assert_rows, collect_rows

SMALL_BOOSTING_CONFIG = Boosting(n_trees=4, max_depth=3)


@pytest.fixture
def in_blocks(monkeypatch):
    """Return a function that forces binned boosting at any data size and disables MLlib's GBT fit."""

    def enable_binned_boosting():
        monkeypatch.setattr(boosted, "MIN_BINNED_ROWS", 1)
        monkeypatch.setattr(binned_boosting, "BLOCK_ROWS", 1000)
        monkeypatch.setattr(binned_boosting, "RESTART_TREES", 2)
        monkeypatch.setattr(GBTClassifier, "fit", None)

    return enable_binned_boosting


@pytest.fixture(scope="module")
def history(spark):
    return flights(spark, *make_learnable_flights(600))


@pytest.fixture(scope="module")
def many(spark, history):
    """Return enough distinct flights, across two tasks, for split thresholds to come from a sample."""
    shifts_df = spark.range(60).withColumnRenamed("id", "shift")
    noise = pmod(xxhash64("flight_id", "shift"), 61) - 30
    column_updates = {
        "flight_id": col("flight_id") * 60 + col("shift"),
        "Distance": col("Distance") + col("shift") * 7,
        "DepDelay": col("DepDelay") + col("shift") % 9,
        "ArrDelay": col("ArrDelay") + noise,
    }
    return history.crossJoin(shifts_df).withColumns(column_updates).drop("shift")


def count_jobs(spark, func):
    """Call `func` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


def assert_same_margins(
    examples_df,
    enable_binned_boosting,
    feature_set=STANDARD_FEATURES,
    boosting=SMALL_BOOSTING_CONFIG,
):
    """Assert binned and MLlib margins match on training rows, where tied splits in small nodes agree."""
    train_df = training.get_train_split(examples_df)
    mllib_model = training.train(examples_df, feature_set, boosting)
    enable_binned_boosting()
    binned_model = training.train(examples_df, feature_set, boosting)
    margins = [
        m.score(train_df).select("flight_id", "margin")
        for m in (binned_model, mllib_model)
    ]
    assert_rows(margins[0], collect_rows(margins[1]))
    return binned_model, mllib_model


def test_binned_boosting_matches_mllib_and_unpersists_rdds(spark, many, in_blocks):
    examples_df = training.split_examples(many)
    cached_before = set(spark._jsc.getPersistentRDDs())
    binned_model, mllib_model = assert_same_margins(examples_df, in_blocks)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
    importances = [
        m.classifier.featureImportances.toArray() for m in (binned_model, mllib_model)
    ]
    assert importances[0].max() == pytest.approx(importances[1].max())


def test_single_class_produces_no_splits(history, in_blocks):
    on_time_df = training.split_examples(history.withColumn("ArrDelay", lit(0.0)))
    model, _ = assert_same_margins(on_time_df, in_blocks, boosting=Boosting(2, 3))
    assert model.classifier.totalNumNodes == 2


def test_grid_search_ranking_matches_mllib(many, in_blocks, tmp_path):
    grid = (Boosting(2, 2), Boosting(3, 1, 0.3))
    expected = collect_rows(experiments.tune(many, f"{tmp_path}/mllib", grid))
    in_blocks()
    assert_rows(experiments.tune(many, f"{tmp_path}/blocks", grid), expected)


def test_class_weighted_training_matches_mllib(many, in_blocks):
    assert_same_margins(
        training.with_class_weights(training.split_examples(many)), in_blocks
    )


def test_backtest_matches_mllib(history, in_blocks):
    expected = collect_rows(experiments.backtest(history, Boosting(2, 1)))
    in_blocks()
    assert_rows(experiments.backtest(history, Boosting(2, 1)), expected)


def test_binned_model_scores_match_after_save_and_load(
    spark, history, in_blocks, tmp_path
):
    in_blocks()
    model = training.train(training.split_examples(history), boosting=Boosting(2, 2))
    model.save(spark, str(tmp_path))
    assert collect_rows(
        load_model(spark, str(tmp_path)).score(history)
    ) == collect_rows(model.score(history))


def test_loss_curve_matches_mllib(history, in_blocks):
    expected = collect_rows(experiments.boosting_curve(history, Boosting(3, 1)))
    in_blocks()
    assert_rows(experiments.boosting_curve(history, Boosting(3, 1)), expected)


def test_binned_candidate_matches_mllib_auc_and_is_not_promoted(
    spark, history, in_blocks, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    boosting = Boosting(2, 1)
    examples_df = training.split_by_year(history)
    serving_model = training.train(
        examples_df, boosting=boosting, fit_features_on_all=False
    )
    registry.put_into_service("mllib", serving_model)
    in_blocks()
    result = experiments.retrain_and_promote(
        history, registry, "blocks", boosting
    ).first()
    assert result.candidate_auc == result.saved_auc and not result.promoted


def test_default_depth_trees_match_mllib(many, in_blocks):
    assert_same_margins(
        training.split_examples(many), in_blocks, boosting=Boosting(n_trees=2)
    )


def test_training_on_corrected_features_matches_mllib(history, in_blocks):
    assert_same_margins(
        training.split_examples(history, CORRECTED_FEATURES),
        in_blocks,
        CORRECTED_FEATURES,
    )


def test_grid_candidates_share_passes_with_largest_model(
    spark, history, in_blocks, tmp_path
):
    in_blocks()
    base_grid = [Boosting(10, 4)]
    extended_grid = [Boosting(10, 4), Boosting(9, 4, 0.3)]
    _, n_base_jobs = count_jobs(
        spark, lambda: experiments.tune(history, f"{tmp_path}/one", base_grid)
    )
    _, n_extended_jobs = count_jobs(
        spark, lambda: experiments.tune(history, f"{tmp_path}/two", extended_grid)
    )
    assert n_extended_jobs - n_base_jobs < 9 * 4 / 2


def test_joint_fit_matches_separate_fits_across_sizes_and_seeds(many, in_blocks):
    train_df = training.get_train_split(training.split_examples(many))
    features = fit_features(train_df)
    vectors_df = boosted.build_training_set(features, train_df)
    grid = [Boosting(2, 3), Boosting(2, 1, seed=7), Boosting(3, 2, 0.3), Boosting(1, 0)]
    mllib_models = boosted.fit_classifiers(vectors_df, grid)
    in_blocks()
    for model_pair in zip(
        boosted.fit_classifiers(vectors_df, grid), mllib_models, strict=True
    ):
        losses = [model.evaluateEachIteration(vectors_df) for model in model_pair]
        assert losses[0] == pytest.approx(losses[1], rel=1e-9)


def test_deferred_margin_updates_match_mllib(many, in_blocks, monkeypatch):
    def enable_deferred_updates():
        in_blocks()
        monkeypatch.setattr(binned_boosting, "RESTART_TREES", 6)

    assert_same_margins(
        training.split_examples(many), enable_deferred_updates, boosting=Boosting(8, 2)
    )
