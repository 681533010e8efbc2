"""Tests that bound the bytes read per pass and the recomputation in binned boosting."""

import numpy as np
import pytest
from pyspark import RDD, cloudpickle

from flightlag.models import binned_boosting, boosted, histograms, training
from flightlag.models.boosted import Boosting
from flightlag.models.features import fit_features
from flightlag.models.inputs import CORRECTED_FEATURES, STANDARD_FEATURES
from flightlag.models.registry import ModelRegistry
from flightlag.plans import experiments
from tests.builders import flights, make_learnable_flights


@pytest.fixture
def history(spark, monkeypatch):
    """Return a small flight dataset and lower the row threshold to force binned boosting."""
    monkeypatch.setattr(boosted, "MIN_BINNED_ROWS", 1)
    return flights(spark, *make_learnable_flights(300))


def spy_on(monkeypatch, target, name):
    """Patch a callable on `target` and return a list that records each call's arguments and result."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append((*args, original(*args)))
        return calls[-1][-1]

    monkeypatch.setattr(target, name, spy)
    return calls


def test_long_fit_checkpoints_blocks_periodically(history, monkeypatch):
    monkeypatch.setattr(binned_boosting, "RESTART_TREES", 2)
    checkpoint_calls = spy_on(monkeypatch, RDD, "checkpoint")
    training.train(training.split_examples(history), boosting=Boosting(5, 1))
    assert [blocks.isCheckpointed() for blocks, _ in checkpoint_calls] == [True] * 3


def test_backtest_applies_each_tree_to_cached_margins_at_most_once(
    history, monkeypatch
):
    monkeypatch.setattr(binned_boosting, "RESTART_TREES", 2)
    update_calls = spy_on(monkeypatch, binned_boosting, "_with_trees")
    experiments.backtest(history, Boosting(7, 1))
    assert sum(len(trees[0]) for _, trees, _ in update_calls) == 6


def test_loss_curve_covers_every_tree_with_few_cache_updates(history, monkeypatch):
    update_calls = spy_on(monkeypatch, binned_boosting, "_with_trees")
    curve = sorted(experiments.boosting_curve(history, Boosting(7, 1)).collect())
    assert [row.n_trees for row in curve] == [*range(1, 8)]
    assert len(update_calls) == 2


def test_candidate_auc_is_independent_of_cache_interval(
    spark, history, monkeypatch, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    boosting = Boosting(5, 2)
    examples_df = training.split_by_year(history)
    serving_model = training.train(
        examples_df, boosting=boosting, fit_features_on_all=False
    )
    registry.put_into_service("seldom", serving_model)
    monkeypatch.setattr(binned_boosting, "CATCH_UP_TREES", 1)
    result = experiments.retrain_and_promote(
        history, registry, "always", boosting
    ).first()
    assert result.candidate_auc == result.saved_auc and not result.promoted


@pytest.mark.parametrize("n_slots", [1, 4, len(STANDARD_FEATURES.names)])
def test_packed_histograms_match_per_feature_histograms(n_slots):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 32, (n_slots, 500))
    labels = rng.choice(np.int8([-1, 1]), 500)
    margins = rng.normal(size=500)
    block = (
        histograms.bin_features(values, [np.arange(31) + 0.5] * n_slots),
        labels,
        None,
        {0: margins},
    )
    (right_histogram,) = histograms.summed(
        [block], {0: ([], {1: (0, 9)}, [3])}, n_slots
    )
    mask = values[0] > 9
    residuals = 4 * labels / (1 + np.exp(2 * labels * margins))
    for slot, feature in enumerate(values):
        counts = np.bincount(feature[mask], None, 32)
        sums = np.bincount(feature[mask], residuals[mask], 32)
        assert right_histogram[:, slot] == pytest.approx(
            np.array([counts, counts, sums])
        )


def test_twelve_corrected_features_pack_into_eight_bytes_per_row(history, monkeypatch):
    block_calls = spy_on(monkeypatch, binned_boosting, "_blocks")
    training.train(
        training.split_examples(history, CORRECTED_FEATURES),
        CORRECTED_FEATURES,
        Boosting(1, 1),
    )
    bins, labels, *_ = block_calls[0][-1].first()
    assert bins.nbytes == 8 * len(labels)


def test_class_weights_use_one_byte_per_row(history, monkeypatch):
    block_calls = spy_on(monkeypatch, binned_boosting, "_blocks")
    examples_df = training.with_class_weights(training.split_examples(history))
    training.train(examples_df, boosting=Boosting(1, 1))
    _, labels, (unique_weights, indices), _ = block_calls[0][-1].first()
    assert indices.nbytes == len(labels)
    assert unique_weights[indices][labels > 0].sum() == pytest.approx(len(labels) / 2)


def test_weight_encoding_is_lossless_when_all_weights_are_unique():
    weights = np.random.default_rng(0).random(1000)
    unique_weights, indices = histograms.encode_weights(weights)
    assert (unique_weights[indices] == weights).all()


def test_histogram_function_is_not_pickled_on_every_pass(history, monkeypatch):
    pickle_calls = spy_on(monkeypatch, cloudpickle.Pickler, "reducer_override")
    examples_df = training.split_by_year(history)
    pickle_counts = []
    for depth in (1, 4):
        pickle_calls.clear()
        training.train(
            examples_df, boosting=Boosting(2, depth), fit_features_on_all=False
        )
        pickle_counts.append(
            sum(obj is histograms.summed for _, obj, _ in pickle_calls)
        )
    assert pickle_calls and pickle_counts[0] == pickle_counts[1]


def test_margin_update_unpacks_only_split_features(monkeypatch):
    values = np.random.default_rng(0).integers(0, 32, (9, 500))
    bins = histograms.bin_features(values, [np.arange(31) + 0.5] * 9)
    tree = {1: (4, 9), 2: (7, 20), 3: (4, 15)}, {7: 0.5, 4: -1.0, 6: 2.0, 5: 0.25}
    unpack_calls = spy_on(monkeypatch, histograms._LazyFeatureBins, "__missing__")
    *_, margins = histograms.update_block_margins(
        (bins, np.ones(500, np.int8), None, {}), {0: [tree]}
    )
    conditions = [values[4] > 15, values[4] > 9, values[7] > 20]
    assert (margins[0] == np.select(conditions, [0.5, 2.0, 0.25], -1.0)).all()
    assert sorted(slot for _, slot, _ in unpack_calls) == [4, 7]


@pytest.mark.parametrize("n_slots", [3, 5, len(CORRECTED_FEATURES.names)])
def test_histogram_pass_over_many_nodes_unpacks_only_split_features(
    monkeypatch, n_slots
):
    values = np.random.default_rng(0).integers(0, 32, (n_slots, 2000))
    bins = histograms.bin_features(values, [np.arange(31) + 0.5] * n_slots)
    splits, leaf_ids = {}, np.ones(2000, int)
    for node in range(1, 128):
        slot, mask = node.bit_length() % 2, leaf_ids == node
        splits[node] = slot, int(np.median(values[slot, mask])) if mask.any() else 0
        leaf_ids[mask] = 2 * node + (values[slot, mask] > splits[node][1])
    unpack_calls = spy_on(monkeypatch, histograms._LazyFeatureBins, "__missing__")
    block = (bins, np.ones(2000, np.int8), None, {})
    nodes = range(128, 256)
    for node, histogram in zip(
        nodes, histograms.summed([block], {0: ([], splits, nodes)}, n_slots)
    ):
        counts = [
            np.bincount(feature[leaf_ids == node], None, 32) for feature in values
        ]
        assert (histogram == counts).all()
    assert sorted(slot for _, slot, _ in unpack_calls) == [0, 1]


def test_block_partition_count_rounds_up_to_multiple_of_cores(
    spark, history, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    examples_df = training.split_examples(history, CORRECTED_FEATURES)
    vectors_df = boosted.build_training_set(
        fit_features(examples_df, CORRECTED_FEATURES), examples_df
    )
    block_calls = spy_on(monkeypatch, binned_boosting, "_blocks")
    losses = [
        boosted.fit_classifier(df, Boosting(2, 2)).evaluateEachIteration(vectors_df)
        for df in (vectors_df.repartition(n_cores), vectors_df.repartition(n_cores + 1))
    ]
    assert [blocks.getNumPartitions() for *_, blocks in block_calls] == [
        n_cores,
        2 * n_cores,
    ]
    assert losses[1] == pytest.approx(losses[0], rel=1e-12)
