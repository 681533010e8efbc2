"""Tests for feature transforms, tree scoring and model persistence."""

import itertools
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from flightlag.functions.delays import log_loss_from_margin
from flightlag.models import features, tabular, training
from flightlag.models.boosted import BoostedModel, Boosting
from flightlag.models.inputs import CORRECTED_FEATURES, STANDARD_FEATURES, FeatureSpec
from flightlag.models.leaf_masks import LeafMasks
from flightlag.models.registry import ModelRegistry, load_model
from flightlag.operators import lookups
from flightlag.plans import experiments
from flightlag.reports.model_behaviour import permutation_importance
from tests.builders import NAN, make_flight, flights, make_learnable_flights
from tests.comparing import assert_rows, collect_rows

SMALL_BOOSTING_CONFIG = Boosting(n_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def history(spark):
    return flights(spark, *make_learnable_flights(600))


@pytest.fixture(scope="module")
def model(history) -> BoostedModel:
    return training.train(
        training.split_examples(history), boosting=SMALL_BOOSTING_CONFIG
    )


def random_tree(rng: random.Random, max_depth: int, leaf_prob: float) -> dict:
    """Build a random tree with the root at index 0 and the other nodes in random order."""
    positions = [
        0,
        *rng.sample(range(1, 2 ** (max_depth + 1)), 2 ** (max_depth + 1) - 1),
    ]
    nodes = [{"slot": -1, "score": 0.0}] * len(positions)

    def build_subtree(depth: int) -> int:
        position = positions.pop(0)
        if depth == 0 or rng.random() < leaf_prob:
            nodes[position] = {"slot": -1, "score": rng.uniform(-1, 1)}
        else:
            split = {"slot": rng.randrange(3), "threshold": float(rng.randint(0, 9))}
            split["score"] = position / 100
            nodes[position] = split | {
                "left_pos": build_subtree(depth - 1),
                "right_pos": build_subtree(depth - 1),
            }
        return position

    build_subtree(max_depth)
    return {"weight": rng.random(), "nodes": nodes}


def walk(tree: dict, row) -> float:
    node = tree["nodes"][0]
    while node["slot"] != -1:
        child_key = (
            "left_pos" if row[node["slot"]] <= node["threshold"] else "right_pos"
        )
        node = tree["nodes"][node[child_key]]
    return tree["weight"] * node["score"]


def test_leaf_mask_margins_match_tree_traversal():
    rng = random.Random(4)
    trees = [
        random_tree(rng, 6, leaf_prob) for leaf_prob in (0.0, 0.0, 0.1, 0.3, 0.3, 1.0)
    ]
    values = [*range(-1, 11), 4.5, NAN]
    rows = np.array([[rng.choice(values) for _ in range(4)] for _ in range(1500)])
    expected = [sum(walk(tree, row) for tree in trees) for row in rows]
    assert LeafMasks(trees, n_slots=4).margins(list(rows.T)) == pytest.approx(
        expected, abs=1e-12
    )


def test_leaf_masks_reject_tree_with_too_many_leaves():
    with pytest.raises(ValueError, match="more than 64 leaves"):
        LeafMasks([random_tree(random.Random(0), 7, 0.0)], n_slots=3)


def test_categories_are_indexed_by_frequency_then_code_point(spark):
    # In UTF-16 the emoji would sort before the full-width letter.
    train_codes = ["c", "c", "😀", "Ｘ", "", "b", None, None, None]
    ranks = {"c": 0.0, "": 1.0, "b": 2.0, "Ｘ": 3.0, "😀": 4.0, None: 5.0}
    train_df = flights(
        spark, *(make_flight(Origin=code, Dest=None) for code in train_codes)
    )
    test_df = flights(spark, *(make_flight(Origin=code) for code in [*ranks, "new"]))
    indexed_df = features.fit_features(train_df).apply(test_df)
    assert_rows(
        indexed_df.select("Origin", "Origin_idx"), [*ranks.items(), ("new", 5.0)]
    )
    assert_rows(indexed_df.select("Dest_idx").distinct(), [(0.0,)])
    lookup_df = features.category_index(train_df, ["Origin"])
    assert_rows(lookup_df.select("code", "idx"), ranks.items())


def test_features_are_scaled_but_not_centred(spark):
    df = flights(
        spark, *(make_flight(Month=month, Distance=0.1) for month in (1, 2, 3, 6))
    )
    scaled_df = features.fit_features(df).apply(df.filter("Month = 1"))
    assert_rows(
        scaled_df.select("Month_scaled", "Distance_scaled"), [((3 / 14) ** 0.5, 0.0)]
    )


def test_high_cardinality_model_trains_saves_and_loads(spark, history, tmp_path):
    origins_df = spark.range(150_000).selectExpr(
        "format_string('%06d', id) AS Origin", "id % 600 AS n"
    )
    df = origins_df.join(
        history.drop("Origin"), col("n") == col("flight_id") % 600
    ).drop("n")
    examples_df = training.split_examples(
        df.unionByName(history.withColumn("Origin", lit("hub")))
    )
    training.train(examples_df, boosting=Boosting(1, 2)).save(spark, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    ranks = {
        "hub": 0.0,
        "000000": 1.0,
        "149999": 150_000.0,
        "new": 150_001.0,
        None: 150_001.0,
    }
    test_df = flights(spark, *(make_flight(Origin=code) for code in ranks))
    assert_rows(
        loaded_model.features.apply(test_df).select("Origin", "Origin_idx"),
        ranks.items(),
    )
    assert loaded_model.score(test_df).filter("probability > 0").count() == len(ranks)


def test_label_join_and_label_search_give_same_scores(
    saved_model, small_tables, spark, monkeypatch
):
    df = spark.read.parquet(f"{small_tables}/flight_history.parquet")
    expected = collect_rows(saved_model.score(df).select("flight_id", "margin"))
    monkeypatch.setattr(tabular, "SEARCHED_LABELS", 2)
    monkeypatch.setattr(lookups, "BROADCAST_CODES", 5)
    assert_rows(saved_model.score(df).select("flight_id", "margin"), expected)


def test_feature_contributions_match_tree_traversal():
    rng = random.Random(5)
    trees = [random_tree(rng, 5, leaf_prob) for leaf_prob in (0.0, 0.2, 0.3, 1.0)]
    rows = np.array([[rng.randint(-1, 10) for _ in range(4)] for _ in range(700)])
    expected = np.zeros((4, len(rows)))
    for (row_idx, row), tree in itertools.product(enumerate(rows), trees):
        node = tree["nodes"][0]
        while node["slot"] != -1:
            child_key = (
                "left_pos" if row[node["slot"]] <= node["threshold"] else "right_pos"
            )
            child = tree["nodes"][node[child_key]]
            expected[node["slot"], row_idx] += tree["weight"] * (
                child["score"] - node["score"]
            )
            node = child
    masks = LeafMasks(trees, n_slots=4)
    assert masks.effects(list(rows.T)) == pytest.approx(expected, abs=1e-12)
    assert masks.base_margin + expected.sum(axis=0) == pytest.approx(
        masks.margins(list(rows.T))
    )


def test_permutation_importance_is_independent_of_partitioning(saved_model, history):
    df = history.union(history.limit(50))
    expected = collect_rows(permutation_importance(df.coalesce(1), saved_model))
    assert_rows(permutation_importance(df.repartition(6), saved_model), expected)


def test_feature_spec_rejects_post_landing_features():
    with pytest.raises(ValueError, match="TaxiIn"):
        FeatureSpec(numbers=("Month", "TaxiIn"))


def test_scores_match_mllib(model, history):
    features_df = model.features.apply(history)
    mllib_df = model.classifier.transform(features_df).select(
        "flight_id", "probability", "prediction"
    )
    expected = [(row[0], float(row[1][1]), row[2]) for row in mllib_df.collect()]
    assert_rows(
        model.score(history).select("flight_id", "probability", "prediction"), expected
    )


def test_loss_curve_ends_at_full_model_loss(model, history):
    examples_df = STANDARD_FEATURES.model_table(history)
    loss_df = model.score(examples_df).agg(
        avg(log_loss_from_margin(col("margin"), col("delayed")))
    )
    assert_rows(loss_df, [(model.loss_by_tree(examples_df)[-1],)])


def test_save_preserves_scores_and_requires_explicit_overwrite(
    spark, model, history, tmp_path
):
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    model.save(spark, str(tmp_path), overwrite=True)
    assert collect_rows(
        load_model(spark, str(tmp_path)).score(history)
    ) == collect_rows(model.score(history))


def test_feature_corrections_are_saved_with_model(spark, history, tmp_path):
    examples_df = training.split_examples(history, CORRECTED_FEATURES)
    training.train(examples_df, CORRECTED_FEATURES, SMALL_BOOSTING_CONFIG).save(
        spark, str(tmp_path)
    )
    loaded_model = load_model(spark, str(tmp_path))
    same_delay_df = flights(
        spark, make_flight(DepDelay=90.0), make_flight(DepDelay=90.0 - 1440)
    )
    assert loaded_model.features.inputs == CORRECTED_FEATURES
    assert_rows(
        loaded_model.score(same_delay_df).select("prediction"), [(1.0,), (1.0,)]
    )


def test_models_saved_by_plain_mllib_can_be_served(spark, history, tmp_path):
    examples_df = STANDARD_FEATURES.derive(STANDARD_FEATURES.model_table(history))
    indexers = [
        StringIndexer(inputCol=input_col, outputCol=output_col, handleInvalid="keep")
        for input_col, output_col in zip(
            STANDARD_FEATURES.codes, STANDARD_FEATURES.index_columns
        )
    ]
    assembler = VectorAssembler(
        inputCols=STANDARD_FEATURES.slot_columns, outputCol="slots"
    )
    scaler = StandardScaler(inputCol="slots", outputCol="features")
    pipeline = Pipeline(stages=[*indexers, assembler, scaler]).fit(examples_df)
    classifier = GBTClassifier(labelCol="delayed", maxIter=2).fit(
        pipeline.transform(examples_df)
    )
    pipeline.save(f"{tmp_path}/p")
    classifier.save(f"{tmp_path}/c")
    scored_df = BoostedModel.load(spark, f"{tmp_path}/p", f"{tmp_path}/c").score(
        history
    )
    expected_df = classifier.transform(pipeline.transform(examples_df))
    assert_rows(
        scored_df.select("prediction"), collect_rows(expected_df.select("prediction"))
    )


def test_class_weights_balance_training_split(history):
    weighted_df = training.with_class_weights(training.split_examples(history))
    weight_per_class = training.get_train_split(weighted_df).count() / 2
    totals_df = weighted_df.groupBy("side", "delayed").agg(F.sum("weight"))
    expected = [
        ("train", 0, weight_per_class),
        ("train", 1, weight_per_class),
        ("test", 0, None),
        ("test", 1, None),
    ]
    assert_rows(totals_df, expected)


def test_backtest_excludes_latest_year_from_training(spark):
    train_rows = make_learnable_flights(300, years=(2021,))
    test_row = make_flight(
        flight_id=-1, Year=2022, Origin="NEW", Dest=None, DepDelay=80.0
    )
    noise_rows = [
        make_flight(flight_id=n, Year=2022, Origin="NEW", DepDelay=80.0)
        for n in range(500, 900)
    ]
    baseline_df, with_noise_df = (
        experiments.backtest(
            flights(spark, *train_rows, test_row, *extra_rows), SMALL_BOOSTING_CONFIG
        )
        .filter("flight_id = -1")
        .select("n_unseen_codes", "probability")
        for extra_rows in ([], noise_rows)
    )
    assert baseline_df.first().n_unseen_codes == 2
    assert_rows(with_noise_df, collect_rows(baseline_df))
    assert experiments.backtest(flights(spark, *train_rows)).isEmpty()


def test_candidate_is_promoted_only_if_auc_improves(spark, history, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    inverted_labels_df = history.withColumn("ArrDelay", 50 - col("ArrDelay"))
    poor_model = training.train(
        training.split_examples(inverted_labels_df), boosting=SMALL_BOOSTING_CONFIG
    )
    registry.put_into_service("poor", poor_model)
    for version in ("better", "no better"):
        experiments.retrain_and_promote(
            history, registry, version, SMALL_BOOSTING_CONFIG
        )
    _, first, second = registry.decisions()
    assert first["promoted"] and first["candidate_auc"] > first["saved_auc"]
    assert not second["promoted"] and second["candidate_auc"] == second["saved_auc"]
    assert registry.in_service()[0] == "better"
    assert_rows(
        registry.load("poor").score(history), collect_rows(poor_model.score(history))
    )


def test_single_year_history_produces_no_candidate(spark, saved_model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.put_into_service("saved", saved_model)
    single_year_df = flights(spark, *make_learnable_flights(50, years=(2021,)))
    decision = experiments.retrain_and_promote(
        single_year_df, registry, "candidate"
    ).first()
    assert (decision.n_train, decision.candidate_auc, decision.promoted) == (
        0,
        None,
        False,
    )
    assert decision.saved_auc > 0.9


def test_permutation_loss_is_near_expected_value_with_many_duplicates(
    spark, saved_model
):
    distinct_rows = [
        make_flight(DepDelay=delay, ArrDelay=delay) for delay in (-5.0, 10.0, 90.0)
    ]
    cross_product = [
        row | {"DepDelay": other["DepDelay"]}
        for row in distinct_rows
        for other in distinct_rows
    ]
    scored_df = saved_model.score(
        STANDARD_FEATURES.model_table(flights(spark, *cross_product))
    )
    (expected,) = scored_df.agg(
        avg(log_loss_from_margin(col("margin"), col("delayed")))
    ).first()

    df = flights(spark, *(row for row in distinct_rows for _ in range(4000)))
    importance_df = permutation_importance(df, saved_model, ["DepDelay", "Dest"])
    by_feature = {row.feature: row for row in importance_df.collect()}
    assert by_feature["DepDelay"].shuffled_loss == pytest.approx(
        expected, abs=6 / 12_000**0.5
    )
    assert by_feature["Dest"].importance == pytest.approx(0, abs=1e-12)
    assert_rows(importance_df, [tuple(row) for row in by_feature.values()])
