"""Model selection jobs: backtesting, hyperparameter tuning and promotion.

Each job scans its model table many times, so it materializes that table first and reads the source
flights, which may be CSV, only to build it.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flightlag.models.boosted import (
    BoostedModel,
    Boosting,
    fit_classifier,
    fit_classifiers,
    model_paths,
    build_training_set,
)
from flightlag.models.features import FittedFeatures, fit_features, check_overwrite
from flightlag.models.registry import Model, ModelRegistry
from flightlag.models.training import (
    get_test_split,
    split_by_year,
    split_examples,
    train,
    get_train_split,
)
from flightlag.operators.metrics import evaluate
from flightlag.operators.sampling import SEED, TEST, TRAIN, is_held_out, with_split
from flightlag.session import literal_table, materialize

# The default parameters first, then smaller models that would be cheaper to train and to serve.
SEARCH_GRID = (
    Boosting(),
    Boosting(n_trees=50, max_depth=5, step_size=0.1),
    Boosting(n_trees=40, max_depth=4, step_size=0.2),
    Boosting(n_trees=30, max_depth=3, step_size=0.3),
)
VALIDATION_SEED = SEED + 1

_LOSS_CURVE_SCHEMA = {
    "n_trees": "int",
    "n_rows": "bigint",
    "train_loss": "double",
    "holdout_loss": "double",
    "is_best": "boolean",
}
_TRIALS_SCHEMA = {
    "setting_no": "int",
    "n_trees": "int",
    "max_depth": "int",
    "step_size": "double",
    "n_rows": "bigint",
    "validation_auc": "double",
    "is_best": "boolean",
    "test_auc": "double",
}
_PROMOTION_SCHEMA = {
    "n_train": "bigint",
    "n_test": "bigint",
    "saved_auc": "double",
    "candidate_auc": "double",
    "promoted": "boolean",
}


def compute_aucs(models: Sequence[Model], examples: DataFrame) -> list[float | None]:
    """Compute the exact ROC AUC of each model on the same examples."""
    margins = [
        model.score(examples).select(lit(i).alias("model_no"), "margin", "delayed")
        for i, model in enumerate(models)
    ]
    metrics_df = evaluate(
        reduce(DataFrame.unionByName, margins), ["model_no"], "margin", 0.0
    )
    auc_by_model = dict(metrics_df.select("model_no", "auc").collect())
    return [auc_by_model.get(i) for i in range(len(models))]


def backtest(flights: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Score the latest year's flights with a model trained only on earlier years.

    ``n_unseen_codes`` counts a flight's category codes that are null or unseen in training. The
    result is empty if there is no earlier year.
    """
    examples = materialize(split_by_year(flights))
    if get_train_split(examples).isEmpty():
        defaults = {
            "n_unseen_codes": lit(0),
            "probability": lit(0.0),
            "prediction": lit(0.0),
        }
        return examples.withColumns(defaults).limit(0)
    model = train(examples, boosting=boosting, fit_features_on_all=False)
    return model.score(model.features.count_unseen_codes(get_test_split(examples)))


def boosting_curve(flights: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Return train and holdout loss after each tree; ``is_best`` marks the lowest holdout loss."""
    examples = materialize(split_examples(flights))
    model = train(examples, boosting=boosting, fit_features_on_all=False)
    train_losses = model.loss_by_tree(get_train_split(examples))
    holdout_losses = model.loss_by_tree(get_test_split(examples))
    best_idx = holdout_losses.index(min(holdout_losses))
    n_rows = examples.count()
    curve = [
        (i + 1, n_rows, train_loss, holdout_loss, i == best_idx)
        for i, (train_loss, holdout_loss) in enumerate(
            zip(train_losses, holdout_losses)
        )
    ]
    return literal_table(flights.sparkSession, curve, _LOSS_CURVE_SCHEMA)


def tune(
    flights: DataFrame,
    model_folder: str,
    grid: Sequence[Boosting] = SEARCH_GRID,
    overwrite: bool = False,
) -> DataFrame:
    """Search `grid`, then refit the best model on the full training split and save it.

    Trials are evaluated on a 20% validation split of the training data. The test split is
    scored once, by the best model, and does not affect model selection.
    """
    spark = flights.sparkSession
    check_overwrite(spark, model_paths(model_folder), overwrite)
    examples = materialize(split_examples(flights))
    tuning_df = get_train_split(examples)
    tuning_df = with_split(tuning_df, is_held_out(tuning_df, seed=VALIDATION_SEED))

    def featurize(train_df: DataFrame) -> tuple[FittedFeatures, DataFrame]:
        features = fit_features(train_df)
        return features, build_training_set(features, train_df)

    # The refit data does not depend on the best parameters, so build it alongside the trials.
    with ThreadPoolExecutor(1) as pool:
        features, vectors = featurize(get_train_split(tuning_df))
        future = pool.submit(
            inheritable_thread_target(spark)(featurize), get_train_split(examples)
        )
        models = [BoostedModel(features, clf) for clf in fit_classifiers(vectors, grid)]
        validation_aucs = compute_aucs(models, get_test_split(tuning_df))
    best_idx = max(range(len(grid)), key=lambda i: validation_aucs[i] or 0.0)

    features, vectors = future.result()
    best_model = BoostedModel(features, fit_classifier(vectors, grid[best_idx]))
    best_model.save(spark, model_folder, overwrite)
    (test_auc,) = compute_aucs([best_model], get_test_split(examples))

    trials, n_rows = [], examples.count()
    for i, (params, auc) in enumerate(zip(grid, validation_aucs)):
        param_values = (params.n_trees, params.max_depth, params.step_size)
        is_best = i == best_idx
        trials.append(
            (i + 1, *param_values, n_rows, auc, is_best, test_auc if is_best else None)
        )
    return literal_table(spark, trials, _TRIALS_SCHEMA)


def retrain_and_promote(
    flights: DataFrame,
    registry: ModelRegistry,
    version: str,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train `version` on earlier years and promote it if it improves AUC on the latest year.

    The candidate is registered either way, and the decision is recorded with the serving and
    candidate AUCs. Returns one row of the metrics behind the decision. No candidate is trained if
    the input covers only one year.
    """
    examples = materialize(split_by_year(flights))
    split_counts = dict(examples.groupBy("side").count().collect())
    metrics = {
        "n_train": split_counts.get(TRAIN, 0),
        "n_test": split_counts.get(TEST, 0),
    }
    serving_version, serving_model = registry.in_service()

    if TRAIN not in split_counts:
        (saved_auc,) = compute_aucs([serving_model], examples)
        result_row = (*metrics.values(), saved_auc, None, False)
        return literal_table(flights.sparkSession, [result_row], _PROMOTION_SCHEMA)

    candidate = train(examples, boosting=boosting, fit_features_on_all=False)
    registry.add(version, candidate)
    saved_auc, candidate_auc = compute_aucs(
        [serving_model, candidate], get_test_split(examples)
    )
    metrics |= {"saved_auc": saved_auc, "candidate_auc": candidate_auc}
    promoted = candidate_auc is not None and candidate_auc > saved_auc
    registry.decide(version, promoted, compared_with=serving_version, **metrics)
    return literal_table(
        flights.sparkSession, [(*metrics.values(), promoted)], _PROMOTION_SCHEMA
    )
