"""Feature engineering and model training queries on the clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightlag.functions.clock import wrap_midnight
from flightlag.models import features
from flightlag.models.features import FittedFeatures, fit_features
from flightlag.models.inputs import (
    CORRECTED_FEATURES,
    DERIVED_FEATURES,
    PRE_DEPARTURE_FEATURES,
    STANDARD_FEATURES,
)
from flightlag.models.minutes import ESTIMATE_COLUMNS, MinutesModel, fit_minutes_model
from flightlag.models.registry import ModelRegistry, load_model
from flightlag.models.training import get_test_split, split_by_year, get_train_split
from flightlag.operators.sampling import in_latest_year, with_split
from flightlag.plans import experiments
from flightlag.plans.end_to_end import run_pipeline
from flightlag.plans.train import TrainingRun, train_and_save
from flightlag.reports.recent_rates import recent_late_rates
from flightlag.schemas import RECORD_FIELDS
from flightlag.session import new_scratch_dir
from flightlag.sources.tables import read_table, table_path

_TRANSFORMED_COLUMNS = (
    *STANDARD_FEATURES.index_columns,
    *STANDARD_FEATURES.scaled_columns,
)


def _read_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flight_history")


def _train(spark: SparkSession, tables: str, **options) -> tuple[TrainingRun, str]:
    """Train on the clean table and return the run and the saved model's directory."""
    model_dir = new_scratch_dir(spark, "model")
    return (
        train_and_save(
            spark, table_path(tables, "flight_history"), model_dir, **options
        ),
        model_dir,
    )


def _empty_transformed_df(examples_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the transform's columns added, for when there is no data to fit."""
    return examples_df.withColumns(dict.fromkeys(_TRANSFORMED_COLUMNS, lit(0.0))).limit(
        0
    )


def derive_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return stored and derived features and the label, excluding columns that leak future data."""
    features_df = STANDARD_FEATURES.derive(_read_history(spark, tables))
    return features_df.select(
        "flight_id", *RECORD_FIELDS, *DERIVED_FEATURES, STANDARD_FEATURES.label()
    )


def category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return the frequency-ordered category index of each airline, origin and destination."""
    return features.category_index(_read_history(spark, tables))


def scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Index and scale each flight's features using a transform fitted on the whole table."""
    examples_df = STANDARD_FEATURES.model_table(
        _read_history(spark, tables), keep=["flight_id"]
    )
    transform = (
        _empty_transformed_df
        if examples_df.isEmpty()
        else fit_features(examples_df).apply
    )
    return transform(examples_df).select("flight_id", *_TRANSFORMED_COLUMNS, "delayed")


def feature_transform_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the transform on earlier years, save and reload it, then apply it to the latest year."""
    examples_df = split_by_year(_read_history(spark, tables))
    train_df = get_train_split(examples_df)
    test_df = get_test_split(examples_df)
    if train_df.isEmpty():
        return _empty_transformed_df(test_df).select("flight_id", *_TRANSFORMED_COLUMNS)
    transform_dir = new_scratch_dir(spark, "features")
    fit_features(train_df).save(spark, transform_dir)
    return (
        FittedFeatures.load(spark, transform_dir)
        .apply(test_df)
        .select("flight_id", *_TRANSFORMED_COLUMNS)
    )


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign flights to a deterministic 80/20 train/test split."""
    split_df = with_split(_read_history(spark, tables))
    return split_df.select(
        "flight_id", "Year", "Month", STANDARD_FEATURES.label(), "side"
    )


def train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the standard model, and report its metrics on held-out flights."""
    run, _ = _train(spark, tables)
    return run.summary()


def holdout_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Score every flight with a newly trained model, before saving it and after reloading it."""
    run, model_dir = _train(spark, tables)
    pre_save_df = run.model.score(run.examples).select(
        *run.examples.columns, col("probability").alias("probability_before")
    )
    columns = (
        "flight_id",
        "delayed",
        "side",
        "probability",
        "prediction",
        "probability_before",
    )
    return load_model(spark, model_dir).score(pre_save_df).select(*columns)


def pre_departure_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score flights with a model trained only on schedule features."""
    run, _ = _train(spark, tables, inputs=PRE_DEPARTURE_FEATURES)
    return run.model.score(run.examples).select(
        "flight_id", "delayed", "side", "probability"
    )


def corrected_feature_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score flights with a saved model that uses midnight-corrected delays, clock hours and seasons."""
    run, model_dir = _train(spark, tables, inputs=CORRECTED_FEATURES)
    scored_df = CORRECTED_FEATURES.derive(
        load_model(spark, model_dir).score(run.examples)
    )
    return scored_df.select("flight_id", "clock_hour", "delayed", "side", "probability")


def class_weighted_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score flights with a model trained with balanced class weights, since late flights are rare."""
    run, _ = _train(spark, tables, balance_classes=True)
    columns = ("flight_id", "delayed", "side", "weight", "probability", "prediction")
    return run.model.score(run.examples).select(*columns)


def backtest_latest_year(spark: SparkSession, tables: str) -> DataFrame:
    """Score the latest year with a model trained on earlier years."""
    columns = (
        "flight_id",
        "Month",
        "delayed",
        "n_unseen_codes",
        "probability",
        "prediction",
    )
    return experiments.backtest(_read_history(spark, tables)).select(*columns)


def estimate_delay_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the latest year's arrival delays in minutes, with 80% prediction intervals.

    The model is fitted on earlier years, saved and reloaded. A single-year table returns no rows.
    """
    flights_df = _read_history(spark, tables)
    is_latest = in_latest_year(flights_df)
    train_df = flights_df.filter(~is_latest)
    test_df = flights_df.filter(is_latest)
    if train_df.isEmpty():
        scored_df = test_df.withColumns(
            dict.fromkeys(ESTIMATE_COLUMNS, lit(0.0))
        ).limit(0)
    else:
        model_dir = new_scratch_dir(spark, "minutes")
        fit_minutes_model(train_df).save(spark, model_dir)
        scored_df = MinutesModel.load(spark, model_dir).score(test_df)
    return scored_df.select(
        "flight_id",
        wrap_midnight(col("DepDelay")).alias("dep_delay"),
        wrap_midnight(col("ArrDelay")).alias("arr_delay"),
        *ESTIMATE_COLUMNS,
    )


def boosting_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return training and holdout loss per boosting iteration, to show when the loss plateaus."""
    return experiments.boosting_curve(_read_history(spark, tables))


def tune_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Return validation metrics for each hyperparameter setting and test metrics for the best one."""
    return experiments.tune(
        _read_history(spark, tables), new_scratch_dir(spark, "model")
    )


def retrain_and_promote(spark: SparkSession, tables: str) -> DataFrame:
    """Compare a newly trained candidate with the saved model and promote the better one."""
    registry = ModelRegistry(spark, new_scratch_dir(spark, "registry"))
    registry.put_into_service("saved", load_model(spark, tables))
    return experiments.retrain_and_promote(
        _read_history(spark, tables), registry, "candidate"
    )


def end_to_end_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the prepare, train, publish and serve steps, and report metrics for each."""
    return run_pipeline(
        spark, table_path(tables, "flight_reports"), new_scratch_dir(spark, "run")
    )


def point_in_time_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each report's airline, origin and route late rates as known before its flight date."""
    return recent_late_rates(read_table(spark, tables, "flight_reports"))
