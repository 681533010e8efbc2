"""Train/test splitting and model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from flightlag.models.boosted import (
    BoostedModel,
    Boosting,
    fit_classifier,
    build_training_set,
)
from flightlag.models.features import fit_features
from flightlag.models.inputs import STANDARD_FEATURES, FeatureSpec
from flightlag.operators.sampling import (
    TEST,
    TRAIN,
    id_columns,
    in_latest_year,
    with_split,
)


def split_examples(
    flights: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Build the model table with a random 20% test split, keeping ``flight_id`` if present."""
    return spec.model_table(with_split(flights), keep=[*id_columns(flights), "side"])


def split_by_year(
    flights: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Build the model table with the latest year held out, keeping ``flight_id`` if present."""
    split_df = with_split(flights, in_latest_year(flights))
    return spec.model_table(split_df, keep=[*id_columns(flights), "side"])


def get_train_split(examples: DataFrame) -> DataFrame:
    """Return the training rows."""
    return examples.filter(col("side") == TRAIN)


def get_test_split(examples: DataFrame) -> DataFrame:
    """Return the test rows."""
    return examples.filter(col("side") == TEST)


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the two classes in the training split."""
    class_counts = dict(get_train_split(examples).groupBy("delayed").count().collect())
    weight = lit(None).cast("double")
    for label, count in class_counts.items():
        in_class = (col("side") == TRAIN) & (col("delayed") == label)
        weight = when(in_class, sum(class_counts.values()) / (2 * count)).otherwise(
            weight
        )
    return examples.withColumn("weight", weight)


def train(
    examples: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    boosting: Boosting = Boosting(),
    fit_features_on_all: bool = True,
) -> BoostedModel:
    """Fit the feature transform, then the classifier on the training split, using any ``weight``.

    The transform does not use labels and is fitted on both splits by default, so the model knows
    every category. Disable `fit_features_on_all` if held-out rows must not affect the model at all.
    """
    train_df = get_train_split(examples)
    features = fit_features(examples if fit_features_on_all else train_df, spec)
    return BoostedModel(
        features, fit_classifier(build_training_set(features, train_df), boosting)
    )
