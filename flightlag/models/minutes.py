"""Predict a departed flight's arrival delay in minutes, with a prediction interval.

Departure delay explains most of the arrival delay, so the trees model only the time lost or gained
en route. Residuals on held-out flights then calibrate the interval (split conformal prediction)
and shift the estimate to the median, which is robust to the long tail of delays.
"""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from flightlag.functions.clock import wrap_midnight
from flightlag.models.boosted import FEATURES_FOLDER, Boosting, build_training_set
from flightlag.models.features import FittedFeatures, fit_features, check_overwrite
from flightlag.models.inputs import FeatureSpec
from flightlag.models.training import get_test_split, get_train_split
from flightlag.operators.ordering import exact_percentiles
from flightlag.operators.sampling import with_split
from flightlag.session import materialize
from flightlag.sources import storage

REGRESSION_FEATURES = FeatureSpec(wrap_midnight=True)
REGRESSION_PARAMS = Boosting(n_trees=20, max_depth=4)
COVERAGE_PERCENT = 80
ESTIMATE_COLUMNS = ("estimate", "low", "high")

# Clip the training target, since a diversion or an incorrect clock time can shift it by hours.
_MAX_TARGET_MINUTES = 45.0
_MIN_LEAF_ROWS = 100
_REGRESSOR_FOLDER = "regressor"
_OFFSETS_FILE = "offsets.json"


@dataclass(frozen=True)
class MinutesModel:
    """A feature transform, a regressor and a calibration offset for each of `ESTIMATE_COLUMNS`."""

    features: FittedFeatures
    regressor: GBTRegressionModel
    offsets: dict[str, float]

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the arrival delay ``estimate`` and its ``low`` and ``high`` interval bounds.

        Values are in minutes, corrected for midnight rollover. Rows with null or unseen categories
        are also scored.
        """
        predictions_df = self.regressor.transform(
            self.features.apply(_with_original(flights))
        )
        arrival_delay = col("DepDelay") + col(self.regressor.getPredictionCol())
        estimates = {
            name: arrival_delay + self.offsets[name] for name in ESTIMATE_COLUMNS
        }
        return predictions_df.withColumns(estimates).select(
            "_flight.*", *ESTIMATE_COLUMNS
        )

    def save(self, spark: SparkSession, folder: str, overwrite: bool = False) -> None:
        """Save the transform, regressor and offsets. Replacing a model requires `overwrite`."""
        features_path, regressor_path = minutes_model_paths(folder)
        check_overwrite(spark, [features_path, regressor_path], overwrite)
        self.features.save(spark, features_path, overwrite)
        self.regressor.write().overwrite().save(regressor_path)
        storage.create_json(spark, f"{regressor_path}/{_OFFSETS_FILE}", self.offsets)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MinutesModel":
        """Load a saved model from `folder`."""
        features_path, regressor_path = minutes_model_paths(folder)
        return cls(
            FittedFeatures.load(spark, features_path),
            GBTRegressionModel.load(regressor_path),
            storage.read_json(spark, f"{regressor_path}/{_OFFSETS_FILE}"),
        )


def minutes_model_paths(folder: str) -> tuple[str, str]:
    """Return the feature transform and regressor paths under a model folder."""
    return f"{folder}/{FEATURES_FOLDER}", f"{folder}/{_REGRESSOR_FOLDER}"


def fit_minutes_model(
    flights: DataFrame,
    coverage_percent: int = COVERAGE_PERCENT,
    boosting: Boosting = REGRESSION_PARAMS,
) -> MinutesModel:
    """Fit the regressor on 80% of the cleaned flights and calibrate the interval on the rest.

    The interval is equal-tailed and covers `coverage_percent` (an even number) of the calibration
    rows. If either split is empty, the full dataset is used in its place.
    """
    if coverage_percent not in range(2, 100, 2):
        raise ValueError("coverage_percent must be an even number from 2 to 98")
    en_route_delay = wrap_midnight(col("ArrDelay")) - wrap_midnight(col("DepDelay"))
    clipped_delay = greatest(
        least(en_route_delay, lit(_MAX_TARGET_MINUTES)), lit(-_MAX_TARGET_MINUTES)
    )
    labelled_df = with_split(flights).withColumns(
        {"lost": en_route_delay, "learned": clipped_delay}
    )
    examples = materialize(
        REGRESSION_FEATURES.model_table(labelled_df, keep=["side", "lost", "learned"])
    )
    features = fit_features(examples, REGRESSION_FEATURES)
    splits = get_train_split(examples), get_test_split(examples)
    train_df, calibration_df = (
        examples if split_df.isEmpty() else split_df for split_df in splits
    )

    regressor = GBTRegressor(
        labelCol="learned",
        predictionCol="predicted_loss",
        maxIter=boosting.n_trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.step_size,
        minInstancesPerNode=_MIN_LEAF_ROWS,
        seed=boosting.seed,
    ).fit(build_training_set(features, train_df, label="learned"))

    residual = F.round(col("lost") - col("predicted_loss"), 2).alias("error")
    residuals_df = regressor.transform(features.apply(calibration_df)).select(residual)
    percentiles = [50, 50 - coverage_percent // 2, 50 + coverage_percent // 2]
    _, *offsets = exact_percentiles(residuals_df, [], "error", percentiles).first()
    return MinutesModel(features, regressor, dict(zip(ESTIMATE_COLUMNS, offsets)))


def _with_original(flights: DataFrame) -> DataFrame:
    """Preserve the input columns in a struct, since the transform overwrites ``DepDelay``."""
    return flights.withColumn(
        "_flight", struct(*flights.drop(*ESTIMATE_COLUMNS).columns)
    )
