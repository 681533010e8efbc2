"""Training, scoring and persistence for MLlib gradient-boosted trees."""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from flightlag.functions.delays import margin_to_probability
from flightlag.models import binned_boosting
from flightlag.models.features import FittedFeatures, check_overwrite
from flightlag.models.leaf_masks import LeafMasks
from flightlag.models.mllib_trees import to_leaf_masks
from flightlag.operators.sampling import SEED
from flightlag.schemas import to_ddl
from flightlag.session import materialize

FEATURES_FOLDER = "features"
CLASSIFIER_FOLDER = "classifier"

# Each level of each tree runs a task per partition, so partitions must justify the task overhead.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000
# Below this row count, job startup dominates the runtime, and MLlib's jobs start faster.
MIN_BINNED_ROWS = 250_000

_LOSS_SUMS_SCHEMA = {"tree_no": "bigint", "loss": "double", "n_rows": "bigint"}


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the classifier, which uses logistic loss."""

    n_trees: int = 100
    max_depth: int = 6
    step_size: float = 0.1
    seed: int = SEED


def with_prediction(margins_df: DataFrame) -> DataFrame:
    """Add the late-arrival ``probability`` and 0.0/1.0 ``prediction``, derived from ``margin``."""
    margin = col("margin")
    return margins_df.withColumns(
        {
            "probability": margin_to_probability(margin),
            "prediction": (margin > 0).cast("double"),
        }
    )


@dataclass(frozen=True)
class BoostedModel:
    """A fitted feature transform and the classifier that was trained on its output."""

    features: FittedFeatures
    classifier: GBTClassificationModel

    def score(self, flights: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` to a batch or streaming DataFrame."""
        prepared_df = self.features.apply(flights)
        masks = self._masks
        if masks is None:
            margin_only_params = {
                self.classifier.probabilityCol: "",
                self.classifier.predictionCol: "",
            }
            prepared_df = self.classifier.transform(prepared_df, margin_only_params)
            margin = vector_to_array(self.classifier.getRawPredictionCol())[1]
        else:
            n_features = self.classifier.numFeatures

            @arrow_udf("double")
            def predict_margins(vectors: pa.Array) -> pa.Array:
                values = (
                    vectors.flatten().to_numpy().reshape(len(vectors), n_features).T
                )
                return pa.array(masks.margins(values))

            margin = predict_margins(
                self.features.as_array(self.classifier.getFeaturesCol())
            )
        return with_prediction(
            prepared_df.select(*flights.columns, margin.alias("margin"))
        )

    def loss_by_tree(self, examples: DataFrame) -> list[float]:
        """Return the mean log loss after each boosting iteration."""
        prepared_df = self.features.apply(examples).select("features", "delayed")
        masks = self._masks
        n_features = self.classifier.numFeatures
        if masks is None or prepared_df.isEmpty():
            # MLlib reports the deviance, which is twice the log loss.
            return [
                deviance / 2
                for deviance in self.classifier.evaluateEachIteration(prepared_df)
            ]

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loss, n_rows = np.zeros(masks.n_trees), 0
            for vectors, delayed in batches:
                if delayed.null_count:
                    raise ValueError("Labels must not be null")
                values = (
                    vectors.flatten().to_numpy().reshape(len(vectors), n_features).T
                )
                loss += masks.losses(values, delayed.to_numpy() == 1)
                n_rows += len(delayed)
            tree_ids = np.arange(masks.n_trees)
            yield pa.record_batch(
                [tree_ids, loss, np.full_like(tree_ids, n_rows)],
                list(_LOSS_SUMS_SCHEMA),
            )

        arrays_df = prepared_df.select(vector_to_array("features"), "delayed")
        partial_sums_df = arrays_df.mapInArrow(
            sum_partition_losses, to_ddl(_LOSS_SUMS_SCHEMA)
        )
        mean_loss_df = partial_sums_df.groupBy("tree_no").agg(
            F.sum("loss") / F.sum("n_rows")
        )
        return [mean for _, mean in sorted(mean_loss_df.collect())]

    def save(self, spark: SparkSession, folder: str, overwrite: bool = False) -> None:
        """Save the transform and classifier under `folder`. Replacing them requires `overwrite`."""
        features_path, classifier_path = model_paths(folder)
        check_overwrite(spark, [features_path, classifier_path], overwrite)
        self.features.save(spark, features_path, overwrite)
        self.classifier.write().overwrite().save(classifier_path)

    @classmethod
    def load(
        cls, spark: SparkSession, features_path: str, classifier_path: str
    ) -> "BoostedModel":
        """Load a feature transform and a classifier from their directories."""
        features = FittedFeatures.load(spark, features_path)
        return cls(features, GBTClassificationModel.load(classifier_path))

    @cached_property
    def _masks(self) -> LeafMasks | None:
        return to_leaf_masks(self.classifier)


def model_paths(folder: str) -> tuple[str, str]:
    """Return the feature transform and classifier paths within a model directory."""
    return f"{folder}/{FEATURES_FOLDER}", f"{folder}/{CLASSIFIER_FOLDER}"


def build_training_set(
    features: FittedFeatures, examples: DataFrame, label: str = "delayed"
) -> DataFrame:
    """Return the feature vectors, labels and optional ``weight``, repartitioned for boosting.

    The result is materialized in the shared directory, so after an executor failure Spark rereads
    the rows instead of recomputing their lineage.
    """
    n_rows = examples.count()
    if n_rows == 0:
        raise ValueError("There are no flights to train on")
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(n_cores, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    n_partitions = max(target_parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))
    weight_cols = ["weight"] if "weight" in examples.columns else []
    train_df = features.apply(examples).select("features", label, *weight_cols)
    return materialize(train_df.repartition(n_partitions))


def fit_classifier(
    train_df: DataFrame, boosting: Boosting = Boosting()
) -> GBTClassificationModel:
    """Fit on `build_training_set` output, using `binned_boosting` if it is large, else MLlib."""
    return fit_classifiers(train_df, [boosting])[0]


def fit_classifiers(
    train_df: DataFrame, param_grid: Sequence[Boosting]
) -> list[GBTClassificationModel]:
    """Fit one model per parameter set. On large data, models with the same seed share each pass."""
    classifiers = [
        _build_classifier(boosting, "weight" in train_df.columns)
        for boosting in param_grid
    ]
    is_large = train_df.count() >= MIN_BINNED_ROWS
    groups_by_seed, mllib_groups = {}, []
    for idx, boosting in enumerate(param_grid):
        if (
            is_large
            and boosting.n_trees > 0
            and boosting.max_depth in binned_boosting.SUPPORTED_DEPTHS
        ):
            groups_by_seed.setdefault(boosting.seed, []).append(idx)
        else:
            mllib_groups.append([idx])

    def fit_group(indices: list[int]) -> list[GBTClassificationModel]:
        if indices in mllib_groups:
            return [classifiers[indices[0]].fit(train_df)]
        return binned_boosting.fit_binned(
            train_df, [classifiers[idx] for idx in indices]
        )

    groups = [*groups_by_seed.values(), *mllib_groups]
    if len(groups) == 1:
        return fit_group(groups[0])
    # Boosting leaves executors idle between tree levels, so fit the groups concurrently.
    with ThreadPoolExecutor(len(groups)) as pool:
        fitted = pool.map(
            inheritable_thread_target(train_df.sparkSession)(fit_group), groups
        )
        models = dict(zip(chain(*groups), chain(*fitted)))
    return [models[idx] for idx in range(len(param_grid))]


def _build_classifier(boosting: Boosting, weighted: bool) -> GBTClassifier:
    classifier = GBTClassifier(
        labelCol="delayed",
        maxIter=boosting.n_trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.step_size,
        seed=boosting.seed,
    )
    return classifier.setWeightCol("weight") if weighted else classifier
