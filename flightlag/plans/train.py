"""The training job: fit a model on the clean table, evaluate it on the test split and save it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from flightlag.models.boosted import BoostedModel, Boosting, model_paths
from flightlag.models.features import check_overwrite
from flightlag.models.inputs import STANDARD_FEATURES, FeatureSpec
from flightlag.models.training import (
    get_test_split,
    split_examples,
    train,
    with_class_weights,
)
from flightlag.operators.metrics import CONFUSION_COLUMNS, METRIC_COLUMNS, evaluate
from flightlag.operators.sampling import TRAIN
from flightlag.session import materialize
from flightlag.sources.storage import check_no_overlap
from flightlag.sources.tables import read_clean

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """A trained model, its train and test examples, and their row counts."""

    model: BoostedModel
    examples: DataFrame
    n_rows: int
    n_late: int
    n_train: int

    def summary(self) -> DataFrame:
        """Return one row with the total, late, train and test counts and the test metrics."""
        scored_df = self.model.score(get_test_split(self.examples))
        row_counts = {
            "n_rows": self.n_rows,
            "n_late": self.n_late,
            "n_train": self.n_train,
            "n_test": self.n_rows - self.n_train,
        }
        return evaluate(scored_df, score="margin", threshold=0.0).select(
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            ),
            *CONFUSION_COLUMNS,
            "auc",
            *METRIC_COLUMNS,
        )


def train_and_save(
    spark: SparkSession,
    source: str,
    model_folder: str,
    inputs: FeatureSpec = STANDARD_FEATURES,
    boosting: Boosting = Boosting(),
    balance_classes: bool = False,
    overwrite: bool = False,
) -> TrainingRun:
    """Train on the clean table at `source`, in Parquet or CSV, and save the model.

    Replacing an existing model requires `overwrite`, which is checked before training starts.
    """
    check_no_overlap(spark, model_paths(model_folder), [source])
    check_overwrite(spark, model_paths(model_folder), overwrite)
    # Training scans the data several times, so materialize the few columns it needs up front.
    examples = materialize(split_examples(read_clean(spark, source), inputs))
    n_rows, n_late, n_train = examples.agg(
        F.count("*"), count_if(col("delayed") == 1), count_if(col("side") == TRAIN)
    ).first()
    log.info("Late flights: %d, punctual flights: %d", n_late, n_rows - n_late)
    if balance_classes:
        examples = with_class_weights(examples)
    model = train(examples, inputs, boosting)
    model.save(spark, model_folder, overwrite)
    return TrainingRun(model, examples, n_rows, n_late, n_train)
