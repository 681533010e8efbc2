"""Model evaluation queries: metrics from the score log and diagnostics for the saved model."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.models.inputs import STANDARD_FEATURES
from flightlag.models.tabular import TabularFeatures, TabularModel
from flightlag.operators import metrics
from flightlag.operators.messages import valid_records
from flightlag.plans.score import recalibrate, score_table
from flightlag.reports import drift, model_behaviour, score_log
from flightlag.reports.score_log import VERSION_COLUMN
from flightlag.session import new_scratch_dir
from flightlag.sources.tables import read_table, table_path


def _read_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flight_history")


def _read_labeled_scores(spark: SparkSession, tables: str, *keep: str) -> DataFrame:
    return score_log.labeled_scores(read_table(spark, tables, "score_log"), *keep)


def auc_roc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC per model version."""
    metrics_df = metrics.evaluate(_read_labeled_scores(spark, tables), [VERSION_COLUMN])
    return metrics_df.select(VERSION_COLUMN, "n_late", "n_on_time", "auc")


def auc_confidence_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Compute AUC and a 95% confidence interval per version to tell real differences from noise."""
    return metrics.auc_interval(_read_labeled_scores(spark, tables), [VERSION_COLUMN])


def auc_roc_binned(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ROC curve per model version, binned to about 1,000 points."""
    return score_log.roc_curves(_read_labeled_scores(spark, tables))


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy and class-weighted precision, recall and F1 per model version."""
    return score_log.classification_metrics(_read_labeled_scores(spark, tables))


def metrics_by_origin(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and AUC per model version and origin airport."""
    group_cols = [VERSION_COLUMN, "Origin"]
    metrics_df = metrics.evaluate(
        _read_labeled_scores(spark, tables, "Origin"), group_cols
    )
    return metrics_df.select(*group_cols, *metrics.CONFUSION_COLUMNS, "accuracy", "auc")


def monthly_model_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly metrics and label coverage per model version."""
    return score_log.monthly_metrics(read_table(spark, tables, "score_log"))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and false positives at every decision threshold."""
    return score_log.threshold_sweep(_read_labeled_scores(spark, tables))


def calibration_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predicted probabilities with observed late rates."""
    return score_log.calibration_table(_read_labeled_scores(spark, tables))


def model_version_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare pairs of model versions on the flights that both have scored."""
    return score_log.version_comparison(read_table(spark, tables, "score_log"))


def departure_delay_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the baseline any model must beat: predict a late arrival from a late departure."""
    return model_behaviour.departure_delay_baseline(_read_history(spark, tables))


def score_history(spark: SparkSession, tables: str) -> DataFrame:
    """Run the batch scoring job on all clean flights with the saved model and return its output."""
    source = table_path(tables, "flight_history")
    return score_table(spark, source, tables, new_scratch_dir(spark, "scores"))


def saved_model_loss_by_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the saved model's loss after each tree, to check whether fewer trees suffice."""
    examples = STANDARD_FEATURES.model_table(_read_history(spark, tables))
    return TabularModel.load(spark, tables).loss_by_tree(examples)


def departure_delay_what_if(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each airline's late rate if all its flights had the same departure delay."""
    model = TabularModel.load(spark, tables)
    return model_behaviour.departure_delay_what_if(_read_history(spark, tables), model)


def permutation_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the permutation importance of each feature in the saved model."""
    model = TabularModel.load(spark, tables)
    return model_behaviour.permutation_importance(_read_history(spark, tables), model)


def unseen_category_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Report airline and airport codes in live messages that the saved model was not trained on."""
    records = valid_records(read_table(spark, tables, "flight_messages"))
    return drift.unseen_codes(records, TabularFeatures.load(spark, tables).labels)


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each feature's distribution drift between the clean table and live messages."""
    records = valid_records(read_table(spark, tables, "flight_messages"))
    return drift.feature_drift(_read_history(spark, tables), records)


def explain_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose the saved model's margin for each flight into the nine feature contributions."""
    flights = _read_history(spark, tables)
    explained_df = TabularModel.load(spark, tables).explain(flights)
    return explained_df.select(
        "flight_id", *explained_df.columns[len(flights.columns) :]
    )


def recalibrate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrate logged probabilities to observed late rates and return both values."""
    return recalibrate(
        spark, table_path(tables, "score_log"), new_scratch_dir(spark, "correction")
    )
