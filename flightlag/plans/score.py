"""The batch scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.functions.values import is_not_missing
from flightlag.models.calibration import apply_calibration, fit_calibration
from flightlag.models.registry import load_model
from flightlag.operators.sampling import id_columns
from flightlag.session import materialize
from flightlag.sources.storage import check_no_overlap
from flightlag.sources.tables import read_clean, overwrite_table


def score_table(
    spark: SparkSession, source: str, model_folder: str, output: str
) -> DataFrame:
    """Score the clean table at `source` and overwrite `output` with the scores.

    Each row has ``flight_id`` if present, the model's outputs and the true label ``delayed``.
    """
    check_no_overlap(spark, [output], [source, model_folder])
    model = load_model(spark, model_folder)
    flights = read_clean(spark, source)
    scores = model.score(flights).select(
        *id_columns(flights),
        "margin",
        "probability",
        "prediction",
        model.features.inputs.label()
    )
    return overwrite_table(scores, output)


def recalibrate(
    spark: SparkSession, score_log_path: str, calibration_path: str
) -> DataFrame:
    """Fit a calibration per model version on the score log, save it, and apply it to the log.

    Returns the deduplicated scores with their ``calibrated`` probability.
    """
    check_no_overlap(spark, [calibration_path], [score_log_path])
    score_log = spark.read.parquet(score_log_path).filter(is_not_missing("probability"))
    scores = materialize(
        score_log.select(
            "score_id", "model_version", "probability", "ArrDelay"
        ).distinct()
    )
    calibration = overwrite_table(fit_calibration(scores), calibration_path)
    return apply_calibration(scores.drop("ArrDelay"), calibration)
