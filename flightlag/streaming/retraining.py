"""Periodic retraining that runs alongside a serving job using the same model registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from flightlag.models.boosted import Boosting
from flightlag.models.inputs import STANDARD_FEATURES
from flightlag.models.registry import ModelRegistry
from flightlag.models.training import train
from flightlag.operators.messages import valid_records
from flightlag.operators.metrics import evaluate
from flightlag.operators.sampling import TRAIN
from flightlag.schemas import RECORD_FIELDS
from flightlag.session import materialize
from flightlag.sources.storage import qualify_path
from flightlag.sources.tables import write_batch
from flightlag.streaming.jobs import StreamJob


def retrain_on_messages(
    messages_df: DataFrame,
    history_df: DataFrame,
    registry: ModelRegistry,
    job: StreamJob,
    boosting: Boosting = Boosting(),
) -> StreamingQuery:
    """Retrain and deploy a model on each trigger that has new labelled messages.

    The training set is `history_df` plus all deduplicated messages so far with an arrival delay.
    This runs as a separate query so that training never blocks `serve_from_registry`.
    """
    spark = messages_df.sparkSession
    job_name = qualify_path(spark, job.folder)
    labelled_df = valid_records(messages_df).dropna(subset=["ArrDelay"])

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        n_new = write_batch(batch_df, job.path(), batch_id).count()
        if (
            n_new == 0
            or registry.last_decision(job=job_name).get("batch_no") == batch_id
        ):
            return
        deduplicated_df = job.read(spark).select(*batch_df.columns).distinct()
        train_df = STANDARD_FEATURES.model_table(history_df).unionByName(
            STANDARD_FEATURES.model_table(deduplicated_df)
        )
        model = train(
            materialize(train_df).withColumn("side", lit(TRAIN)), boosting=boosting
        )
        metadata = {"job": job_name, "batch_no": batch_id, "n_new_messages": n_new}
        registry.put_into_service(
            registry.unused_version("retrained"), model, **metadata
        )

    return job.each_batch(
        labelled_df.select("flight_id", *RECORD_FIELDS, "ArrDelay"), retrain
    )


def quality_by_version(predictions_df: DataFrame) -> DataFrame:
    """Compute out-of-sample metrics for each model version on the messages it scored."""
    scored_df = predictions_df.filter("is_valid")
    version_stats_df = scored_df.groupBy("model_version").agg(
        F.min("batch_no").cast("bigint").alias("first_batch_no"),
        count("*").alias("n_scored"),
    )
    labelled_df = scored_df.dropna(subset=["ArrDelay"]).select(
        "*", STANDARD_FEATURES.label()
    )
    n_labelled = (col("n_late") + col("n_on_time")).alias("n_judged")
    metrics_df = evaluate(labelled_df, ["model_version"]).select(
        "model_version", n_labelled, "auc", "accuracy", "f1"
    )
    return version_stats_df.join(metrics_df, "model_version", "left").fillna(
        0, ["n_judged"]
    )
