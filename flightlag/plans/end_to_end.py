"""End-to-end pipeline, from raw reports to streaming predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from flightlag.models.boosted import Boosting, model_paths
from flightlag.models.features import check_overwrite
from flightlag.models.registry import load_model
from flightlag.operators.messages import valid_records
from flightlag.plans.prepare import prepare_reports
from flightlag.plans.publish import publish
from flightlag.plans.train import train_and_save
from flightlag.session import literal_table
from flightlag.sources.topics import FolderTopic
from flightlag.streaming.jobs import StreamJob
from flightlag.streaming.serving import serve


def run_pipeline(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Prepare the data, train a model, publish the sample and score it with the reloaded model.

    Each step reads the previous step's output from `output_dir`, which must not contain an
    earlier run. Returns one row of metrics. ``n_mismatched`` counts streaming predictions that
    differ from those of the original in-memory model, and should be 0.
    """
    clean_path, sample_path, model_path = (
        f"{output_dir}/{name}" for name in ("clean", "sample", "model")
    )
    topic = FolderTopic(f"{output_dir}/topic")
    serving_job = StreamJob(f"{output_dir}/serving")
    check_overwrite(spark, [*model_paths(model_path), topic.path], overwrite=False)

    prepared = prepare_reports(spark, source_path, clean_path, sample_path)
    training_run = train_and_save(spark, clean_path, model_path, boosting=boosting)
    publish(spark, sample_path, topic)
    serve(
        topic.stream(spark), load_model(spark, model_path), serving_job
    ).awaitTermination()

    messages = topic.read(spark)
    expected = training_run.model.score(valid_records(messages)).select(
        "message_id", col("prediction").alias("expected")
    )
    n_scored, n_predicted_late, n_mismatched = (
        serving_job.read(spark)
        .join(expected, "message_id", "full")
        .agg(
            count("prediction"),
            count_if(col("prediction") == 1.0),
            count_if(~col("prediction").eqNullSafe(col("expected"))),
        )
        .first()
    )
    training_summary = training_run.summary().first()
    metrics = {
        "raw_rows": prepared.raw_rows,
        "distinct_rows": prepared.distinct_rows,
        "clean_rows": prepared.clean_rows,
        "n_late": training_run.n_late,
        "n_test": training_summary.n_test,
        "auc": training_summary.auc,
        "n_published": messages.count(),
        "n_scored": n_scored,
        "n_predicted_late": n_predicted_late,
        "n_mismatched": n_mismatched,
    }
    schema = {name: "double" if name == "auc" else "bigint" for name in metrics}
    return literal_table(spark, [metrics.values()], schema)
