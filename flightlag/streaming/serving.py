"""Streaming consumers for real-time scoring."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, sha2, struct, unhex, when
from pyspark.sql.streaming import StreamingQuery

from flightlag.functions.wording import prediction_label, verdict_line
from flightlag.models.features import FittedFeatures
from flightlag.models.registry import Model, ModelRegistry
from flightlag.models.tabular import TabularFeatures
from flightlag.operators.messages import decode_messages, valid_records
from flightlag.schemas import CODE_COLUMNS, RECORD_FIELDS, RECORD_NUMERIC_SCHEMA
from flightlag.session import temporary_settings
from flightlag.sources.keyed_table import KeyedTable, id_range_partition
from flightlag.sources.tables import write_batch
from flightlag.streaming.jobs import StreamJob

# Use RocksDB to keep unbounded streaming state on executor disks rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def score_messages(messages_df: DataFrame, model: Model) -> DataFrame:
    """Score batch or streaming messages, returning each one's codes, score, label and summary line.

    Invalid messages are kept, with ``is_valid`` set to false and a null prediction.
    """
    # Zero-fill and score invalid messages too, to avoid a second branch that would parse them again.
    scored_df = model.score(
        decode_messages(messages_df).fillna(0, list(RECORD_NUMERIC_SCHEMA))
    )
    probability, prediction = (
        when(col("is_valid"), col(name)) for name in ("probability", "prediction")
    )
    label = prediction_label(prediction)
    summary_line = verdict_line(
        col("Origin"), col("Dest"), col("Operating_Airline"), label
    )
    return scored_df.select(
        "message_id",
        "sent_at",
        "is_valid",
        "flight_id",
        *CODE_COLUMNS,
        "ArrDelay",
        probability.alias("probability"),
        prediction.alias("prediction"),
        label.alias("label"),
        summary_line.alias("line"),
    )


def serve(messages_df: DataFrame, model: Model, job: StreamJob) -> StreamingQuery:
    """Append each message's prediction exactly once, tagged with the job's current ``run_no``."""
    run_no = job.count_start(messages_df.sparkSession)
    return job.append(
        score_messages(messages_df, model).withColumn("run_no", lit(run_no))
    )


def serve_with_preview(
    messages_df: DataFrame, model: Model, job: StreamJob, preview_rows: int = 20
) -> StreamingQuery:
    """Write predictions partitioned by ``batch_no`` and print a preview of each batch."""

    def write_and_preview(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = write_batch(batch_df, job.path(), batch_id).select("line").dropna()
        print(
            f"Batch {batch_id}: {lines_df.count()} verdicts are in {job.path()}. A preview:"
        )
        lines_df.show(preview_rows, truncate=False)

    return job.each_batch(score_messages(messages_df, model), write_and_preview)


def serve_from_registry(
    messages_df: DataFrame, registry: ModelRegistry, job: StreamJob
) -> StreamingQuery:
    """Score messages like `serve`, using the model version deployed when each batch starts.

    Each output row includes its ``model_version`` and ``batch_no``.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        version, model = registry.in_service()
        scored_df = score_messages(batch_df, model).withColumn(
            "model_version", lit(version)
        )
        write_batch(scored_df, job.path(), batch_id)

    return job.each_batch(messages_df, score_batch)


def serve_features(
    messages_df: DataFrame, features: FittedFeatures | TabularFeatures, job: StreamJob
) -> StreamingQuery:
    """Append the features of each valid message, computed exactly as they are for scoring."""
    inputs = features.inputs
    features_df = features.apply(valid_records(messages_df))
    return job.append(
        features_df.select(
            "message_id", "hour", *inputs.index_columns, *inputs.scaled_columns
        )
    )


def score_once(messages_df: DataFrame, model: Model, job: StreamJob) -> StreamingQuery:
    """Append one prediction per distinct valid payload, no matter how late duplicates arrive.

    The state store retains a 32-byte digest of every scored payload.
    """
    digest = unhex(sha2("payload", 256)).alias("digest")
    records_df = valid_records(messages_df).select(digest, "flight_id", *RECORD_FIELDS)

    # All copies of a key shuffle to one task, so deduplicate locally first to limit skew from retries.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))

    deduplicated_df = records_df.mapInArrow(
        deduplicate_within_batches, records_df.schema
    ).dropDuplicates(["digest"])
    scored_df = model.score(deduplicated_df).select(
        "flight_id", *CODE_COLUMNS, "probability", "prediction"
    )
    with temporary_settings(messages_df.sparkSession, ROCKSDB_STATE_CONF):
        return job.append(scored_df)


def keep_latest_verdicts(
    messages_df: DataFrame, model: Model, job: StreamJob
) -> StreamingQuery:
    """Upsert each flight's message count and the prediction for its latest valid message."""
    table = KeyedTable(
        messages_df.sparkSession,
        job.path(),
        ["flight_id"],
        id_range_partition("flight_id"),
    )
    value_cols = [
        "message_id",
        "sent_at",
        "Origin",
        "Dest",
        "DepDelay",
        "probability",
        "prediction",
    ]

    def get_latest_per_flight(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*value_cols), struct("sent_at", "message_id"))
        return (
            df.groupBy("flight_id")
            .agg(latest_row.alias("winner"), F.sum("n_messages").alias("n_messages"))
            .select("flight_id", "winner.*", "n_messages")
        )

    scored_df = model.score(valid_records(messages_df).dropna(subset=["flight_id"]))
    updates_df = scored_df.select("flight_id", *value_cols, lit(1).alias("n_messages"))
    return job.each_batch(
        updates_df,
        lambda batch_df, batch_id: table.merge(
            batch_df, get_latest_per_flight, batch_id
        ),
    )
