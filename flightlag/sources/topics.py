"""Flight message topics backed by Kafka or by a directory.

Both backends publish rows with a ``payload`` column and return `schemas.MESSAGE_SCHEMA` rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)

from flightlag.schemas import MESSAGE_SCHEMA, to_ddl
from flightlag.sources import storage

# A Kafka message id packs the partition into this many low bits, and the offset into the rest.
PARTITION_BITS = 16


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, processing each file once regardless of its age."""
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent_dir, sep, file_name = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. `max_files` limits the files read per micro-batch."""

    path: str
    max_files: int | None = None

    def publish(self, payloads_df: DataFrame) -> None:
        """Append messages with ids above the existing ones. Only one publisher may run at a time."""
        spark = payloads_df.sparkSession
        journal = storage.Journal(spark, f"{self.path}/_publications")
        first_id = (journal.last() or {"first_id": 0})["first_id"]
        if storage.first_data_file(spark, self.path):
            # Parquet statistics let this filter skip files written before the last publish.
            recent_df = self.read(spark).filter(col("message_id") >= first_id)
            first_id = recent_df.agg(F.max("message_id") + 1).first()[0] or first_id
        journal.append({"first_id": first_id})
        messages_df = payloads_df.select(
            (monotonically_increasing_id() + first_id).alias("message_id"),
            current_timestamp().alias("sent_at"),
            "payload",
        )
        messages_df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new messages."""
        if not storage.exists(spark, self.path):
            storage.make_dir(spark, self.path)
        return stream_parquet(spark, self.path, to_ddl(MESSAGE_SCHEMA), self.max_files)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Spark's Kafka connector must be on the classpath.

    `options` are passed to the connector, e.g. ``startingOffsets`` or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish unkeyed messages from all tasks and block until the brokers acknowledge them.

        Delivery is at-least-once: retried tasks resend messages, which `score_once` deduplicates.
        """
        writer = payloads_df.select(col("payload").alias("value")).write.format("kafka")
        writer.options(**self._settings(), topic=self.name).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""
        reader = spark.read.format("kafka").options(
            **self._settings(), subscribe=self.name
        )
        return from_kafka(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new messages."""
        options = {
            "startingOffsets": "earliest",
            **self._settings(),
            "subscribe": self.name,
        }
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records_df.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(uri: str, max_files: int | None = None) -> Topic:
    """Open a topic from a ``kafka://host:port/name?option=value`` URI or a directory path."""
    parsed = urlsplit(uri)
    if parsed.scheme == "kafka":
        return KafkaTopic(
            parsed.netloc, parsed.path.lstrip("/"), dict(parse_qsl(parsed.query))
        )
    return FolderTopic(uri, max_files)
