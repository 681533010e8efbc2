"""Sinks, checkpoint locations and triggers for streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlag.sources.keyed_table import KeyedTable
from flightlag.sources.storage import Journal

RESULT_TABLE = "result"


@dataclass(frozen=True)
class StreamJob:
    """A job that stores its tables and checkpoint under `folder`, so a restart recovers both.

    With a trigger `interval` such as "10 seconds", it runs until stopped. Without one, it
    processes all available data and terminates.
    """

    folder: str
    interval: str | None = None

    def path(self, table: str = RESULT_TABLE) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table}"

    def read(self, spark: SparkSession, table: str = RESULT_TABLE) -> DataFrame:
        """Read one of the job's append-only tables."""
        return spark.read.parquet(self.path(table))

    def read_live(self, spark: SparkSession) -> DataFrame:
        """Read the latest snapshot of the job's keyed result table."""
        return KeyedTable(spark, self.path()).read()

    def count_start(self, spark: SparkSession) -> int:
        """Record a job start and return its 1-based run number."""
        return Journal(spark, self.path("starts")).append(
            {"app": spark.sparkContext.applicationId}
        )

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to the result table with exactly-once semantics."""
        return self._start(
            stream_df.writeStream.format("parquet").option("path", self.path())
        )

    def accumulate(
        self,
        stream_df: DataFrame,
        keys: Sequence[str],
        aggs: Mapping[str, Column],
        derived_cols: Mapping[str, Column] | None = None,
        part: Column | None = None,
    ) -> StreamingQuery:
        """Maintain a running aggregate of the stream, including arbitrarily late data.

        Each of `aggs` aggregates the column of the same name and must support re-aggregation,
        like sum or max; `derived_cols` are computed from the results. Each batch is merged into
        the stored table exactly once, by batch id, so the query itself is stateless.
        """
        table = KeyedTable(stream_df.sparkSession, self.path(), keys, part)

        def aggregate(df: DataFrame) -> DataFrame:
            agg_df = df.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in aggs.items())
            )
            return agg_df.withColumns(dict(derived_cols or {}))

        return self.each_batch(
            stream_df,
            lambda batch_df, batch_id: table.merge(batch_df, aggregate, batch_id),
        )

    def each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `batch_fn` with each micro-batch and its id. A failed batch is replayed on restart."""
        return self._start(stream_df.writeStream.foreachBatch(batch_fn))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.path("checkpoint")
        )
