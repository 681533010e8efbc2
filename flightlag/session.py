"""Spark session utilities, including shared scratch storage and small literal DataFrames."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from flightlag.schemas import Schema, to_ddl

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
_SETTINGS_LOCK = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that is shared by all executors.

    It is configured by ``spark.checkpoint.dir``. Only a local session may leave that unset,
    in which case a temporary directory is used.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="flightlag-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/flightlag/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow `df` and hint a broadcast join up to `max_rows`, else a sort-merge join."""
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from Python values, with its size known to the query planner."""
    columns = list(zip(*rows)) or [()] * len(schema)
    table = pa.table({name: pa.array(values) for name, values in zip(schema, columns)})
    return spark.createDataFrame(table, to_ddl(schema))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark `settings` within the block. Streaming queries started in it retain them."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
