"""Corpus schema conventions and helpers for processing documents in Spark tasks.

A corpus has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Operators that compare documents apply `deduplicate_by_key` first; those that process each text
independently keep every input row.
"""

import io
import logging
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    when,
)

from flightlag.functions.values import quoted
from flightlag.operators.lookups import apply_bloom_filter
from flightlag.session import materialize, new_scratch_dir

CHUNK_BYTES = 3 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_PACKAGE_RECIPIENTS = weakref.WeakSet()
_DEDUP_KEY_CACHE = weakref.WeakKeyDictionary()
_LOG = logging.getLogger(__name__)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per `key`, logging a warning with the number of rows dropped.

    Rows with a null key are dropped. Among duplicates, the row with the greatest `content_col` is
    kept, with ties going to the greatest JSON representation. Only the keys are shuffled unless
    there are duplicates, in which case the result is materialized. Passing the result back in
    with the same key skips the check.
    """
    if _DEDUP_KEY_CACHE.get(df) == key:
        return df
    n, has_key = col("count"), isnotnull(key)
    invalid_keys = df.groupBy(key).count().filter((n > 1) | ~has_key)
    n_nulls, n_duplicates = invalid_keys.agg(
        F.sum(when(~has_key, n)), F.sum(when(has_key, n - 1))
    ).first()
    if n_nulls or n_duplicates:
        _LOG.warning(
            "Set aside %d rows without %s and %d repeats",
            n_nulls or 0,
            key,
            n_duplicates or 0,
        )
    df = df.filter(has_key)
    if n_duplicates:
        row = struct(*map(quoted, df.columns))
        max_row = max_by(row, struct(content_col, to_json(row)))
        df = materialize(df.groupBy(key).agg(max_row.alias("row")).select("row.*"))
    _DEDUP_KEY_CACHE[df] = key
    return df


def split_by_ids(docs: DataFrame, lookup_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents by Bloom filter into possible matches for `lookup_ids` and non-matches.

    `lookup_ids` should be materialized. Neither output is shuffled, so a join with `lookup_ids`
    only needs to shuffle the texts of the possible matches.
    """
    ids = lookup_ids.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    return apply_bloom_filter(docs, ids, "doc_id"), apply_bloom_filter(
        docs, ids, "doc_id", rest=True
    )


def exclude_by_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ids are not in `excluded_ids`, preserving column order."""
    excluded_ids = materialize(excluded_ids.select("doc_id"))
    candidates, unmatched = split_by_ids(docs, excluded_ids)
    false_positives = candidates.join(excluded_ids, "doc_id", "anti")
    return unmatched.union(false_positives.select(*map(quoted, docs.columns)))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes("text").alias("text")
    )


def select_sorted_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and sort by id within partitions, for order-dependent processing.

    This keeps tasks deterministic when they are retried after an executor is lost.
    """
    return select_texts(docs).sortWithinPartitions("doc_id")


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path for PyArrow, treating spaces and percent signs literally."""
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `max_bytes`, to bound per-chunk memory use."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
    for start, stop in zip([0, *boundaries], [*boundaries, len(texts)]):
        if stop > start:
            yield slice(start, stop)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows, each with about `chunk_bytes` in its ``text`` column.

    If there is no ``text`` column, chunks are sized by total row bytes instead.
    """

    def process_batches(batches):
        pending = []
        for batch in batches:
            if "text" in batch.schema.names:
                yield from (
                    func(batch[chunk])
                    for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
                )
                continue
            pending.append(batch)
            if sum(buffered.nbytes for buffered in pending) >= chunk_bytes:
                yield func(pa.concat_batches(pending))
                pending = []
        if pending:
            yield func(pa.concat_batches(pending))

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to chunks of UTF-8 encoded texts."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    ship_package(spark)
    # Mark as nondeterministic so the optimiser does not copy the call into a filter on its result.
    udf = arrow_udf(over_chunks, return_type).asNondeterministic()
    return lambda text: udf(to_utf8_bytes(text))


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split `values` into one list per pair of consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already loaded from an archive."""
    context = spark.sparkContext
    if context in _PACKAGE_RECIPIENTS or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = (
        f"{new_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path, False
    )
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    context.addPyFile(path)
    _PACKAGE_RECIPIENTS.add(context)
