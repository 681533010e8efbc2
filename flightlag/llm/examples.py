"""Sample and collect labelled examples for training a classifier."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from flightlag.llm.corpus import select_texts
from flightlag.session import materialize

_LOG = logging.getLogger(__name__)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` distinct texts, as bytes, each with a ``label`` of 0 or 1.

    Texts are never truncated. The sample and its ``draw`` order depend only on the ids, which are
    few enough to broadcast, so the corpus is not shuffled. Labels other than 0 and 1 and labels
    without a matching document are ignored. A text with both labels is labelled 1.
    """
    valid_labels = labels.filter(col(label_col).cast("int").isin(0, 1))
    doc_labels = (
        valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled = (
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = select_texts(docs).join(broadcast(sampled), "doc_id").groupBy("text")
    return materialize(
        examples.agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
    )


def collect_with_byte_limit(
    examples: DataFrame, size: Column, max_bytes: int
) -> pa.Table:
    """Collect materialized `examples` in ``draw`` order until their total size reaches `max_bytes`.

    The example that reaches the limit is the last one collected and is included in full.
    """
    sizes = examples.select("draw", size.alias("size")).toArrow().sort_by("draw")
    cutoffs = np.flatnonzero(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64)[:-1] >= max_bytes
    )
    if len(cutoffs):
        _LOG.warning(
            "%d bytes hold only %d of %d examples",
            max_bytes,
            cutoffs[0] + 1,
            len(sizes),
        )
        examples = examples.filter(col("draw") <= sizes["draw"][cutoffs[0]].as_py())
    return examples.toArrow().sort_by("draw")
