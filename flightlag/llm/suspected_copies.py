"""Exact Jaccard verification of candidate duplicate pairs generated upstream."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, greatest, least

from flightlag.llm.corpus import (
    deduplicate_by_key,
    map_chunks,
    split_by_ids,
    select_texts,
)
from flightlag.llm.hot_groups import salted_join_totals
from flightlag.llm.shingles import ShingleSets
from flightlag.session import materialize

_PAIR_KEYS = ["doc_id", "source_id"]


def verify_duplicate_pairs(
    docs: DataFrame,
    candidates: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the distinct (``doc_id``, ``source_id``) candidates that meet the Jaccard threshold.

    The match criterion is the same as in `similarity_components`, and self-pairs are dropped. A
    source may have any number of candidates. Shingle sets are shuffled only for pairs whose sizes
    are close enough to meet the threshold.
    """
    texts = select_texts(deduplicate_by_key(docs))
    min_jaccard = Fraction(str(threshold))

    def compute_shingles(chunk):
        sets = ShingleSets.of(chunk["text"], shingle_words).as_binary()
        return pa.record_batch({"doc_id": chunk["doc_id"], "shingles": sets})

    def join_features(pairs: DataFrame, feature_expr: str) -> DataFrame:
        """Add `feature_expr` over ``shingles`` as ``own`` (document) and ``other`` (source)."""
        pair_texts, _ = split_by_ids(
            texts, pairs.select(explode(array(_PAIR_KEYS)).alias("doc_id"))
        )
        sets = map_chunks(pair_texts, compute_shingles, "doc_id long, shingles binary")
        features = materialize(sets.selectExpr("doc_id", f"{feature_expr} AS own"))
        source_counts = pairs.groupBy("source_id").count()
        sources = source_counts.join(features.toDF("source_id", "other"), "source_id")
        return salted_join_totals(
            pairs.join(features, "doc_id"), sources, ["source_id"], "count"
        )

    def meets_threshold(doc_shingles: bytes, source_shingles: bytes) -> bool:
        a = np.frombuffer(doc_shingles, np.uint64)
        b = np.frombuffer(source_shingles, np.uint64)
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return overlap > 0 and overlap >= min_jaccard * (len(a) + len(b) - overlap)

    def verify_chunk(chunk):
        is_match = map(
            meets_threshold, chunk["own"].to_pylist(), chunk["other"].to_pylist()
        )
        return chunk.select(_PAIR_KEYS).filter(list(is_match))

    pairs = materialize(
        candidates.select(_PAIR_KEYS).filter("doc_id != source_id").distinct()
    )
    min_size = least("own", "other")
    max_size = greatest("own", "other")
    with_sizes = join_features(pairs, "bigint(length(shingles))")
    size_filtered = with_sizes.filter(
        min_size * min_jaccard.denominator >= max_size * min_jaccard.numerator
    ).select(_PAIR_KEYS)
    with_shingles = join_features(materialize(size_filtered), "shingles")
    return map_chunks(with_shingles, verify_chunk, "doc_id long, source_id long")
