"""Lossless prefix filtering of Jaccard join candidates, based on shingle frequency.

Shingles are ordered globally, rarest first. The overlap of two sets cannot exceed the number of
shingles remaining in either, counting from their first shared shingle, and a match at threshold t
needs an overlap of t / (1 + t) times their combined size. Each shingle in a set therefore has a
``reach``: the maximum size of a matching set for which it is the first shared shingle.

Pages built from one template share most of their shingles, but those sort last, where ``reach`` is
too small for a match. Page-specific shingles sort first and produce few or no candidates.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, length

from flightlag.llm.exchange import find_duplicate_key_records
from flightlag.llm.hot_groups import salted_join_totals
from flightlag.llm.shingles import ShingleSets
from flightlag.llm.words import is_run_start
from flightlag.session import materialize

_PREFIX_SCHEMA = "doc_id long, size long, shingle long, n_sets long, reach long"


def find_rare_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``shingle`` that could be the first a set shares with a similar set.

    Rows also include the shingle's ``reach``, the set's ``doc_id`` and ``size``, and the document
    frequency ``n_sets``, which is at least 2. `sets` has ``doc_id``, ``shingles`` and a ``batch``
    of bounded size. Counts are pre-aggregated per batch, so similar sets should share a batch.
    """
    sets = materialize(sets.repartition("batch").sortWithinPartitions("batch"))
    n_shingles = (sets.agg(F.sum(length("shingles"))).first()[0] or 0) // 8
    sets_as_text = sets.withColumnRenamed("shingles", "text")
    fields = ["shingle", "batch", "n"]
    shared = materialize(
        find_duplicate_key_records(
            sets_as_text, _count_shingles_per_batch, fields, n_shingles
        )
    )
    totals = shared.groupBy("shingle").agg(
        F.sum("n").alias("n_sets"), count("*").alias("rows")
    )
    frequencies = salted_join_totals(
        shared.drop("n"), totals, ["shingle"], "rows", spread_by="batch"
    )

    def compute_prefixes(rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        batch_sets = ShingleSets.from_binary(rows["shingles"])
        distinct, shingle_idx, counts = np.unique(
            batch_sets.hashes, return_inverse=True, return_counts=True
        )
        shared_idx = np.searchsorted(
            distinct, global_counts["shingle"].to_numpy().view(np.uint64)
        )
        counts[shared_idx] = global_counts["n_sets"].to_numpy()

        # The sort is stable, so shingles with equal frequency stay in hash order.
        row_idx = np.repeat(np.arange(len(rows)), batch_sets.sizes)
        shingle_idx = shingle_idx[np.lexsort([counts[shingle_idx], row_idx])]
        size = batch_sets.sizes[row_idx]
        numerator, denominator = threshold.as_integer_ratio()
        max_match_size = (batch_sets.bounds[row_idx + 1] - np.arange(len(row_idx))) * (
            numerator + denominator
        ) // numerator - size
        prefix_mask = (counts[shingle_idx] > 1) & (
            max_match_size * denominator >= size * numerator
        )
        doc_ids = rows["doc_id"].to_numpy()
        shingles = distinct.view(np.int64)
        columns = [
            doc_ids[row_idx],
            size,
            shingles[shingle_idx],
            counts[shingle_idx],
            max_match_size,
        ]
        names = ["doc_id", "size", "shingle", "n_sets", "reach"]
        return pa.table([column[prefix_mask] for column in columns], names)

    counts_by_batch = frequencies.select("batch", "shingle", "n_sets").groupBy("batch")
    return (
        sets.groupBy("batch")
        .cogroup(counts_by_batch)
        .applyInArrow(compute_prefixes, _PREFIX_SCHEMA)
    )


def can_be_smaller_set() -> Column:
    """Return whether a `find_rare_prefixes` row can match a set at least as large as its own."""
    return col("reach") >= col("size")


def best_candidate_aggregates() -> list[Column]:
    """Return the aggregates `passes_prefix_filter` needs over `can_be_smaller_set` rows."""
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def passes_prefix_filter() -> Column:
    """Return whether a row could be the first shingle its set shares with a similar set.

    Considers sets of equal or smaller size among those summarised by `best_candidate_aggregates`.
    """
    within_size_bound = col("least_size") <= least("size", "reach")
    return within_size_bound & (col("size") <= col("most_reach"))


def _count_shingles_per_batch(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    sets = ShingleSets.from_binary(chunk["text"])
    batch = np.repeat(chunk["batch"].to_numpy(), sets.sizes)
    order = np.lexsort([sets.hashes, batch])
    run_starts = np.flatnonzero(is_run_start(sets.hashes[order], batch[order]))
    return (
        sets.hashes[order[run_starts]],
        batch[order[run_starts]],
        np.diff(run_starts, append=len(order)),
    )
