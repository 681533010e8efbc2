"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within edit distance k share a deletion variant: a string obtained from each by deleting
at most k characters. Candidate pairs come from joining on variant hashes, and are then verified by
edit distance (Bocek, Hunt and Stiller, 2007).

Three lossless optimisations keep the cost near linear. Exact duplicates are collapsed first. Lines
whose prefix and suffix both resemble no other line's cannot match, so they emit no variants. Among
lines that produce a variant from the same deletion positions, only the earliest can be another
line's earliest match.
"""

import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from flightlag.llm.corpus import deduplicate_by_key, map_chunks, split_by_ids
from flightlag.llm.exchange import find_duplicate_key_records
from flightlag.llm.hot_groups import salted_join_totals
from flightlag.llm.sieve import Sieve
from flightlag.llm.words import (
    GOLDEN_GAMMA,
    GOLDEN_GAMMA_INVERSE,
    splitmix64,
    is_run_start,
)
from flightlag.session import materialize

_LINE_KEYS = ["doc_id", "line_no"]
_ANCHOR_CHARS = 24
_GAP_BITS = 31


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 0
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` of lines within `max_edits` of an earlier line.

    ``source_id`` is the document with the first identical line or, if none, the first near match.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. An edit inserts,
    deletes or replaces a character. Blank lines never match, and lines shorter than `min_length`
    only match exact duplicates. Matching runs against the input, so an earlier line counts even if
    it is itself a duplicate. Documents go through `deduplicate_by_key`; null text has no lines. A
    line of n characters that shares a prefix or suffix with another has about n ** `max_edits`
    variants.
    """
    if max_edits not in (0, 1, 2):
        raise ValueError("max_edits must be 0, 1 or 2")
    lines = _explode_lines(deduplicate_by_key(docs))
    digest = struct(xxhash64("line").alias("a"), xxhash64(lit(0), "line").alias("b"))
    fingerprints = materialize(
        lines.select(
            *_LINE_KEYS,
            digest.alias("digest"),
            length("line").alias("length"),
            _anchors(col("line"), max_edits).alias("anchors"),
        )
    )
    earliest = F.min(struct(*_LINE_KEYS, "length", "anchors"))
    distinct = materialize(
        fingerprints.groupBy("digest")
        .agg(earliest.alias("first"), count("*").alias("n"))
        .select("digest", "n", "first.*")
    )
    duplicate_groups = distinct.filter(col("n") > 1)
    originals = duplicate_groups.select(
        "digest", "n", struct(*_LINE_KEYS).alias("first")
    )
    exact_duplicates = (
        salted_join_totals(
            fingerprints.select("digest", *_LINE_KEYS), originals, ["digest"], "n"
        )
        .filter(struct(*_LINE_KEYS) != col("first"))
        .select(*_LINE_KEYS, col("first.doc_id").alias("source_id"))
    )
    if max_edits == 0:
        return exact_duplicates
    candidates = _find_candidate_lines(
        distinct.filter(col("length") >= min_length), lines, max_edits
    )
    return exact_duplicates.union(_find_near_duplicate_lines(candidates, max_edits))


def drop_duplicate_lines(docs: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate documents by id and drop `find_duplicate_lines` matches; see `remove_lines`."""
    docs = deduplicate_by_key(docs)
    return remove_lines(docs, find_duplicate_lines(docs, **kwargs))


def remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Remove the lines listed in `lines_to_remove`, keyed by ``doc_id`` and ``line_no``.

    Replaces ``text`` and adds or replaces ``n_lines_removed``; other columns are preserved. Text
    with no lines removed is unchanged, including nulls. Removing every line leaves an empty string.
    """
    line_numbers = sort_array(collect_list(col("line_no").cast("int"))).alias(
        "n_lines_removed"
    )
    removals_by_doc = materialize(lines_to_remove.groupBy("doc_id").agg(line_numbers))
    affected, unaffected = split_by_ids(docs.drop("n_lines_removed"), removals_by_doc)
    removed_indices = col("n_lines_removed")
    lines = split("text", "\n")
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    # Bind the array to a lambda variable to avoid re-splitting the text for every retained line.
    cleaned_text = transform(
        array(lines),
        lambda arr: array_join(transform(keep_indices, lambda i: arr[i]), "\n"),
    )[0]
    cleaned = affected.join(removals_by_doc, "doc_id", "left").withColumns(
        {
            "text": when(removed_indices.isNull(), col("text")).otherwise(cleaned_text),
            "n_lines_removed": coalesce(array_size(removed_indices), lit(0)).cast(
                "long"
            ),
        }
    )
    return unaffected.withColumn("n_lines_removed", lit(0).cast("long")).unionByName(
        cleaned
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    exploded = docs.select(col("doc_id").cast("long"), posexplode(split("text", "\n")))
    lines = exploded.select(
        "doc_id", col("pos").cast("long").alias("line_no"), col("col").alias("line")
    )
    return lines.filter(col("line").rlike(r"\S"))


def _anchors(line: Column, max_edits: int) -> Column:
    """Return prefix and suffix hashes to use as blocking keys.

    Two long lines within `max_edits` share at least one hash: either the prefix or the suffix
    contains at most half of the edits, so its deletion variants overlap.
    """
    anchors = []
    for side, start in enumerate([1, -_ANCHOR_CHARS]):
        affix = substring(line, start, _ANCHOR_CHARS)
        variants = [affix]
        if max_edits > 1:
            variants += [
                overlay(affix, lit(""), i + 1, 1) for i in range(_ANCHOR_CHARS)
            ]
        anchors += [xxhash64(lit(side), variant) for variant in variants]
    return array_distinct(array(*anchors))


def _find_candidate_lines(
    distinct: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the keys and ``text`` of distinct lines that may have a near duplicate.

    A line is a candidate if it is short or shares an anchor with a line of similar length.
    """
    anchors = distinct.select(explode("anchors").alias("anchor"), *_LINE_KEYS, "length")

    def to_records(batch):
        return [column.to_numpy() for column in batch.columns]

    shared_anchors = materialize(
        find_duplicate_key_records(
            anchors, to_records, anchors.columns, anchors.count()
        )
    )
    length_range = explode(
        sequence(col("length") - max_edits, col("length") + max_edits)
    )
    buckets = shared_anchors.select("anchor", length_range.alias("length"))
    shared_buckets = (
        buckets.groupBy("anchor", "length").count().filter(col("count") > 1)
    )
    short_lines = distinct.filter(col("length") < 2 * _ANCHOR_CHARS + 3 * max_edits)
    candidate_keys = salted_join_totals(
        shared_anchors, shared_buckets, ["anchor", "length"], "count"
    ).select(*_LINE_KEYS)
    candidate_keys = materialize(
        candidate_keys.union(short_lines.select(*_LINE_KEYS)).distinct()
    )

    key = xxhash64(*_LINE_KEYS).alias("key")
    key_filter = lines.sparkSession.sparkContext.broadcast(
        Sieve.of(candidate_keys.select(key))
    )

    def prefilter_chunk(chunk):
        return chunk.filter(
            key_filter.value.passes(chunk["key"].to_numpy())
        ).drop_columns("key")

    keyed = lines.select(*_LINE_KEYS, col("line").cast("binary").alias("text"), key)
    prefiltered = map_chunks(
        keyed, prefilter_chunk, "doc_id long, line_no long, text binary"
    )
    candidates = prefiltered.join(candidate_keys, _LINE_KEYS, "semi").withColumn(
        "text", col("text").cast("string")
    )
    return materialize(candidates)


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys and ``source_id`` of candidates within `max_edits` of an earlier one."""

    def generate_variants(chunk):
        variants = [
            _hash_deletion_variants(text.decode(errors="replace"), max_edits)
            for text in chunk["text"].to_pylist()
        ]
        hashes, gaps = np.concatenate(variants, axis=1)
        line_idx = np.repeat(np.arange(len(chunk)), [arr.shape[1] for arr in variants])
        # Deletions within a run of one character give the same variant; merge them into one record.
        keys = hashes + line_idx * GOLDEN_GAMMA.view(np.int64)
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        unique_idx = order[run_starts]
        is_single = np.diff(run_starts, append=len(order)) == 1
        gaps = np.where(
            is_single,
            gaps[unique_idx],
            np.add.reduceat(splitmix64(gaps[order]), run_starts).view(np.int64),
        )
        return (
            splitmix64(hashes[unique_idx]),
            gaps,
            *(chunk[name].to_numpy()[line_idx[unique_idx]] for name in _LINE_KEYS),
        )

    variants_per_line = F.pow(length("text") + 1, max_edits) / math.factorial(max_edits)
    estimated_records = candidates.agg(F.sum(variants_per_line)).first()[0] or 0
    binary_lines = candidates.withColumn("text", col("text").cast("binary"))
    # Records are emitted per character, so use smaller chunks than the word-level operators do.
    chunk_bytes = 1 << (18 if max_edits == 1 else 12)
    shared_variants = materialize(
        find_duplicate_key_records(
            binary_lines,
            generate_variants,
            ["variant", "gaps", *_LINE_KEYS],
            estimated_records,
            chunk_bytes,
        )
    )
    earliest = shared_variants.groupBy(
        "variant", col("gaps").alias("earlier_gaps")
    ).agg(F.min(struct(*_LINE_KEYS)).alias("earlier"))
    pairs = (
        shared_variants.join(earliest, "variant")
        .filter(col("earlier") < struct(*_LINE_KEYS))
        .select(*_LINE_KEYS, "earlier")
        .distinct()
    )
    earlier = candidates.select(
        struct(*_LINE_KEYS).alias("earlier"), col("text").alias("other")
    )
    text_pairs = pairs.join(candidates, _LINE_KEYS).join(earlier, "earlier")
    text_pairs = text_pairs.withColumn("source_id", col("earlier.doc_id"))
    output_columns = [*_LINE_KEYS, "source_id"]

    def verify_pairs(chunk):
        lines = zip(chunk["text"].to_pylist(), chunk["other"].to_pylist())
        return chunk.filter(
            [_is_within_edit_distance(a, b, max_edits) for a, b in lines]
        ).select(output_columns)

    matches = map_chunks(
        text_pairs, verify_pairs, ", ".join(f"{name} long" for name in output_columns)
    )
    return matches.groupBy(*_LINE_KEYS).agg(F.min("source_id").alias("source_id"))


def _is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the edit distance between `a` and `b` is at most `max_edits`.

    Used instead of Spark's ``levenshtein``, which is quadratic on long lines.
    """
    if a == b or max_edits == 0:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    steps = ((1, 1), (1, 0), (0, 1))
    return any(
        _is_within_edit_distance(
            a[prefix_len + i :], b[prefix_len + j :], max_edits - 1
        )
        for i, j in steps
    )


def _hash_deletion_variants(line: str, max_edits: int) -> np.ndarray:
    """Return a two-row array: each variant's polynomial hash and its deletion positions (gaps).

    A gap is the number of retained characters before the deletion, plus one. Two gaps are
    bit-packed into one integer.
    """
    char_hashes = splitmix64(
        np.frombuffer(line.encode("utf-32-le"), np.uint32) + np.uint64(1)
    )
    powers = np.cumprod(np.full(len(char_hashes), GOLDEN_GAMMA))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(char_hashes * powers)])
    full_hash = prefix[-1:]
    hashes = [full_hash, prefix[:-1] + (full_hash - prefix[1:]) * GOLDEN_GAMMA_INVERSE]
    gaps = [np.zeros(1, np.int64), np.arange(1, len(prefix))]
    if max_edits > 1:
        first, second = np.triu_indices(len(char_hashes), 1)
        middle = prefix[second] - prefix[first + 1]
        suffix = full_hash - prefix[second + 1]
        hashes.append(
            prefix[first]
            + (middle + suffix * GOLDEN_GAMMA_INVERSE) * GOLDEN_GAMMA_INVERSE
        )
        gaps.append(first + 1 | second << _GAP_BITS)
    return np.stack([np.concatenate(hashes).view(np.int64), np.concatenate(gaps)])
