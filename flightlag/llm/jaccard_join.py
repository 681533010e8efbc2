"""An exact, partition-based Jaccard similarity self-join on word shingles.

Shingles are hashed into segments, with more segments for larger sets. Two similar sets differ in
at most H shingles. Probing a segment for an exact match covers sets with no difference in that
segment; also probing its one-deletion neighbourhood covers those with one. By the pigeonhole
principle, any allocation of H + 1 such probe units finds every similar set. Each set allocates
its units to the shortest posting lists (Deng, Li, Wen and Feng, 2015).

The probed posting lists are passed to `verification`, which compares the full sets.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
)

from flightlag.llm.corpus import (
    deduplicate_by_key,
    map_chunks,
    select_texts,
    exclude_by_ids,
)
from flightlag.llm.exchange import find_duplicate_key_records
from flightlag.llm.hot_groups import salted_join_totals
from flightlag.llm.shingles import ShingleSets, SizeBands
from flightlag.llm.sieve import Sieve, join_texts
from flightlag.llm.verification import TILE_WEIGHT, find_verified_components
from flightlag.llm.words import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    segment_sums,
)
from flightlag.session import materialize

_INDEX_ENTRY_SCHEMA = "key long, doc_id long"
# Estimated cost of probing a neighbourhood, in posting list entries.
_NEIGHBOURHOOD_COST = 16
# Distinguishes the index keys of a segment's one-deletion variants from exact-match keys.
_DELETION_SALT = GOLDEN_GAMMA


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, its connected component's minimum id.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    `threshold`, parsed as an exact decimal. Texts are split on ASCII whitespace, with A-Z
    lowercased; a text with fewer than `shingle_words` words is a single shingle. A null or blank
    text has no shingles and matches nothing. Shingles are compared by 64-bit hash.

    Documents are deduplicated with `deduplicate_by_key`, and other columns are dropped. A very
    long text is shingled by a single task and takes eight bytes per word during verification.
    """
    exact_threshold = Fraction(str(threshold))
    if not 0 < exact_threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_texts(deduplicate_by_key(docs))
    bands = SizeBands(exact_threshold)
    members = _with_representatives(texts, shingle_words)
    representatives = members.filter(
        (col("doc_id") == col("original")) & (col("size") > 0)
    )
    representatives = representatives.select("doc_id", "size")

    entries = _find_shared_segments(
        texts, members, representatives, bands, shingle_words
    )
    index = entries.filter("indexed").select("key", "doc_id")
    allocations = _allocate_probe_segments(entries, bands)
    probes = allocations.filter("probed").select("key", "doc_id")
    expansions = (
        allocations.filter(col("n_widened") > 0)
        .groupBy("doc_id", "band", "n_widened")
        .agg(collect_list("segment").alias("busy"))
    )
    if not expansions.isEmpty():
        neighbourhood_probes = _build_neighbourhood_probes(
            materialize(expansions), texts, bands, shingle_words
        )
        neighbourhood_index = _build_neighbourhood_index(
            neighbourhood_probes, texts, bands, shingle_words
        )
        probes = probes.union(neighbourhood_probes)
        index = index.union(neighbourhood_index.join(representatives, "doc_id", "semi"))

    def load_shingle_sets(doc_ids: DataFrame) -> DataFrame:
        def shingle_chunk(chunk):
            sets = ShingleSets.of(chunk["text"], shingle_words).as_binary()
            return pa.record_batch({"doc_id": chunk["doc_id"], "shingles": sets})

        return map_chunks(
            join_texts(doc_ids, texts), shingle_chunk, "doc_id long, shingles binary"
        )

    components = find_verified_components(
        probes, index, representatives, load_shingle_sets, exact_threshold, tile_weight
    )
    return members.join(
        components.toDF("original", "component"), "original", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "original").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate by id, then keep the document with each component's minimum id, with all columns."""
    docs = deduplicate_by_key(docs)
    duplicates = similarity_components(docs, **settings).filter(
        col("doc_id") != col("component_id")
    )
    return exclude_by_ids(docs, duplicates)


def _with_representatives(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's set ``size`` and ``original``, the minimum id with an identical set."""

    def compute_digests(chunk):
        sets = ShingleSets.of(chunk["text"], shingle_words)
        sums = [
            segment_sums(hashes, sets.bounds).view(np.int64)
            for hashes in (sets.hashes, splitmix64(sets.hashes))
        ]
        return pa.record_batch(
            [chunk["doc_id"], sets.sizes, *sums], ["doc_id", "size", "a", "b"]
        )

    digests = materialize(
        map_chunks(texts, compute_digests, "doc_id long, size long, a long, b long")
    )
    non_empty = digests.filter(col("size") > 0)
    representative_id = F.min("doc_id").alias("original")
    representatives = non_empty.groupBy("a", "b").agg(
        representative_id, count("*").alias("n")
    )
    members = salted_join_totals(non_empty, representatives, ["a", "b"], "n").select(
        "doc_id", "size", "original"
    )
    empty = digests.filter(col("size") == 0).select("doc_id", "size", "doc_id")
    return materialize(members.union(empty))


def _find_shared_segments(
    texts: DataFrame,
    members: DataFrame,
    representatives: DataFrame,
    bands: SizeBands,
    shingle_words: int,
) -> DataFrame:
    """Return representatives' segments with a non-unique ``key``; ``indexed`` flags a set's own band."""

    def extract_segments(chunk):
        segments = bands.probed(ShingleSets.of(chunk["text"], shingle_words))
        return (
            segments.signature,
            chunk["doc_id"].to_numpy()[segments.text],
            segments.band,
            segments.number,
        )

    n_shingles, n_docs = members.agg(F.sum("size"), count("*")).first()
    expected_records = 2 * ((n_shingles or 0) * float(1 / bands.threshold - 1) + n_docs)
    fields = ["key", "doc_id", "band", "segment"]
    sorted_texts = texts.sortWithinPartitions("doc_id")
    shared = find_duplicate_key_records(
        sorted_texts, extract_segments, fields, expected_records
    )
    shared = shared.join(representatives, "doc_id")
    return materialize(
        shared.withColumn("indexed", col("size") < _lookup_by_band(bands.lows[1:]))
    )


def _lookup_by_band(values: np.ndarray) -> Column:
    return lit(values.tolist())[col("band").cast("int")].cast("long")


def _allocate_probe_segments(entries: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the segments that match other sets, for each set and band that needs more probe units.

    A segment whose posting list has no other sets is a free unit. The remaining units come from
    short lists (``probed``), then the neighbourhoods of ``n_widened`` free segments, then long lists.
    """
    length = count_if("indexed").alias("length")
    list_sizes = entries.groupBy("key").agg(length, count("*").alias("n"))
    sized_entries = salted_join_totals(
        entries, list_sizes.filter("length > 0 AND n > 1"), ["key"], "n"
    )
    cost = col("length") - col("indexed").cast("long")
    matched = sized_entries.drop("n").withColumn("cost", cost).filter(col("cost") > 0)

    numerator = bands.threshold.numerator
    denominator = bands.threshold.denominator
    max_candidate_size = least("size", _lookup_by_band(bands.lows[1:] - 1))
    max_distance = call_function(
        "div",
        (col("size") + max_candidate_size) * (denominator - numerator),
        lit(denominator + numerator),
    )
    probe_window = Window.partitionBy("doc_id", "band")
    n_free = _lookup_by_band(bands.n_segments) - count("*").over(probe_window)
    n_cheap = count_if(col("cost") <= _NEIGHBOURHOOD_COST).over(probe_window)
    rank = row_number().over(probe_window.orderBy("cost", "segment"))
    ranked = matched.withColumns(
        {
            "missing": max_distance + 1 - n_free,
            "free": n_free,
            "cheap": n_cheap,
            "rank": rank,
        }
    ).filter(col("missing") > 0)
    n_expanded = greatest(least(col("missing") - col("cheap"), "free"), lit(0))
    is_probed = col("rank") <= col("missing") - n_expanded
    return materialize(
        ranked.select(
            "key",
            "doc_id",
            "band",
            "segment",
            n_expanded.alias("n_widened"),
            is_probed.alias("probed"),
        )
    )


def _build_neighbourhood_probes(
    expansions: DataFrame, texts: DataFrame, bands: SizeBands, shingle_words: int
) -> DataFrame:
    """Expand free segments into probe keys that match segments with one shingle added or removed."""

    def build_probes(chunk):
        band = chunk["band"].to_numpy()
        n_expanded = chunk["n_widened"].to_numpy()
        sets = ShingleSets.of(chunk["text"], shingle_words)
        segments = bands.segments(sets, np.arange(len(chunk)), band)
        offsets = lengths_to_offsets(bands.n_segments[band])[:-1]
        # Prefer the largest free segments, which have the fewest near matches.
        segment_sizes = np.bincount(segments.segment_of, minlength=len(segments.text))
        matched = chunk["busy"]
        segment_sizes[
            np.repeat(offsets, matched.value_lengths()) + matched.flatten().to_numpy()
        ] = -1
        segment_mask = np.zeros(len(segments.text), bool)
        segment_mask[
            np.lexsort([-segment_sizes, segments.text])[
                concat_ranges(offsets, n_expanded)
            ]
        ] = True
        shingle_mask = segment_mask[segments.segment_of]
        keys = np.append(
            segments.signature[segment_mask] + _DELETION_SALT,
            segments.deletions()[shingle_mask],
        )
        doc_idx = np.append(
            segments.text[segment_mask],
            segments.text[segments.segment_of[shingle_mask]],
        )
        return pa.record_batch(
            {"key": keys.view(np.int64), "doc_id": chunk["doc_id"].take(doc_idx)}
        )

    return materialize(
        map_chunks(join_texts(expansions, texts), build_probes, _INDEX_ENTRY_SCHEMA)
    )


def _build_neighbourhood_index(
    probes: DataFrame, texts: DataFrame, bands: SizeBands, shingle_words: int
) -> DataFrame:
    """Index the segments and one-deletion neighbourhoods of all sets, prefiltered by probe key."""
    probe_filter = texts.sparkSession.sparkContext.broadcast(
        Sieve.of(probes.select("key"))
    )

    def index_chunk(chunk):
        sets = ShingleSets.of(chunk["text"], shingle_words)
        non_empty = np.flatnonzero(sets.sizes)
        segments = bands.segments(sets, non_empty, bands.band_of(sets.sizes[non_empty]))
        keys = np.append(
            segments.signature, segments.deletions() + _DELETION_SALT
        ).view(np.int64)
        may_match = probe_filter.value.passes(keys)
        doc_idx = np.append(segments.text, segments.text[segments.segment_of])[
            may_match
        ]
        return pa.record_batch(
            {"key": keys[may_match], "doc_id": chunk["doc_id"].take(doc_idx)}
        )

    return materialize(map_chunks(texts, index_chunk, _INDEX_ENTRY_SCHEMA))
