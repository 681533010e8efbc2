"""Phrase counting with a depth-limited, vertically partitioned suffix tree of words.

The full tree does not fit on one machine, but the subtree under each prefix is independent. The
memory needed for each prefix's suffixes is estimated, oversized prefixes are extended by one word
and measured again, and all prefixes are packed into groups that fit the memory budget. Each
group's subtrees are built independently from their sorted leaves and branching depths. A phrase's
count is the sum of the leaf counts under its node (Mansour, Allam, Skiadopoulos and Kalnis, 2011).

The vocabulary is unbounded, so prefix sizes are aggregated into hash buckets. This keeps the
partition plan small at any corpus size. It does not affect the counts, because leaves are shuffled
and compared as text.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, split, unhex, xxhash64

from flightlag.llm.bundles import Records
from flightlag.llm.corpus import (
    map_chunks,
    ship_package,
    get_shuffle_partitions,
    iter_chunk_slices,
    count_text_bytes,
    to_utf8_bytes,
)
from flightlag.llm.exchange import BUNDLE_SCHEMA, Exchange, assign_shards
from flightlag.llm.words import (
    GOLDEN_GAMMA,
    IS_NON_WHITESPACE,
    Words,
    lengths_to_offsets,
    splitmix64,
)

MEMORY_BUDGET = 128 << 20
UNKNOWN_LANGUAGE = "und"

_IS_PHRASE_DELIMITER = np.array([byte in b".,;:!?\n\v\f\r" for byte in range(256)])
_IS_WORD_BYTE = IS_NON_WHITESPACE & ~_IS_PHRASE_DELIMITER
# Memory overhead per leaf and tree level during construction, excluding the leaf's text.
_LEVEL_BYTES = 32
_BUCKETS_PER_GROUP = 64
_MAX_BUCKETS = 1 << 21


def phrase_counts(
    docs: DataFrame,
    depth: int = 3,
    min_count: int = 1,
    memory_budget: int = MEMORY_BUDGET,
) -> DataFrame:
    """Count phrases of up to `depth` words, as ``lang``, ``phrase``, ``n_words`` and ``count``.

    Each text is lower-cased (A-Z only), split into clauses on line breaks and ``.,;:!?``, then into
    words on spaces and tabs. Phrases may overlap but never cross a clause boundary. Phrases with
    fewer than `min_count` occurrences in their language are dropped. The empty phrase holds the
    total word count.

    Every row is counted, including duplicates. A null text is treated as empty, a null ``lang`` as
    "und", and other columns are ignored. A very long text is split by a single task, using about
    40 times its size in memory. `memory_budget` is the number of bytes available for subtrees
    built at the same time, and does not affect the results.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    # The language is the first symbol of every path, hex-encoded so that it contains no spaces.
    root = F.hex(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        root.cast("binary").alias("root"),
        xxhash64(root).alias("root_hash"),
        to_utf8_bytes("text").alias("text"),
    )
    groups = group_prefixes(texts, depth, memory_budget)
    exchange = Exchange.to_shards(docs.sparkSession, groups.count)
    broadcast_groups = docs.sparkSession.sparkContext.broadcast(groups)

    def bundle_chunk(chunk):
        suffixes = _Suffixes.of(chunk, depth)
        group, prefix_lengths = broadcast_groups.value.place(suffixes.prefixes)
        leaves = Records(
            group, np.stack([prefix_lengths, np.ones_like(group)]), suffixes.paths()
        )
        # Sort by prefix so that the leaves compress better.
        return exchange.send(
            _sum_leaf_counts(leaves.take(np.argsort(suffixes.prefixes[0])))
        )

    find_nodes = functools.partial(_find_frequent_nodes, depth, min_count)
    nodes = exchange.map_shards(
        map_chunks(texts, bundle_chunk, BUNDLE_SCHEMA),
        _sum_leaf_counts,
        find_nodes,
        "path binary, n_words int, count long",
    )
    counts = nodes.groupBy("path", "n_words").agg(F.sum("count").alias("count"))
    path = split(col("path").cast("string"), " ", 2)
    return counts.filter(col("count") >= min_count).select(
        unhex(path[0]).cast("string").alias("lang"),
        coalesce(get(path, 1), lit("")).alias("phrase"),
        "n_words",
        "count",
    )


@dataclass(frozen=True)
class PrefixGroups:
    """A partition plan that assigns each prefix to a group.

    `loads` holds each bucket's size in bytes, with one row per measured prefix length. Buckets of
    at most `limit` bytes are given consecutive offsets. A group consists of the buckets that start
    in the same `limit`-sized range, so its size is less than twice `limit`. Prefixes in oversized
    buckets are extended. Those still unassigned after the last level are hash-partitioned across
    additional groups.
    """

    limit: int
    loads: np.ndarray

    @property
    def unplaced(self) -> int:
        """The size in bytes of the suffixes still unassigned after the last level."""
        return int(self.loads[-1:].sum(where=self.loads[-1:] > self.limit))

    @property
    def count(self) -> int:
        """The number of groups."""
        return int(self.loads[:1].sum()) // self.limit + 1

    @functools.cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.loads * (self.loads <= self.limit))

    def place(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and the length, in words, of the prefix used to assign it."""
        (n_levels, n_buckets), pending = self.loads.shape, np.arange(prefixes.shape[1])
        offsets = np.empty_like(pending)
        n_words = np.full_like(pending, n_levels + 1)
        for level, loads in enumerate(self.loads):
            bucket = assign_shards(prefixes[level, pending], n_buckets)
            fits = loads[bucket] <= self.limit
            assigned, pending = pending[fits], pending[~fits]
            offsets[assigned], n_words[assigned] = (
                self._bounds[level * n_buckets + bucket[fits]],
                level + 1,
            )
        offsets[pending] = (
            self._bounds[-1] + prefixes[-1, pending] / 2**64 * self.unplaced
        )
        return offsets // self.limit, np.minimum(n_words, len(prefixes))


def group_prefixes(texts: DataFrame, depth: int, memory_budget: int) -> PrefixGroups:
    """Build the partition plan, scanning the texts once for each prefix length needed.

    A prefix of the full `depth` need not be measured: it is a single leaf however often it occurs.
    """
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    limit = max(memory_budget // 2, 1)
    # Each word starts one suffix; assume about six bytes per word.
    estimated_bytes = count_text_bytes(texts) * (depth + (depth + 1) * _LEVEL_BYTES / 6)
    n_buckets = min(
        _BUCKETS_PER_GROUP * max(math.ceil(estimated_bytes / limit), n_tasks),
        _MAX_BUCKETS,
    )
    groups = PrefixGroups(limit, np.zeros((0, n_buckets), np.int64))
    while not len(groups.loads) or groups.unplaced and len(groups.loads) < depth - 1:
        loads = np.vstack(
            [groups.loads, _measure_next_level_loads(texts, depth, groups)]
        )
        # Shrink the groups for a small corpus so that every task gets one.
        groups = PrefixGroups(min(limit, int(loads[0].sum()) // n_tasks + 1), loads)
    return groups


def _measure_next_level_loads(
    texts: DataFrame, depth: int, groups: PrefixGroups
) -> np.ndarray:
    spark, (level, n_buckets) = texts.sparkSession, groups.loads.shape
    exchange = Exchange.to_shards(spark, n_buckets // _BUCKETS_PER_GROUP)
    broadcast_groups = spark.sparkContext.broadcast(groups)

    def measure_partition_loads(batches):
        loads = np.zeros(n_buckets, np.int64)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            suffixes = _Suffixes.of(chunk, depth)
            pending = broadcast_groups.value.place(suffixes.prefixes)[1] > level
            bucket = assign_shards(suffixes.prefixes[level, pending], n_buckets)
            np.add.at(loads, bucket, suffixes.weights()[pending])
        bucket = np.flatnonzero(loads)
        yield exchange.send(to_records(bucket, loads[bucket]))

    def to_records(bucket: np.ndarray, loads: np.ndarray) -> Records:
        return Records(
            bucket // _BUCKETS_PER_GROUP, np.stack([bucket, loads.astype(np.int64)])
        )

    def sum_by_bucket(records: Records) -> Records:
        bucket, inverse = np.unique(records.numbers[0], return_inverse=True)
        return to_records(bucket, np.bincount(inverse, records.numbers[1]))

    def aggregate_shard(records: Records) -> pa.RecordBatch:
        return pa.record_batch(list(sum_by_bucket(records).numbers), ["bucket", "load"])

    ship_package(spark)
    bundles = texts.mapInArrow(measure_partition_loads, BUNDLE_SCHEMA)
    totals = exchange.map_shards(
        bundles, sum_by_bucket, aggregate_shard, "bucket long, load long"
    ).toArrow()
    loads = np.zeros(n_buckets, np.int64)
    loads[totals["bucket"].to_numpy()] = totals["load"].to_numpy()
    return loads


@dataclass(frozen=True)
class _Suffixes:
    """The suffix starting at each word of a chunk, truncated at the depth limit or clause end.

    Row k of `prefixes` holds the hash of each suffix's language and first k + 1 words.
    """

    words: Words
    roots: pa.Array
    lengths: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch, depth: int) -> "_Suffixes":
        words = Words.split(chunk["text"], _IS_WORD_BYTE, lower=True)
        hashes = words.hashes()
        breaks = np.searchsorted(
            words.starts, np.flatnonzero(_IS_PHRASE_DELIMITER.take(words.data))
        )
        clause_ends = np.repeat(breaks, np.diff(breaks, prepend=0))
        lengths = np.minimum(clause_ends - np.arange(len(hashes)), depth)
        prefixes = [
            np.repeat(chunk["root_hash"].to_numpy().view(np.uint64), words.counts)
        ]
        for offset in range(depth):
            prefixes.append(
                splitmix64(
                    prefixes[-1] * GOLDEN_GAMMA
                    + np.roll(hashes, -offset) * (lengths > offset)
                )
            )
        return cls(words, chunk["root"], lengths, np.stack(prefixes[1:]))

    def weights(self) -> np.ndarray:
        """Estimate the size in bytes of each suffix when stored as a leaf."""
        last_word = np.arange(len(self.lengths)) + self.lengths - 1
        return (
            self.words.ends[last_word]
            - self.words.starts
            + (len(self.prefixes) + 1) * _LEVEL_BYTES
        )

    def paths(self) -> pa.Array:
        """Return each suffix's path: its language and words, joined by spaces."""
        word_idx = np.arange(len(self.lengths))
        all_words = self.words.take(word_idx)
        symbols = [
            self.roots.take(np.repeat(np.arange(len(self.roots)), self.words.counts))
        ]
        for offset in range(len(self.prefixes)):
            symbols.append(
                all_words.take(pa.array(word_idx + offset, mask=self.lengths <= offset))
            )
        return pc.binary_join_element_wise(*symbols, b" ", null_handling="skip")


def _sum_leaf_counts(leaves: Records) -> Records:
    """Merge identical leaves and sum their counts, preserving first-occurrence order."""
    encoded = leaves.strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    leaf_by_code = np.empty(len(encoded.dictionary), np.int64)
    leaf_by_code[codes] = np.arange(len(codes))
    counts = np.bincount(codes, leaves.numbers[1]).astype(np.int64)
    metadata = np.stack([leaves.numbers[0, leaf_by_code], counts])
    return Records(leaves.shard[leaf_by_code], metadata, encoded.dictionary)


def _find_frequent_nodes(depth: int, min_count: int, leaves: Records) -> pa.RecordBatch:
    """Build a group's subtrees and return the nodes with a count of at least `min_count`.

    A node above a subtree's prefix also has leaves in other groups, so its partial count is
    always returned.
    """
    paths = pc.split_pattern(leaves.strings, " ")
    lengths = paths.value_lengths().to_numpy()
    symbols = np.full((len(leaves), depth + 1), -1, np.int32)
    symbols[np.arange(depth + 1) < lengths[:, None]] = (
        paths.flatten().dictionary_encode().indices
    )
    order = np.lexsort(symbols.T[::-1])
    prefix_lengths, counts = leaves.numbers.take(order, axis=1)

    nodes = []
    is_node_start = np.arange(len(order)) == 0
    for n_words, level in enumerate(symbols[order].T):
        is_node_start[1:] |= level[1:] != level[:-1]
        starts = np.flatnonzero(is_node_start)
        totals = np.add.reduceat(counts, starts)
        keep_mask = (level[starts] >= 0) & (
            (totals >= min_count) | (prefix_lengths[starts] > n_words)
        )
        labels = pc.list_slice(paths.take(order[starts[keep_mask]]), 0, n_words + 1)
        columns = [
            pc.binary_join(labels, b" "),
            np.full(len(labels), n_words, "i4"),
            totals[keep_mask],
        ]
        nodes.append(pa.record_batch(columns, ["path", "n_words", "count"]))
    return pa.concat_batches(nodes)
