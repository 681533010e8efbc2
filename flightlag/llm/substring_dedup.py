"""Exact substring deduplication over word windows, using super-k-mer partitioning.

A window's minimiser is its smallest short n-gram, so identical windows have the same minimiser.
Adjacent windows usually share a minimiser and are shuffled to its shard as a single string, a
super-k-mer. Each word is therefore shuffled about three times rather than once per window. Each
shard sorts its windows by hash and compares matches by text, so hash collisions cannot cause
false positives.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, struct

from flightlag.llm.bundles import Records
from flightlag.llm.corpus import (
    deduplicate_by_key,
    to_list_array,
    map_chunks,
    split_by_ids,
    select_sorted_texts,
    select_texts,
    count_text_bytes,
)
from flightlag.llm.exchange import ANY_SHARD, BUNDLE_SCHEMA, Exchange, assign_shards
from flightlag.llm.words import (
    IS_NON_WHITESPACE,
    Words,
    lengths_to_offsets,
    ngram_hashes,
    is_duplicated,
    splitmix64,
    is_run_start,
    segment_sums,
    rolling_hashes,
    sliding_argmin,
)
from flightlag.session import materialize

_TEXT_BYTES_PER_SHARD = 3 << 20
_MAX_WINDOWS = 4096
_SAMPLING_INTERVAL = 32
_SPAN_TYPE = "struct<start long, end long>"


def find_duplicate_spans(
    docs: DataFrame, window: int = 35, minimiser: int = 4, heavy_from: int = 10_000
) -> DataFrame:
    """Find duplicate spans, as ``doc_id`` and word offsets ``start`` and ``end`` (exclusive).

    A window is `window` consecutive words, split on ASCII whitespace. It is a duplicate if the
    same words occur at any other position, including in the same document. Spans may overlap.
    Documents first go through `deduplicate_by_key`; a null text has no words. A very long text is
    split by a single task, using about 40 times its size in memory, but its windows are counted
    across many tasks.

    The remaining parameters only affect the execution plan. `minimiser` is the minimiser length in
    words. A minimiser seen in about `heavy_from` or more distinct contexts is a hot key that would
    skew its shard, so its windows are partitioned individually. Identical super-k-mers within a
    chunk are shuffled only once.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("minimiser must lie between 1 and window")
    spark = docs.sparkSession
    docs = deduplicate_by_key(docs)
    exchange = Exchange.sized(spark, count_text_bytes(docs), _TEXT_BYTES_PER_SHARD)
    hot_keys = _find_frequent_minimisers(
        select_texts(docs), window, minimiser, heavy_from
    )
    broadcast_hot_keys = spark.sparkContext.broadcast(hot_keys)

    def bundle_chunk(chunk):
        super_kmers = _SuperKmers.of(
            chunk["text"], window, minimiser, broadcast_hot_keys.value
        )
        records = super_kmers.records(chunk["doc_id"].to_numpy(), exchange.n_shards)
        return exchange.send(_deduplicate_strings(records))

    bundles = map_chunks(select_sorted_texts(docs), bundle_chunk, BUNDLE_SCHEMA)
    schema = "doc_id long, start long, end long"
    return exchange.map_shards(
        bundles, _deduplicate_strings, partial(_find_duplicate_windows, window), schema
    )


def remove_duplicate_spans(docs: DataFrame, **kwargs) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each document.

    Every occurrence is removed, including the first, along with each word's trailing whitespace.
    Returns ``doc_id``, the cleaned ``text``, ``n_words``, ``n_removed`` and the merged spans in
    ``removed``. A null text becomes empty, and other columns are dropped. Texts without duplicate
    spans bypass the join shuffle.
    """
    docs = deduplicate_by_key(docs)
    spans = find_duplicate_spans(docs, **kwargs).groupBy("doc_id")
    spans = materialize(spans.agg(collect_list(struct("start", "end")).alias("spans")))
    matched, unmatched = split_by_ids(select_texts(docs), spans)
    with_spans = matched.join(spans, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    schema = f"doc_id long, text binary, n_words long, n_removed long, removed array<{_SPAN_TYPE}>"
    cleaned = map_chunks(with_spans, _remove_chunk_spans, schema)
    return cleaned.withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class _SuperKmers:
    """Runs of consecutive windows sharing a key, from word `start` to word `end` (exclusive)."""

    words: Words
    hashes: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, window: int, minimiser: int, hot_keys: np.ndarray
    ) -> "_SuperKmers":
        words = Words.split(texts, IS_NON_WHITESPACE)
        hashes = words.hashes()
        starts = words.windows(window)
        ngrams = ngram_hashes(hashes, minimiser)
        keys = ngrams[sliding_argmin(ngrams, window - minimiser + 1)[starts]]
        hot_idx = np.flatnonzero(np.isin(keys, hot_keys))
        if len(hot_idx):
            keys[hot_idx] = rolling_hashes(hashes, starts[hot_idx], window)
        window_idx = np.arange(len(starts))
        is_first = is_run_start(keys, starts - window_idx, window_idx // _MAX_WINDOWS)
        return cls(
            words,
            hashes,
            keys[is_first],
            starts[is_first],
            starts[np.roll(is_first, -1)] + window,
        )

    def records(self, doc_ids: np.ndarray, n_shards: int) -> Records:
        """Build one record per run: its string, doc id, start, word count and duplicate flag."""
        text_idx = self.words.text_of(self.start)
        start = self.start - self.words.bounds[text_idx]
        n_words = self.end - self.start
        metadata = np.stack(
            [doc_ids[text_idx], start, n_words, np.zeros_like(text_idx)]
        )
        strings = pa.array(self._strings(), pa.binary())
        return Records(assign_shards(splitmix64(self.key), n_shards), metadata, strings)

    def _strings(self) -> list[bytes]:
        """Return the words of each run, joined by single spaces."""
        keep_mask = IS_NON_WHITESPACE.take(self.words.data)
        keep_mask[self.words.ends] = True
        normalised = self.words.data[keep_mask]
        offsets = lengths_to_offsets(self.words.ends - self.words.starts + 1)
        normalised[offsets[1:] - 1] = ord(" ")
        content = normalised.tobytes()
        return [
            content[a : b - 1]
            for a, b in zip(offsets[self.start].tolist(), offsets[self.end].tolist())
        ]


def _find_frequent_minimisers(
    texts: DataFrame, window: int, minimiser: int, heavy_from: int
) -> np.ndarray:
    """Estimate the top hot keys (at most a million) from 1 in `_SAMPLING_INTERVAL` super-k-mers."""

    def sample_chunk(chunk):
        runs = _SuperKmers.of(chunk["text"], window, minimiser, np.empty(0, np.uint64))
        content_hash = splitmix64(
            segment_sums(runs.hashes, np.stack([runs.start, runs.end], axis=1).ravel())[
                ::2
            ]
        )
        sampled = np.stack([runs.key, content_hash])[
            :, content_hash % _SAMPLING_INTERVAL == 0
        ].view(np.int64)
        return pa.record_batch(list(np.ascontiguousarray(sampled)), ["key", "content"])

    key_counts = (
        map_chunks(texts, sample_chunk, "key long, content long")
        .distinct()
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.filter(col("count") * _SAMPLING_INTERVAL >= heavy_from)
    top_keys = hot_keys.orderBy(desc("count"), "key").limit(1_000_000).select("key")
    return top_keys.toArrow()["key"].to_numpy().view(np.uint64)


def _deduplicate_strings(records: Records) -> Records:
    """Keep the first occurrence of each string, and reduce later ones to span-only records.

    Later occurrences are known duplicates and need no counting, so they can go to any shard.
    """
    codes = records.strings.dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    distinct = records.take(first_idx)
    distinct.numbers[-1] |= counts > 1

    doc_id, start, n_words, _ = np.delete(records.numbers, first_idx, axis=1)
    end = start + n_words
    is_first = is_run_start(doc_id)
    is_first[1:] |= (
        (start[1:] < start[:-1]) | (start[1:] > end[:-1]) | (end[1:] < end[:-1])
    )
    start = start[is_first]
    duplicate_flags = np.ones(is_first.sum(), np.int64)
    spans = np.stack(
        [doc_id[is_first], start, end[np.roll(is_first, -1)] - start, duplicate_flags]
    )
    return Records(
        np.append(distinct.shard, duplicate_flags * ANY_SHARD),
        np.hstack([distinct.numbers, spans]),
        pa.concat_arrays([distinct.strings, pa.repeat(b"", len(duplicate_flags))]),
    )


def _find_duplicate_windows(window: int, records: Records) -> pa.RecordBatch:
    """Return the spans covered by windows that occur more than once in a shard's records."""
    doc_id, start, n_words, duplicate_flags = records.numbers
    encoded = records.strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_full_duplicate = duplicate_flags.astype(bool) | (np.bincount(codes)[codes] > 1)

    words = Words.split(encoded.dictionary, IS_NON_WHITESPACE)
    starts = words.windows(window)
    starts = starts[is_duplicated(rolling_hashes(words.hashes(), starts, window))]
    content = words.data.tobytes()
    byte_bounds = (
        words.starts[starts].tolist(),
        words.ends[starts + window - 1].tolist(),
    )
    counts = Counter(content[a:b] for a, b in zip(*byte_bounds))
    starts = starts[
        np.array([counts[content[a:b]] > 1 for a, b in zip(*byte_bounds)], bool)
    ]

    span_start, span_end = _merge_overlapping_spans(starts, starts + window)
    span_codes = words.text_of(span_start)
    record_by_code = np.empty(len(encoded.dictionary), np.int64)
    record_by_code[codes] = np.arange(len(codes))
    record_idx = record_by_code[span_codes]
    doc_offset = start[record_idx] + span_start - words.bounds[span_codes]
    return pa.record_batch(
        {
            "doc_id": np.append(doc_id[is_full_duplicate], doc_id[record_idx]),
            "start": np.append(start[is_full_duplicate], doc_offset),
            "end": np.append(
                (start + n_words)[is_full_duplicate], doc_offset + span_end - span_start
            ),
        }
    )


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, given in ascending order. Adjacent spans are not merged."""
    is_first = np.append(True, starts[1:] >= ends[:-1])[: len(starts)]
    return starts[is_first], ends[np.roll(is_first, -1)]


def _remove_chunk_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.split(chunk["text"], IS_NON_WHITESPACE)
    spans = chunk["spans"]
    base_offset = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    start, end = (base_offset + field.to_numpy() for field in spans.flatten().flatten())
    size = len(words.starts) + 1
    coverage_delta = np.bincount(start, minlength=size) - np.bincount(
        end, minlength=size
    )
    is_removed = np.cumsum(coverage_delta)[:-1] > 0

    removed_idx = np.flatnonzero(is_removed)
    text_idx = words.text_of(removed_idx)
    is_first = is_run_start(removed_idx - np.arange(len(removed_idx)), text_idx)
    start = removed_idx[is_first]
    end = removed_idx[np.roll(is_first, -1)] + 1
    text_idx = text_idx[is_first]
    start_byte = words.starts[start] - words.text_bounds[text_idx]
    end_byte = (
        np.append(words.starts, len(words.data))[end] - words.text_bounds[text_idx]
    )
    offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
    texts = chunk["text"].to_pylist()
    for row in np.unique(text_idx):
        row_spans, content = slice(offsets[row], offsets[row + 1]), texts[row]
        texts[row] = b"".join(
            content[a:b]
            for a, b in zip([0, *end_byte[row_spans]], [*start_byte[row_spans], None])
        )
    merged = pa.StructArray.from_arrays(
        [start - words.bounds[text_idx], end - words.bounds[text_idx]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": pa.array(texts, pa.binary()),
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed.astype(np.int64), words.bounds),
            "removed": to_list_array(offsets, merged),
        }
    )
