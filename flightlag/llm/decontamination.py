"""Benchmark decontamination by winnowing.

Winnowing selects the k-gram with the minimum hash in every `window` consecutive words, so two
texts that share a window also share its fingerprint. Training and test fingerprints are joined,
and each match is expanded to the windows that selected it, which identifies exactly the words in
shared windows (Schleimer, Wilkerson and Aiken, 2003).

Benchmark items often follow a template, so one k-gram can appear in thousands of contexts. To
avoid comparing a match with each of them, the window's words are part of the join key. The cost
therefore scales with the number of matches rather than with matches times items.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    zip_with,
)

from flightlag.llm.corpus import (
    deduplicate_by_key,
    to_list_array,
    map_chunks,
    select_texts,
    to_utf8_bytes,
    exclude_by_ids,
)
from flightlag.llm.hot_groups import salted_join_totals
from flightlag.llm.sieve import Sieve
from flightlag.llm.words import (
    IS_ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    ngram_hashes,
    concat_ranges,
    is_run_start,
    sliding_argmin,
)
from flightlag.session import materialize

# Each fingerprint has the start position and words of the consecutive windows that selected it.
_FINGERPRINTS_TYPE = (
    "array<struct<fingerprint long, position long, span long, words array<binary>>>"
)
_WINDOW_JOIN_KEYS = ["fingerprint", "window"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 5
) -> DataFrame:
    """Find the words of each document that fall in a window shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window` consecutive words of an item, or the whole item if it is shorter. `ngram_size` is
    the length of the fingerprinted k-grams and affects only the size of the join.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (``start`` and exclusive
    ``end``, in words) and the matched ``item_ids`` as sorted strings. Documents are deduplicated
    by id and their other columns dropped. Null and empty texts have no words in either input.
    Items with a null id still match but are not listed; duplicate items count once. A very long
    text is winnowed by a single task, and only fingerprints that may match are shuffled.
    """
    if not 1 <= ngram_size <= window:
        raise ValueError("gram must lie between 1 and window")
    benchmark_windows = _build_benchmark_windows(benchmark, window, ngram_size)
    spans = [row.span for row in benchmark_windows.select("span").distinct().collect()]
    benchmark_fingerprints = materialize(
        benchmark_windows.select("fingerprint").distinct()
    )
    prefilter = docs.sparkSession.sparkContext.broadcast(
        Sieve.of(benchmark_fingerprints)
    )

    def fingerprint_chunk(chunk):
        words = Words.split(chunk["text"], IS_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        winnowed = [
            _winnow(words, hashes, span, ngram_size, prefilter.value) for span in spans
        ]
        fingerprints = _build_fingerprint_lists(words, winnowed)
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_words": words.counts, "prints": fingerprints}
        )

    schema = f"doc_id long, n_words long, prints {_FINGERPRINTS_TYPE}"
    doc_fingerprints = materialize(
        map_chunks(select_texts(deduplicate_by_key(docs)), fingerprint_chunk, schema)
    )
    candidates = doc_fingerprints.select("doc_id", inline("prints")).join(
        benchmark_fingerprints, "fingerprint", "semi"
    )
    doc_hits = _aggregate_hits_by_document(
        _explode_windows(candidates), benchmark_windows
    )
    hit_positions = coalesce("hit", array())
    return (
        doc_fingerprints.select("doc_id", "n_words")
        .join(doc_hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.size(hit_positions).cast("long").alias("n_hit"),
            _hits_to_spans(hit_positions).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate documents by id and drop the contaminated ones, keeping all columns."""
    docs = deduplicate_by_key(docs)
    contaminated = find_contamination(docs, benchmark, **kwargs).filter(
        col("n_hit") > 0
    )
    return exclude_by_ids(docs, contaminated)


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return each distinct window with its fingerprint, ``item_ids`` and their hash, ``owners``."""

    def fingerprint_chunk(chunk):
        words = Words.split(chunk["text"], IS_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        text_spans = np.minimum(words.counts, window)
        winnowed = []
        for span in np.unique(text_spans[text_spans > 0]):
            fingerprints = _winnow(words, hashes, int(span), ngram_size)
            winnowed.append(
                fingerprints[:, text_spans[words.text_of(fingerprints[1])] == span]
            )
        fingerprints = _build_fingerprint_lists(words, winnowed)
        return pa.record_batch({"item_id": chunk["item_id"], "prints": fingerprints})

    texts = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    fingerprints = map_chunks(
        texts, fingerprint_chunk, f"item_id string, prints {_FINGERPRINTS_TYPE}"
    )
    return materialize(
        _explode_windows(fingerprints.select("item_id", inline("prints")))
        .groupBy(*_WINDOW_JOIN_KEYS, "span")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("owners", unhex(sha2(to_json("item_ids"), 256)))
    )


def _winnow(
    words: Words,
    hashes: np.ndarray,
    span: int,
    ngram_size: int,
    prefilter: Sieve | None = None,
) -> np.ndarray:
    """Stack fingerprint, start, word count and span per run of windows sharing a minimum k-gram."""
    size = min(ngram_size, span)
    starts = words.windows(span)
    ngrams = ngram_hashes(hashes, size)
    min_indices = sliding_argmin(ngrams, span - size + 1)[starts]
    run_starts = np.flatnonzero(is_run_start(min_indices))
    fingerprints = ngrams[min_indices[run_starts]].view(np.int64) + span
    n_words = np.diff(run_starts, append=len(min_indices)) + span - 1
    runs = np.stack(
        [fingerprints, starts[run_starts], n_words, np.full(len(run_starts), span)]
    )
    return runs if prefilter is None else runs[:, prefilter.passes(fingerprints)]


def _build_fingerprint_lists(
    words: Words, winnowed: Sequence[np.ndarray]
) -> pa.ListArray:
    """Group fingerprints into one `_FINGERPRINTS_TYPE` list per text."""
    runs = np.concatenate([np.empty((4, 0), np.int64), *winnowed], axis=1)
    fingerprints, starts, n_words, span = runs[:, np.argsort(runs[1], kind="stable")]
    fields = {
        "fingerprint": fingerprints,
        "position": starts - words.bounds[words.text_of(starts)],
        "span": span,
        "words": to_list_array(
            lengths_to_offsets(n_words), words.take(concat_ranges(starts, n_words))
        ),
    }
    rows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(np.searchsorted(starts, words.bounds), rows)


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Emit a row per ``window`` that selected a fingerprint, with that window's ``position``."""
    shift = col("shift")
    span = col("span").cast("int")
    exploded = fingerprints.withColumn(
        "shift", explode(sequence(lit(0), F.size("words") - span))
    )
    window_cols = {
        "window": F.slice("words", shift + 1, span),
        "position": col("position") + shift,
    }
    return exploded.withColumns(window_cols).drop("words", "shift")


def _aggregate_hits_by_document(
    doc_windows: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Collect the sorted ``hit`` positions and ``item_ids`` for each document with a shared window.

    All windows of a template share the same long item list, so it is joined once per document.
    """

    def collect_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_list(arrays))))

    positions = sequence("position", col("position") + col("span") - 1)
    matches = materialize(
        doc_windows.join(
            benchmark_windows.select(*_WINDOW_JOIN_KEYS, "owners"), _WINDOW_JOIN_KEYS
        )
        .groupBy("doc_id", "owners")
        .agg(collect_union(positions).alias("hit"))
    )
    item_lists = benchmark_windows.groupBy("owners").agg(
        first("item_ids").alias("item_ids")
    )
    matched_item_lists = item_lists.join(matches.groupBy("owners").count(), "owners")
    return (
        salted_join_totals(matches, matched_item_lists, ["owners"], "count")
        .groupBy("doc_id")
        .agg(
            collect_union(col("hit")).alias("hit"),
            collect_union(col("item_ids")).alias("item_ids"),
        )
    )


def _hits_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
