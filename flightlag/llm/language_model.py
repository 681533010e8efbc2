"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Training counts the words and assigns their ids, then runs one shuffle per order, from highest to
lowest. Each task aggregates and writes a shard of n-grams, then emits two records per n-gram to the
next lower order: a continuation count for its suffix and successor counts for its context. Nothing
is pruned. N-grams are sharded by their own hashes, so frequent words or contexts cause no skew.
Scoring needs no shuffle: workers memory-map the arrays, which are stored in a bounded number of
files (Chen and Goodman, 1998; Heafield, 2011).
"""

import functools
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightlag.llm.bundles import Records
from flightlag.llm.corpus import (
    map_chunks,
    make_text_udf,
    count_text_bytes,
    to_utf8_bytes,
)
from flightlag.llm.exchange import BUNDLE_SCHEMA, Exchange, assign_shards
from flightlag.llm.hash_arrays import ShardedHashTable
from flightlag.llm.words import (
    GOLDEN_GAMMA,
    IS_NON_WHITESPACE,
    Words,
    splitmix64,
    concat_ranges,
    is_run_start,
    segment_sums,
)
from flightlag.session import new_scratch_dir, temporary_settings
from flightlag.sources import storage

TEXT_BYTES_PER_SHARD = 5 << 20
MAX_FILES = 512

_START, _UNKNOWN, _FIRST_ID = 1, 0, 2
_END_HASH = GOLDEN_GAMMA
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# A lower-order n-gram stores its count and its context statistics: the sum of its successors'
# counts, and the number of successors with a count of 1, 2, and 3 or more.
_LOWER_ORDER_FIELDS = 5
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class _NgramTable:
    """Table metadata: files, total count, counts of counts 1 to 4, and number of nonzero counts."""

    files: list[int]
    total: int
    counts_of_counts: list[int]
    n_counted: int

    def discounts(self) -> np.ndarray:
        """Return discounts for counts of 0, 1, 2 and 3+, or defaults if the estimates are invalid."""
        counts = self.counts_of_counts
        if all(counts):
            scale = counts[0] / (counts[0] + 2 * counts[1])
            estimates = [
                k - (k + 1) * scale * counts[k] / counts[k - 1] for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_DEFAULT_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in `folder`. Level 0 is the vocabulary, and level n holds the n-grams."""

    folder: str
    n_shards: int
    levels: list[_NgramTable]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `fit_language_model` saved to `folder`."""
        metadata = storage.read_json(spark, f"{folder}/model.json")
        levels = [_NgramTable(**level) for level in metadata["levels"]]
        return cls(storage.qualify_path(spark, folder), metadata["n_shards"], levels)

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.levels[0].total

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each full text's log10 probability, ``score``, and its ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (the in-vocabulary token count) and ``base_score`` (the
        unigram log10 probability with add-0.5 smoothing). All rows are kept, including duplicates,
        and existing columns with these names are overwritten. A null or empty text is scored as
        just the end token. A very long text is scored by a single task and needs about 40 times
        its size in memory.
        """
        score_text = make_text_udf(docs.sparkSession, self._score, _SCORE_SCHEMA)
        scored = docs.withColumn("score", score_text("text"))
        columns = {
            name: col("score")[name] for name in scored.schema["score"].dataType.names
        }
        perplexity = F.pow(10.0, -columns["score"] / columns["n_tokens"])
        return scored.withColumns(columns | {"perplexity": perplexity})

    def _score(self, texts: pa.Array) -> pa.StructArray:
        order = len(self.levels) - 1
        vocab_table, *ngram_tables = (
            replace(_table(self.folder, self.n_shards, order, n), files=level.files)
            for n, level in enumerate(self.levels)
        )
        ids, counts, positions, bounds = _encode_tokens(texts, vocab_table, order)
        vocab_size = self.levels[0].n_counted + 1
        base_log_probs = np.log10((counts + 0.5) / (self.n_tokens + 0.5 * vocab_size))

        # All unigrams share the empty context, whose statistics are those of the whole level.
        unigrams = self.levels[1]
        n_singletons, n_doubletons, *_ = unigrams.counts_of_counts
        total = unigrams.total
        backoff_mass = unigrams.discounts()[1:] @ [
            n_singletons,
            n_doubletons,
            unigrams.n_counted - n_singletons - n_doubletons,
        ]
        probability = np.full(len(positions), 1 / vocab_size)
        keys = np.zeros(len(ids), np.uint64)
        lookup_idx = np.flatnonzero(ids != _UNKNOWN)
        for n, level in enumerate(self.levels[1:], 1):
            keys = _extend_ngram_keys(np.roll(keys, 1), ids)
            # Look up each distinct n-gram once. Skipped positions map to a trailing zero entry.
            unique_keys, inverse = np.unique(keys[lookup_idx], return_inverse=True)
            values = ngram_tables[n - 1].look_up(unique_keys)
            entries = np.pad(values, ((0, 0), (0, 1)))
            entry_idx = np.full(len(ids), len(unique_keys))
            entry_idx[lookup_idx] = inverse
            discounted_counts = (
                entries[0] - level.discounts()[np.minimum(entries[0], 3)]
            )
            mass = discounted_counts[entry_idx[positions]] + backoff_mass * probability
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            if n < order:
                context_idx = entry_idx[positions - 1]
                discount_terms = zip(self.levels[n + 1].discounts()[1:], entries[2:])
                total = entries[1][context_idx]
                backoff_mass = sum(d * count for d, count in discount_terms)[
                    context_idx
                ]
                # A longer n-gram exists only if both its context and its suffix do.
                is_present = (entries[0] + entries[1] > 0)[entry_idx]
                lookup_idx = np.flatnonzero(is_present & np.roll(is_present, 1))

        fields = {
            "n_tokens": np.diff(bounds),
            "n_known": segment_sums((counts > 0).astype(np.int64), bounds),
            "base_score": np.add.reduceat(base_log_probs, bounds[:-1]),
            "score": np.add.reduceat(np.log10(probability), bounds[:-1]),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
    max_files: int = MAX_FILES,
) -> LanguageModel:
    """Count all n-grams in `docs` and save the model to a new `folder` on shared storage.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. All rows
    are counted, including duplicates; a null text is treated as empty. A model fitted on no rows
    assigns probability 1 to every token. `folder` must be a mounted path or one PyArrow can open.

    The remaining settings do not affect scores. A task aggregates the n-grams of `shard_bytes` of
    text at a time, and each order is stored in at most `max_files` files, regardless of corpus size.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    folder = storage.qualify_path(
        spark, folder or new_scratch_dir(spark, "language-model")
    )
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; a model needs a new folder")
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    exchange = Exchange.sized(spark, count_text_bytes(docs), shard_bytes)
    store = _Store.begin(spark, folder, exchange, order, max_files)
    n_shards = exchange.n_shards

    def count_words(chunk):
        hashes, counts = np.unique(_hash_tokens(chunk["text"])[0], return_counts=True)
        fields = np.stack([hashes.view(np.int64), counts])
        return exchange.send(Records(assign_shards(hashes, n_shards), fields))

    (vocabulary,) = store.finish(
        store.add(0, map_chunks(texts, count_words, BUNDLE_SCHEMA)), [0]
    )
    vocab_table = replace(_table(folder, n_shards, order, 0), files=vocabulary.files)

    def count_ngrams(chunk):
        ids, _, positions, _ = _encode_tokens(chunk["text"], vocab_table, order)
        ngrams = [ids[positions - lag] for lag in reversed(range(order))]
        return exchange.send(
            _route_to_shards(
                np.stack([*ngrams, np.ones_like(positions)]), order, n_shards
            )
        )

    bundles = map_chunks(texts, count_ngrams, BUNDLE_SCHEMA)
    for n in range(order, 0, -1):
        bundles = store.add(n, bundles)
    model = LanguageModel(
        folder, n_shards, [vocabulary, *store.finish(bundles, range(1, order + 1))]
    )
    storage.create_json(spark, f"{folder}/model.json", asdict(model))
    return model


class _DictAccumulatorParam(AccumulatorParam):
    """Merges dictionaries. Updates are idempotent, since a retried task reports the same entry."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, acc: dict, updates: dict) -> dict:
        acc.update(updates)
        return acc


@dataclass(frozen=True)
class _Store:
    """Aggregates the counts for each level of a model and writes them to `folder`.

    Each task writes its shards to one file per level. If that would exceed `max_files`, tasks
    write to the staging directory `parts` instead, and the files are compacted afterwards.
    """

    folder: str
    parts: str
    exchange: Exchange
    order: int
    max_files: int
    summaries: Accumulator

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        folder: str,
        exchange: Exchange,
        order: int,
        max_files: int,
    ) -> "_Store":
        scratch_dir = storage.qualify_path(
            spark, new_scratch_dir(spark, "language-model-parts")
        )
        parts_dir = folder if exchange.n_tasks <= max_files else scratch_dir
        for path in {folder, parts_dir}:
            storage.make_dir(spark, path)
        summaries = spark.sparkContext.accumulator({}, _DictAccumulatorParam())
        return cls(folder, parts_dir, exchange, order, max_files, summaries)

    def add(self, n: int, bundles: DataFrame) -> DataFrame:
        """Write level `n` from its bundles and return the next lower order's bundles, if any."""
        n_shards = self.exchange.n_shards

        def combine(records):
            return _route_to_shards(records.numbers, n, n_shards)

        def write_shards(task_shards: Iterator[tuple[int, Records]]):
            table = _table(self.parts, n_shards, self.order, n)
            writer = None
            summary = 0
            with ExitStack() as stack:
                for shard, records in task_shards:
                    writer = writer or stack.enter_context(table.new_file(shard))
                    keys, fields = _combine_counts(records.numbers, n)
                    values = (
                        fields[n:]
                        if n
                        else _assign_word_ids(fields[1], shard, n_shards)
                    )
                    writer.add(shard, keys, values)
                    summary += _summarise_counts(fields[max(n, 1)])
                    if n > 1:
                        yield self.exchange.send(
                            _route_to_shards(
                                _build_lower_order_records(fields, n), n - 1, n_shards
                            )
                        )
            if writer:
                self.summaries.add({(n, writer.first_shard): summary})

        return self.exchange.map_tasks(bundles, combine, write_shards, BUNDLE_SCHEMA)

    def finish(self, final_df: DataFrame, levels: Iterable[int]) -> list[_NgramTable]:
        """Run the job that computes `final_df` and return metadata for the levels it wrote."""
        # The shuffled data is persisted, so shuffle files need not wait for garbage collection.
        # Spark reads this setting at DataFrame creation, hence the select. The result is empty.
        with temporary_settings(final_df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
            final_df.select("shard").collect()
        tables = []
        for n in levels:
            file_stats = {
                first_shard: stats
                for (level, first_shard), stats in self.summaries.value.items()
                if level == n
            }
            total, n_counted, *counts = sum(
                file_stats.values(), _summarise_counts(np.zeros(0, int))
            ).tolist()
            files = self._joined(final_df.sparkSession, n, sorted(file_stats))
            tables.append(_NgramTable(files, total, counts, n_counted))
        return tables

    def _joined(self, spark: SparkSession, n: int, files: list[int]) -> list[int]:
        if self.parts == self.folder or not files:
            return files
        source = _table(self.parts, self.exchange.n_shards, self.order, n)
        target = replace(source, prefix=f"{self.folder}/{n}")
        file_groups = [
            group.tolist()
            for group in np.array_split(files, min(self.max_files, len(files)))
        ]

        def compact_files(row):
            with target.new_file(file_groups[row.id][0]) as writer:
                for first_shard in file_groups[row.id]:
                    writer.add_file(source, first_shard)

        spark.range(len(file_groups), numPartitions=len(file_groups)).foreach(
            compact_files
        )
        return [group[0] for group in file_groups]


def _table(folder: str, n_shards: int, order: int, n: int) -> ShardedHashTable:
    """Return the table layout for level `n`. The vocabulary stores full hashes, ids and counts."""
    n_fields, key_bytes = (1 if n == order else _LOWER_ORDER_FIELDS, 4) if n else (2, 8)
    return ShardedHashTable(f"{folder}/{n}", n_fields, key_bytes, n_shards)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the offsets that delimit each text."""
    words = Words.split(texts, IS_NON_WHITESPACE, lower=True)
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    return hashes, words.bounds + np.arange(len(texts) + 1)


def _encode_tokens(
    texts: pa.Array, vocab_table: ShardedHashTable, order: int
) -> tuple[np.ndarray, ...]:
    """Return ids with start padding per text, each token's count and position, and text offsets."""
    hashes, bounds = _hash_tokens(texts)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    token_ids, counts = (field[inverse] for field in vocab_table.look_up(unique_hashes))
    positions = concat_ranges(
        bounds[:-1] + (order - 1) * np.arange(1, len(bounds)), np.diff(bounds)
    )
    ids = np.full(positions[-1] + 1, _START)
    ids[positions] = token_ids
    return ids, counts, positions, bounds


def _extend_ngram_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from their context `keys` and final token `ids`."""
    return splitmix64(keys + ids.astype(np.uint64) * GOLDEN_GAMMA)


def _combine_counts(fields: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum a level's counts by key, returning the distinct keys and the aggregated records.

    Each record starts with its `n` word ids, or with the word's hash at level 0.
    """
    keys = (
        functools.reduce(_extend_ngram_keys, fields[:n], np.uint64(0))
        if n
        else fields[0].view("u8")
    )
    sort_idx = np.argsort(keys)
    n_key_fields = max(n, 1)
    run_starts = np.flatnonzero(is_run_start(keys[sort_idx]))
    unique_idx = sort_idx[run_starts]
    bounds = np.append(run_starts, len(sort_idx))
    sums = [
        segment_sums(field.take(sort_idx), bounds) for field in fields[n_key_fields:]
    ]
    return keys[unique_idx], np.vstack(
        [fields[:n_key_fields].take(unique_idx, axis=1), *sums]
    )


def _route_to_shards(fields: np.ndarray, n: int, n_shards: int) -> Records:
    keys, fields = _combine_counts(fields, n)
    # Sort by the first word so the records compress better.
    return Records(assign_shards(keys, n_shards), fields).take(np.argsort(fields[0]))


def _assign_word_ids(counts: np.ndarray, shard: int, n_shards: int) -> np.ndarray:
    """Return a shard's word ids and counts. Frequent words get small ids to reduce shuffle size."""
    ids = np.empty_like(counts)
    ids[np.argsort(-counts, kind="stable")] = (
        np.arange(len(counts)) * n_shards + shard + _FIRST_ID
    )
    return np.stack([ids, counts])


def _build_lower_order_records(fields: np.ndarray, n: int) -> np.ndarray:
    """Build the next lower order's input: one suffix record and one context record per n-gram."""
    *ngrams, count = fields[: n + 1].compress(fields[n] > 0, axis=1)
    records = np.zeros((n - 1 + _LOWER_ORDER_FIELDS, 2, len(count)), np.int64)
    records[: n - 1, 0], records[n - 1, 0] = ngrams[1:], 1
    records[: n - 1, 1], records[n:, 1] = ngrams[:-1], [
        count,
        count == 1,
        count == 2,
        count > 2,
    ]
    return records.reshape(len(records), -1)


def _summarise_counts(counts: np.ndarray) -> np.ndarray:
    counts_of_counts = [np.count_nonzero(counts == k) for k in (1, 2, 3, 4)]
    return np.array([counts.sum(), np.count_nonzero(counts), *counts_of_counts])
