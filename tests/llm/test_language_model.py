"""Test the language model against a recursive modified Kneser-Ney reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from flightlag.llm import hash_arrays, queries
from flightlag.llm.exchange import FAN_OUT, assign_shards
from flightlag.llm.hash_arrays import ShardedHashTable
from flightlag.llm.language_model import LanguageModel, fit_language_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    book,
    collect_by_id,
    make_corpus,
    apply_word_edits,
    fan_out,
    lower,
    prose,
    make_dirty_corpus,
)

START, END = ("start",), ("end",)


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_on_whitespace(lower(text)) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        self.tokens = Counter(
            token for text in texts for (token,) in extract_ngrams(text, 1)
        )
        self.following = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            t = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1.0, 1.5]
            if all(t[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())


@pytest.mark.parametrize(
    ("order", "ways", "layout"),
    [
        (1, FAN_OUT, {}),
        (3, FAN_OUT, {}),
        (4, FAN_OUT, {}),
        (3, 6, {"shard_bytes": 200, "max_files": 3}),
    ],
)
def test_scores_match_reference_model(spark, tmp_path, order, ways, layout):
    rng = random.Random(order)
    passages = [prose(rng, 30) for _ in range(25)]
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_word_edits(rng, rng.choice(passages), rng.randint(0, 8))
            for _ in range(70)
        ),
    ]
    texts = [
        *train_texts[:20],
        *(apply_word_edits(rng, passage, 5).upper() for passage in passages[:9]),
        "new words",
    ]
    model_dir = tmp_path / "my model, 100% new"
    with fan_out(spark, ways):
        fit_language_model(
            make_corpus(spark, train_texts), order, str(model_dir), **layout
        )
    assert len(list(model_dir.glob(f"{order}-*"))) == layout.get("max_files", 8)
    model = LanguageModel.load(spark, str(model_dir))
    reference = ReferenceLanguageModel(train_texts, order)
    actual = collect_by_id(
        model.score(make_corpus(spark, texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    assert model.n_tokens == reference.tokens.total()
    smoothed_total = model.n_tokens + 0.5 * (len(reference.tokens) + 1)
    for doc_id, text in enumerate(texts):
        ngrams = extract_ngrams(text, order)
        counts = [reference.tokens[ngram[-1]] for ngram in ngrams]
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        assert actual[doc_id] == pytest.approx(
            (len(ngrams), np.count_nonzero(counts), base_score, score)
        )
    context = extract_ngrams(train_texts[-1], order)[5][:-1]
    assert sum(
        reference.probability((*context, token)) for token in [*reference.tokens, "?"]
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("count", "key_bytes", "n_shards"),
    [(1, 4, 1), (70_000, 4, 1), (5_000, 8, 1), (5_000, 4, 12), (300, 8, 200_000)],
)
def test_hash_table_round_trip(tmp_path, count, key_bytes, n_shards):
    keys = np.random.default_rng(count).integers(0, 2**64, 2 * count, np.uint64)
    values = np.stack([np.arange(count) + 1, np.arange(count) % 3])
    shard_ids = assign_shards(keys, n_shards)
    shard_groups = [
        group.tolist()
        for group in np.array_split(np.unique(shard_ids[:count]), 3)
        if len(group)
    ]
    split_table = ShardedHashTable(
        f"file:{tmp_path}/part",
        2,
        key_bytes,
        n_shards,
        [group[0] for group in shard_groups],
    )
    for group in shard_groups:
        with split_table.new_file(group[0]) as writer:
            for indices in (
                np.flatnonzero(shard_ids[:count] == shard_id) for shard_id in group
            ):
                writer.add(
                    int(shard_ids[indices[0]]), keys[indices], values[:, indices]
                )
    merged_table = ShardedHashTable(
        f"file:{tmp_path}/all", 2, key_bytes, n_shards, split_table.files[:1]
    )
    with merged_table.new_file(split_table.files[0]) as writer:
        for first_shard in split_table.files:
            writer.add_file(split_table, first_shard)
    for table in (split_table, merged_table):
        assert np.array_equal(
            table.look_up(keys), np.hstack([values, np.zeros_like(values)])
        )


@pytest.mark.usefixtures("spark")
def test_hash_table_reads_from_non_local_filesystem(tmp_path, monkeypatch):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "locate", lambda path: (filesystem, path.removeprefix("store:"))
    )
    table = ShardedHashTable("store:counts", 1, 8, 1, [0])
    keys = np.array([5, 9, 7], np.uint64) << 50
    with table.new_file(0) as writer:
        writer.add(0, keys[:2], np.array([[3, 4]]))
    assert table.look_up(keys).tolist() == [[3, 4, 0]]


def test_query_counts_each_document_once_regardless_of_length(spark, tmp_path):
    texts = [book(), *(prose(random.Random(seed), 9) for seed in range(20)), None]
    make_dirty_corpus(make_corpus(spark, texts), "held_out").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored_df = queries.language_model_scores(spark, str(tmp_path))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(len(texts))
    ]
    n_tokens = [len(split_on_whitespace(text)) + 1 for text in texts]
    train_tokens = sum(
        n for n, is_held_out in zip(n_tokens, held_out) if not is_held_out
    )
    assert any(held_out) and train_tokens > n_tokens[0]
    assert collect_by_id(scored_df, "held_out", "n_tokens", "train_tokens") == {
        doc_id: (held_out[doc_id], n_tokens[doc_id], train_tokens)
        for doc_id in range(len(texts))
    }


def test_handles_dirty_and_empty_input(spark, tmp_path):
    model = fit_language_model(make_corpus(spark, []))
    scored_rows = model.score(
        make_dirty_corpus(
            make_corpus(spark, ["ka " * 200_000, None]), "score", "n_known"
        )
    ).collect()
    assert sorted(row.n_tokens for row in scored_rows) == [1, 1, 6, 200_001, 200_001]
    assert {(row.score, row.n_known, row.perplexity) for row in scored_rows} == {
        (0, 0, 1)
    }
    assert model.score(make_corpus(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        fit_language_model(make_corpus(spark, []), folder=str(tmp_path))


def test_model_outperforms_unigram_baseline_on_holdout(spark, tables):
    holdout_df = queries.language_model_scores(spark, tables).filter("held_out")
    score, base_score = holdout_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
