"""Tests for phrase counts and collocations against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flightlag.llm import collocations, queries, queries_sql
from flightlag.llm.collocations import mine_collocations
from flightlag.llm.suffix_trees import PrefixGroups, phrase_counts
from flightlag.llm.words import splitmix64
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, book, fan_out, lower, words

DOCUMENTS_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, depth):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            tokens = tuple(re.findall(r"[^ \t]+", clause))
            for start in range(len(tokens)):
                ngrams = {tokens[start : start + size] for size in range(depth + 1)}
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_rankings(rows, max_words, min_count, top_k):
    counts = reference_ngram_counts(rows, max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    subsumed = {
        (lang, ngram[start:end])
        for (lang, ngram), freq in candidates.items()
        for end in range(len(ngram) + 1)
        for start in range(end)
        if end - start < len(ngram) and 2 * freq >= counts[lang, ngram[start:end]]
    }
    scored = []
    for lang, ngram in candidates.keys() - subsumed:
        freq = counts[lang, ngram]
        split_counts = [
            (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1])
        )
        scored.append(
            (
                lang,
                " ".join(ngram),
                freq,
                left,
                right,
                10**6 * freq * freq // (left * right),
            )
        )
    ranks = Counter()
    for lang, *fields, score in sorted(
        scored, key=lambda row: (-row[5], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *fields, counts[lang, ()], score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    vocabulary = ["the", "New York", "of the", *words(rng, 40), "😀 ｚ", "a b c d e"]
    separators = [" "] * 14 + ["\t", "  ", ". ", ",", "\r\n", "?!", "\v"]

    def generate_text():
        sampled = rng.choices(
            vocabulary, [30, 10, 10, *[1] * 40, 3, 3], k=rng.randint(0, 90)
        )
        return "".join(word + rng.choice(separators) for word in sampled)

    langs = ["en", "en", "EN", None, "und", "", "two words"]
    generated = [(rng.choice(langs), generate_text()) for _ in range(150)]
    return [
        *generated,
        *generated[:5],
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("en", "ha " * 3_000),
    ]


@pytest.mark.parametrize(
    ("depth", "min_count", "budget"), [(1, 1, 1 << 27), (4, 3, 30_000)]
)
def test_counts_do_not_depend_on_the_budget(spark, rows, depth, min_count, budget):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {"count": lit(1), "root": lit(1)}
    )
    with fan_out(spark, 16):
        counts_df = phrase_counts(docs, depth, min_count, budget)
    frequent = (
        (*key, n)
        for key, n in reference_ngram_counts(rows, depth).items()
        if n >= min_count
    )
    assert_rows(
        counts_df,
        [(lang, " ".join(ngram), len(ngram), n) for lang, ngram, n in frequent],
    )


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 4, 25), (5, 2, 1_000)])
def test_collocations_match_reference(spark, rows, max_words, min_count, top):
    result = mine_collocations(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), max_words, min_count, top=top
    )
    assert_rows(result, reference_rankings(rows, max_words, min_count, top))


def test_prefix_group_sizes_stay_bounded_under_skew():
    rng = np.random.default_rng(1)
    limit = 1_000
    n_buckets = 4_096
    ids = rng.integers(1, 5_000, (3, 60_000)) * (
        rng.random((3, 60_000)) > [[1 / 3], [1 / 3], [0]]
    )
    prefixes = splitmix64(np.cumsum(ids * [[1], [10**4], [10**8]], axis=0) + 1)
    groups = PrefixGroups(limit, np.zeros((0, n_buckets), np.int64))
    for level in range(2):
        pending = prefixes[level, groups.place(prefixes)[1] > level]
        bucket_counts = np.bincount((pending >> 52).astype(int), minlength=n_buckets)
        groups = PrefixGroups(limit, np.vstack([groups.loads, bucket_counts]))
    group_ids, n_words = groups.place(prefixes)
    assert np.bincount(group_ids).max() < 2 * limit and group_ids.max() < groups.count
    min_words = 1 + np.cumprod(ids == 0, axis=0).sum(axis=0)
    assert (n_words >= min_words).all() and (n_words == min_words).mean() > 0.99


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    freq = 10**13 + 1
    left = 3 * 10**13 + 4
    right = 10**13 + 1
    counts = [
        ("", "", 0, 10**15),
        ("", "x", 1, left),
        ("", "y", 1, right),
        ("", "x y", 2, freq),
    ]
    counts_df = spark.createDataFrame(
        counts, "lang string, phrase string, n_words int, count long"
    )
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts_df)
    assert_rows(
        mine_collocations(counts_df),
        [("", 1, "x y", freq, left, right, 10**15, 333_333)],
    )


def test_handles_long_document_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, book() + " Quux Zork," * 5_000)], DOCUMENTS_SCHEMA
    )
    result = mine_collocations(docs, min_count=5_000)
    assert_rows(
        result, [("und", 1, "quux zork", 5_000, 5_000, 5_000, 430_000, 1_000_000)]
    )
    assert mine_collocations(docs.filter("false")).isEmpty()
    assert phrase_counts(
        spark.createDataFrame([("en", None), ("en", "?!")], DOCUMENTS_SCHEMA)
    ).isEmpty()


def test_query_matches_reference_sql(spark, small_tables):
    result = queries.collocations(spark, small_tables)
    assert_matches_sql(result, queries_sql.COLLOCATIONS, small_tables)
