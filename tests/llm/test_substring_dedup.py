"""Test substring deduplication with super-k-mer partitioning against brute-force window counts."""

import hashlib
import random
from collections import Counter

import pytest

from flightlag.llm import queries
from flightlag.llm.substring_dedup import remove_duplicate_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    book,
    collect_by_id,
    make_corpus,
    apply_word_edits,
    fan_out,
    prose,
    make_dirty_corpus,
)


def reference_substring_dedup(texts, window_size):
    words_by_doc = [split_on_whitespace(text) for text in texts]
    windows_by_doc = [
        [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        for tokens in words_by_doc
    ]
    counts = Counter(window for doc_windows in windows_by_doc for window in doc_windows)
    for words, doc_windows in zip(words_by_doc, windows_by_doc):
        removed_positions = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        yield words, [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize(
    ("window", "minimiser", "heavy_from", "ways"),
    [(35, 4, 10_000, 512), (6, 1, 64, 512), (2, 2, 1, 512), (9, 3, 64, 2)],
)
def test_removes_all_words_in_duplicate_windows(
    spark, window, minimiser, heavy_from, ways
):
    rng = random.Random(window)
    passages = [
        prose(rng, count) for count in (window - 1, window, window + 1, 60, 200)
    ]
    repeated = prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 9000,
        f"{repeated} lo {repeated}",
        passages[4],
        passages[4].upper(),
    ]
    texts += [passages[4], " ".join(rng.choices("ab", k=3000))]
    for _ in range(90):
        edited_passage = apply_word_edits(
            rng, rng.choice(passages), rng.randint(0, 2)
        ).replace(" ", rng.choice([" ", "\r\n"]))
        texts.append(
            f" {prose(rng, rng.randint(0, 50))} {edited_passage} {prose(rng, rng.randint(0, 50))}"
        )
    with fan_out(spark, ways):
        deduped_df = remove_duplicate_spans(
            make_corpus(spark, texts),
            window=window,
            minimiser=minimiser,
            heavy_from=heavy_from,
        )
    actual = collect_by_id(deduped_df, "text", "n_words", "n_removed", "removed")
    for doc_id, (words, retained_words) in enumerate(
        reference_substring_dedup(texts, window)
    ):
        text, n_words, n_removed, removed_spans = actual[doc_id]
        assert (split_on_whitespace(text), n_words, n_removed) == (
            retained_words,
            len(words),
            len(words) - len(retained_words),
        )
        assert sum(end - start for start, end in removed_spans) == n_removed
        assert n_removed or text == (texts[doc_id] or "")


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_corpus(
        make_corpus(spark, ["ka lo mi\tne", "su lo mi", None]), "spans", "n_words"
    )
    deduped_df = remove_duplicate_spans(docs, window=2, minimiser=1)
    assert collect_by_id(deduped_df, "text", "n_words") == {
        0: ("ka ne", 4),
        1: ("su ", 3),
        2: ("", 0),
    }
    assert remove_duplicate_spans(make_corpus(spark, [])).isEmpty()


def test_finds_duplicate_span_at_end_of_long_document(spark):
    words = split_on_whitespace(book())
    deduped_df = remove_duplicate_spans(
        make_corpus(spark, [book(), " ".join(words[-40:]), "ka lo"])
    )
    assert collect_by_id(deduped_df, "n_words", "removed") == {
        0: (len(words), [(len(words) - 40, len(words))]),
        1: (40, [(0, 40)]),
        2: (2, []),
    }


def test_query_returns_sha256_of_retained_words(spark, small_tables):
    texts = collect_by_id(
        spark.read.parquet(f"{small_tables}/documents.parquet"), "text"
    )
    expected = [
        hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        for _, retained_words in reference_substring_dedup(texts.values(), 35)
    ]
    assert collect_by_id(
        queries.deduplicated_passages(spark, small_tables), "kept_sha256"
    ) == dict(zip(texts, expected))
