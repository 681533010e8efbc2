"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from flightlag.llm import queries, queries_sql
from flightlag.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    book,
    collect_by_id,
    make_corpus,
    apply_word_edits,
    lower,
    prose,
    make_dirty_corpus,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(text, items, window_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        width = min(window_size, len(item_words))
        windows = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 1), (4, 4)])
def test_contaminated_spans_match_reference(spark, window, gram):
    rng = random.Random(window)
    passages = [prose(rng, count) for count in (40, 25, 10, 9, 3, 12)] + [
        "ha " * 15,
        "Solo",
    ]
    items = [
        *enumerate(passages, 5),
        (20, passages[0]),
        (5, passages[0]),
        (21, None),
        (22, "?!"),
    ]
    items += [(None, prose(rng, 12)), (23, " ".join(rng.choices("ab", k=40)))]
    texts = [
        *EDGE_CASE_TEXTS,
        "ha, " * 9,
        "HA-" * 30,
        items[-2][1],
        " ".join(rng.choices("ab", k=900)),
    ]
    for _ in range(80):
        quoted = apply_word_edits(rng, rng.choice(passages), rng.randint(0, 3)).replace(
            " ", rng.choice(" _\n")
        )
        texts.append(
            f"{prose(rng, rng.randint(0, 9))} {quoted}. {prose(rng, rng.randint(0, 9))}"
        )
    result = find_contamination(
        make_corpus(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        window,
        gram,
    )
    result = collect_by_id(result, "n_words", "spans", "item_ids", "n_hit")
    for doc_id, text in enumerate(texts):
        n_words, spans, item_ids, n_hit = result[doc_id]
        hit_positions = [pos for start, end in spans for pos in range(start, end)]
        assert (n_words, hit_positions, item_ids) == reference_contamination(
            text, items, window
        )
        assert n_hit == len(hit_positions)


def test_distinguishes_items_sharing_a_template(spark):
    rng = random.Random(4)
    phrase = prose(rng, 9)
    instruction = prose(rng, 14)
    items = [
        (item_id, f"{prose(rng, 4)} {phrase} {prose(rng, 4)}") for item_id in range(60)
    ]
    items += [(item_id, f"{instruction} {prose(rng, 6)}") for item_id in range(60, 120)]
    texts = [
        f"{prose(rng, 5)} {shared} {prose(rng, 5)}"
        for shared in (phrase, instruction) * 150
    ]
    texts += [items[3][1], items[70][1], f"{items[5][1]} {items[6][1]} {items[5][1]}"]
    result = find_contamination(
        make_corpus(spark, texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    expected = (reference_contamination(text, items, 10) for text in texts)
    assert collect_by_id(result, "n_hit", "item_ids") == {
        doc_id: (len(hit_positions), item_ids)
        for doc_id, (_, hit_positions, item_ids) in enumerate(expected)
    }


def test_finds_item_at_end_of_long_document(spark):
    words = tokenize_words(book())
    benchmark = spark.createDataFrame([(1, " ".join(words[-12:]))], BENCHMARK_SCHEMA)
    result = find_contamination(make_corpus(spark, [book()]), benchmark)
    assert collect_by_id(result, "spans") == {0: [(len(words) - 12, len(words))]}


def test_query_matches_reference_sql(spark, small_tables):
    result = queries.benchmark_overlap(spark, small_tables)
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, small_tables)


def test_handles_dirty_and_empty_input(spark):
    benchmark = spark.createDataFrame([(1, "lo mi")], BENCHMARK_SCHEMA)
    docs = make_dirty_corpus(
        make_corpus(spark, ["ka lo mi", "ka lo", None]), "n_hit", "prints"
    )
    assert collect_by_id(drop_contaminated(docs, benchmark), "n_hit") == {
        1: "other",
        2: "other",
    }
    assert collect_by_id(find_contamination(docs, benchmark.limit(0)), "n_hit") == {
        0: 0,
        1: 0,
        2: 0,
    }
    assert find_contamination(make_corpus(spark, []), benchmark).isEmpty()
