"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from flightlag.llm import queries, queries_sql, verification
from flightlag.llm.jaccard_join import drop_near_duplicates, similarity_components
from flightlag.llm.rare_shingles import find_rare_prefixes
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    book,
    collect_by_id,
    make_corpus,
    apply_word_edits,
    lower,
    prose,
    make_dirty_corpus,
)


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets = []
    for words in (split_on_whitespace(lower(text)) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    }


@pytest.mark.parametrize(
    ("size", "threshold", "tile_weight"),
    [(4, 0.85, 400_000), (5, 0.8, 4_000), (1, 0.5, 9_000)],
)
def test_components_match_brute_force(spark, size, threshold, tile_weight):
    rng = random.Random(size)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ka lo",
        "ka\tLO",
        "ka lo mi",
        "ha " * 50,
        "ha " * 9,
    ]
    for length in (6, 15, 40, 90, 90, 300, 2000):
        mutated = original = prose(rng, length)
        for _ in range(12):
            mutated = apply_word_edits(rng, mutated, rng.randint(0, length // 35 + 1))
            truncated = original[: int(len(original) * rng.uniform(threshold - 0.1, 1))]
            texts += [
                mutated,
                truncated,
                apply_word_edits(rng, original, rng.randint(0, length // 25 + 1)),
            ]
    passage = prose(rng, 120)
    texts += [apply_word_edits(rng, passage, rng.randint(1, 7)) for _ in range(120)]
    texts += [f"{passage} {prose(rng, rng.randint(8, 70))}" for _ in range(120)]
    rng.shuffle(texts)
    components_df = similarity_components(
        make_corpus(spark, texts), size, threshold, tile_weight
    )
    assert collect_by_id(
        components_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts, size, threshold)


@pytest.fixture
def seats(monkeypatch):
    """Record the number of set-to-tile assignments in each verification pass."""
    counts = []
    original_forests = verification._forests

    def forests_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_forests(assignments_df, *args)

    monkeypatch.setattr(verification, "_forests", forests_spy)
    return counts


def test_templated_pages_are_replicated_only_to_tiles_with_near_duplicates(
    spark, seats
):
    rng = random.Random(7)
    template = prose(rng, 200)
    texts = [f"{template} {prose(rng, 22)}" for _ in range(3_000)]
    texts += [f"{text} more" for text in texts[:40]]
    components_df = similarity_components(
        make_corpus(spark, texts), 4, 0.85, tile_weight=40_000
    )
    assert collect_by_id(components_df, "component_id") == {
        doc_id: doc_id % 3_000 for doc_id in range(3_040)
    }
    # All 55 tiles share posting lists, so without filtering there would be 160,000 assignments.
    assert seats[0] < 1.2 * len(texts) and 40 < seats[1] <= 80


def test_prefixes_use_shingle_counts_across_all_batches(spark):
    rng = random.Random(4)
    samples = (
        rng.choices(range(300), range(300, 0, -1), k=rng.randint(1, 40))
        for _ in range(60)
    )
    shingle_sets = [sorted(set(sample)) for sample in samples]
    counts = Counter(itertools.chain(*shingle_sets))
    expected = []
    for doc_id, shingles in enumerate(shingle_sets):
        for rank, shingle in enumerate(sorted(shingles, key=counts.get)):
            max_overlap = len(shingles) - rank
            feasible_sizes = [
                n
                for n in range(99)
                if 5 * max_overlap >= 3 * (len(shingles) + n - max_overlap)
            ]
            if counts[shingle] > 1 and 5 * max(feasible_sizes, default=0) >= 3 * len(
                shingles
            ):
                expected.append(
                    (
                        doc_id,
                        len(shingles),
                        shingle,
                        counts[shingle],
                        max(feasible_sizes),
                    )
                )
    rows = [
        (i, np.array(shingles, np.uint64).tobytes(), i % 7)
        for i, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, shingles binary, batch long"
    )
    assert_rows(find_rare_prefixes(shingles_df, Fraction(3, 5)), expected)


def test_long_documents_are_compared_in_full(spark):
    texts = [book(), book()[200_000:], book()[:2_000_000]]
    assert collect_by_id(
        similarity_components(make_corpus(spark, texts)), "component_id"
    ) == {0: 0, 1: 0, 2: 2}


def test_query_matches_reference_sql(spark, small_tables):
    result_df = queries.similar_documents(spark, small_tables)
    assert_matches_sql(result_df, queries_sql.SIMILAR_DOCUMENTS, small_tables)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    components_df = similarity_components(
        make_corpus(spark, texts), shingle_words=1, threshold=0.85
    )
    assert collect_by_id(components_df, "component_id") == {0: 0, 1: 0, 2: 2}


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_corpus(
        make_corpus(spark, ["ka lo", "KA lo", None, None]), "component_id", "size"
    )
    assert collect_by_id(drop_near_duplicates(docs), "component_id") == dict.fromkeys(
        [0, 2, 3], "other"
    )
    assert similarity_components(make_corpus(spark, [])).isEmpty()
