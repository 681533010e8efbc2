"""Tests for tokenization, membership filters, connected components and document ID handling."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightlag.llm.components import EDGE_SCHEMA, find_connected_components
from flightlag.llm.corpus import deduplicate_by_key, split_by_ids, exclude_by_ids
from flightlag.llm.sieve import Sieve
from flightlag.llm.words import IS_NON_WHITESPACE, Words, sliding_argmin
from tests.llm.texts import DOCUMENTS_SCHEMA, split_on_whitespace, collect_by_id


@given(st.lists(st.text("ab \n\0é", max_size=90), min_size=1, max_size=5))
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = Words.split(pa.array(texts).cast(pa.binary()), IS_NON_WHITESPACE)
    expected = [word.encode() for text in texts for word in split_on_whitespace(text)]
    assert words.take(np.arange(len(expected))).to_pylist() == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.integers(0, 3), min_size=7, max_size=30), st.integers(1, 7))
def test_sliding_argmin_selects_rightmost_minimum(values, width):
    indices = sliding_argmin(np.array(values, np.uint64) << 32, width)
    for start in range(len(values) - width + 1):
        assert indices[start] == min(
            range(start, start + width), key=lambda i: (values[i], -i)
        )


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = Sieve.of(spark.range(-500, 500))
    assert key_filter.passes(np.arange(-500, 500)).all()
    assert key_filter.passes(np.arange(500, 20_500)).mean() < 0.01
    assert not Sieve.of(spark.range(0)).passes(np.arange(100)).any()


@pytest.mark.parametrize("links_per_task", [1000, 60])
def test_connected_components_of_path_star_and_pair(spark, links_per_task):
    path = random.Random(3).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (201, 200),
        (9, 9),
    ]
    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task
        ).collect()
    )
    expected = dict.fromkeys(path, -40) | dict.fromkeys([150, *range(100, 140)], 100)
    assert actual == expected | {200: 200, 201: 200}


def test_deduplicate_drops_null_and_duplicate_ids(spark, caplog):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    assert collect_by_id(
        deduplicate_by_key(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), "text"
    ) == {1: "b", 2: None}
    assert "1 rows without doc_id and 3 repeats" in caplog.text


@pytest.mark.parametrize("sources", ["abc", "cba", "bca"])
def test_deduplicate_breaks_ties_on_remaining_columns(spark, sources):
    rows = [(1, "ka", {"from": source}) for source in sources]
    docs = deduplicate_by_key(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, row map<string, string>")
    )
    assert collect_by_id(docs, "row") == {1: {"from": "c"}}
    assert deduplicate_by_key(docs) is docs


def test_unlisted_documents_bypass_join(spark):
    docs = spark.range(2000).selectExpr(
        "'ka' AS text", "int(id) doc_id", "1 _word", "2 _bits"
    )
    ids_df = spark.range(0, 2000, 100).toDF("doc_id")
    candidate_ids, other_ids = (
        collect_by_id(df, "text").keys() for df in split_by_ids(docs, ids_df)
    )
    assert candidate_ids >= set(range(0, 2000, 100)) and len(candidate_ids) < 25
    assert sorted([*candidate_ids, *other_ids]) == list(range(2000))
    filtered_df = exclude_by_ids(docs, ids_df)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == 1980
