"""Tests for I-Match fingerprints: lexicon fitting and sensitivity to text edits."""

import hashlib
import itertools
import math
import random
import re
import statistics
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id

from flightlag.llm.fingerprints import (
    SUBSETS,
    fingerprint,
    fit_lexicon,
    fingerprint_similarity,
    build_similarity_report,
)
from flightlag.llm.neighbours import partition_into_blocks, lag_in_block
from tests.comparing import assert_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    book,
    collect_by_id,
    make_corpus,
    apply_word_edits,
    prose,
    make_dirty_corpus,
)

RNG = random.Random(8)
TEXTS = [f"everywhere {prose(RNG, 300)}" for _ in range(60)]


def spark_xxhash64(*values):
    """Reproduce Spark's ``xxhash64`` for bytes and longs, seeding each hash with the previous one."""
    state = 42
    for value in values:
        packed = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(packed, state)
    return state - (state >> 63 << 64)


def reference_fingerprints(texts, corpus):
    def hash_terms(text):
        return {
            spark_xxhash64(word.encode())
            for word in set(re.findall(r"\w+", (text or "").lower()))
        }

    doc_freqs = Counter(term for text in corpus for term in hash_terms(text))
    lexicon_terms = {
        term for term, n in doc_freqs.items() if 1.5 <= math.log(len(corpus) / n) <= 8
    }
    for text in texts:
        terms, signatures = sorted(hash_terms(text) & lexicon_terms), []
        for seed, (n_buckets, n_subsets) in enumerate(SUBSETS):
            buckets = [
                spark_xxhash64(term, seed.to_bytes(4, "little")) % n_buckets
                for term in terms
            ]
            for subset_id in range(n_subsets):
                subset = [
                    term for term, bucket in zip(terms, buckets) if bucket == subset_id
                ]
                signatures.append(
                    f"{spark_xxhash64(*subset) % 2**64 >> 32:X}" if subset else ""
                )
        yield (
            ":".join(signatures)
            if terms
            else f"{spark_xxhash64((text or '').encode()) % 2**64:X}"
        )


def reference_similarity(first, second):
    pairs = itertools.zip_longest(first.split(":"), second.split(":"), fillvalue="")
    return statistics.fmean(a == b for a, b in pairs if a or b)


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(make_corpus(spark, [*TEXTS, None]))


def test_lexicon_keeps_terms_within_idf_range(spark):
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text.lower()))
    )
    idfs = (math.log(len(TEXTS) / count) for count in doc_freqs.values())
    result = fit_lexicon(make_corpus(spark, TEXTS), min_idf=1, max_idf=3)
    assert sorted(row.idf for row in result.collect()) == pytest.approx(
        sorted(idf for idf in idfs if 1 <= idf <= 3)
    )


def test_similarity_report_matches_reference(spark):
    texts = [*TEXTS[:20], *EDGE_CASE_TEXTS, book()]
    edited_texts = [text and apply_word_edits(RNG, text, 9) for text in texts]
    edited_col = lit(edited_texts)[col("doc_id").cast("int")]
    docs = make_corpus(spark, texts)
    report = build_similarity_report(
        partition_into_blocks(docs).withColumn("edited", edited_col), fit_lexicon(docs)
    )
    original_fps, edited_fps = (
        list(reference_fingerprints(version, texts))
        for version in (texts, edited_texts)
    )
    expected = [
        (
            i,
            len(text or ""),
            hashlib.sha256((edited_texts[i] or "").encode()).hexdigest(),
        )
        + (
            original_fps[i],
            edited_fps[i],
            *(
                reference_similarity(original_fps[i], fp)
                for fp in (edited_fps[i], original_fps[i - 1])
            ),
        )
        for i, text in enumerate(texts)
    ]
    assert_rows(report, expected)


@pytest.mark.parametrize("ids", [range(2_000), range(-(2**63), 2**63 - 1, 2**53), [7]])
def test_blocks_are_balanced_and_lag_is_correct_for_any_id_distribution(spark, ids):
    texts = {
        doc_id: f"{doc_id:>{900 if i < 300 else 30}}" for i, doc_id in enumerate(ids)
    }
    blocks = partition_into_blocks(
        make_dirty_corpus(
            spark.createDataFrame(texts.items(), DOCUMENTS_SCHEMA), "block"
        ),
        20_000,
    )
    sizes = (
        blocks.groupBy(spark_partition_id()).agg(F.sum(length("text") + 100)).collect()
    )
    assert len(sizes) < 30 and max(size for _, size in sizes) <= 22_000
    previous_texts = collect_by_id(
        blocks.withColumn("before", lag_in_block("text")).where("is_own"), "before"
    )
    assert previous_texts == {doc_id: texts[ids[i - 1]] for i, doc_id in enumerate(ids)}


def test_similarity_decreases_with_more_edits(spark, lexicon):
    original, words = TEXTS[0], TEXTS[0].split()
    same_terms = ", ".join([*reversed(words[1:]), *words[1:9], "unheard"]).replace(
        "ka", "KA"
    )
    half_replaced = " ".join(words[:150] + TEXTS[1].split()[:150])
    texts = [
        original,
        same_terms,
        apply_word_edits(RNG, original, 5),
        half_replaced,
        TEXTS[2],
        None,
    ]
    fingerprints_df = fingerprint(make_corpus(spark, texts), lexicon)
    original_fp = collect_by_id(fingerprints_df, "fingerprint")[0]
    scores = collect_by_id(
        fingerprints_df.withColumn(
            "near", fingerprint_similarity("fingerprint", lit(original_fp))
        ),
        "near",
    )
    assert (
        1
        == scores[0]
        == scores[1]
        > scores[2]
        > 0.6
        > scores[3]
        > scores[4]
        >= scores[5]
        == 0
    )


def test_edge_case_texts_share_fingerprint_only_when_equivalent(spark, lexicon):
    fingerprints_df = fingerprint(
        make_dirty_corpus(
            make_corpus(spark, EDGE_CASE_TEXTS), "fingerprint", "term", "col", "whole"
        ),
        lexicon,
    )
    result = collect_by_id(fingerprints_df, "fingerprint")
    assert result.keys() == {None, *range(len(EDGE_CASE_TEXTS))}
    assert result[0] == result[1] and len(set(result.values())) == len(result) - 1
    empty_df = make_corpus(spark, [])
    assert (
        fingerprint(empty_df, fit_lexicon(empty_df)).isEmpty()
        and partition_into_blocks(empty_df).isEmpty()
    )


def test_query_plan_has_no_python_udfs(spark, lexicon, capsys):
    fingerprint(
        spark.range(5).selectExpr("id AS doc_id", "string(id) AS text"), lexicon
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
