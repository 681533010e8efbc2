"""Test the compression-based quality classifier. The low-quality text is synthetic."""

import math
import random

import pytest
import zstandard
from pyspark.sql.functions import avg, col

from flightlag.llm import queries
from flightlag.llm.quality import fit_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    book,
    collect_by_id,
    make_corpus,
    prose,
    make_dirty_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng, count):
    return prose(rng, count).upper().replace(" ", rng.choice(["!!! ", " | ", "$$ "]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    texts = [
        (prose if doc_id % 4 else junk)(rng, rng.randint(20, 300))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (3, None),
        (None, 0),
    ]
    return fit_quality(
        make_corpus(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_score_uses_full_text(spark, model):
    rng = random.Random(10)
    texts = [
        prose(rng, 50),
        prose(rng, 50_000),
        junk(rng, 50),
        f"{prose(rng, 2_000)} {junk(rng, 50_000)}",
    ]
    scores = collect_by_id(model.score(make_corpus(spark, texts)), "quality")
    assert min(scores[0], scores[1]) > 0.9 and max(scores[2], scores[3]) < 0.1


def test_scores_match_zstd_reference(spark, model):
    def get_compressed_size(blocks, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return sum(len(compressor.compress(block)) for block in blocks)

    rng = random.Random(11)
    texts = [
        book(),
        *(f"{prose(rng, 40 * i)} {junk(rng, 400 - 40 * i)}" for i in range(11)),
    ]
    scores = collect_by_id(
        model.score(make_corpus(spark, texts)), "quality", "size_difference"
    )
    for doc_id, text in enumerate(text.encode() for text in texts):
        n_bytes, n_blocks = len(text), math.ceil(len(text) / 1024)
        blocks = [
            text[n_bytes * i // n_blocks : n_bytes * (i + 1) // n_blocks]
            for i in range(n_blocks)
        ]
        good_size = get_compressed_size(blocks, model.good)
        bad_size = get_compressed_size(blocks, model.bad)
        margin = math.sumprod(
            model.weights,
            [1, (bad_size - good_size) / n_bytes, math.log(good_size / n_bytes)],
        )
        assert scores[doc_id] == pytest.approx(
            (1 / (1 + math.exp(-margin)), (bad_size - good_size) / n_bytes)
        )


def test_learns_low_quality_text_at_end_of_long_documents(spark):
    texts = [
        f"{doc_id} {book()[:2_000_000]}{' | CLICK HERE $$' * 60_000}"
        for doc_id in range(4)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, 0) for doc_id in range(4)], LABELS_SCHEMA
    )
    assert (
        b"CLICK HERE"
        in fit_quality(make_corpus(spark, texts), labels_df, max_bytes=1).bad
    )


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = model.score(
        make_dirty_corpus(
            make_corpus(spark, EDGE_CASE_TEXTS), "quality", "size_difference"
        )
    ).collect()
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.quality <= 1 for row in scored_rows
    )
    assert {row.size_difference for row in scored_rows if not row.text} == {0}
    assert model.score(make_corpus(spark, [])).isEmpty()


def test_scores_are_neutral_without_labels(spark):
    docs = make_corpus(spark, ["ka lo", None])
    assert collect_by_id(
        fit_quality(docs, spark.createDataFrame([], LABELS_SCHEMA)).score(docs),
        "quality",
    ) == {
        0: 0.5,
        1: 0.5,
    }


def test_holdout_accuracy_exceeds_threshold(spark, tables):
    labels_df = spark.read.parquet(f"{tables}/labels.parquet")
    predictions_df = (
        queries.quality_scores(spark, tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        predictions_df.agg(
            avg((col("predicted") == col("quality")).cast("int"))
        ).first()[0]
        > 0.95
    )
