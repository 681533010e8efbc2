"""Tests for hard negative mining against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flightlag.llm.hard_negatives import mine_hard_negatives
from flightlag.llm.shared_lists import TileNeighbourSearch, TilingConfig
from tests.comparing import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_pairs(rows, anchor_stride, n_positives=5, n_negatives=10):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id
        )
        positives, negatives = (
            [(-s, i) for s, i, same_label in ranked if same_label == flag]
            for flag in (1, 0)
        )
        for pos_score, pos_id in positives[:n_positives]:
            in_band = [
                (score, neg_id)
                for score, neg_id in negatives
                if 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            for rank, (score, neg_id) in enumerate(in_band[:n_negatives], 1):
                yield anchor_id, pos_id, rank, neg_id, pos_score, score


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(3_000, 150, 4)])
def test_triplets_match_brute_force(spark, tiling):
    rng = random.Random(12)
    centroids = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    vectors = [
        [(x + rng.gauss(0, 0.15)) * magnitude for x in rng.choice(centroids)]
        for magnitude in rng.choices([0.01, 0.5, 1, 2], k=400)
    ]
    # Cover ties (duplicate and coarse vectors), scores beyond double precision, and edge cases.
    vectors += [vectors[0]] * 200 + [
        rng.choices([0.0, 0.5, -1.0], k=6) for _ in range(60)
    ]
    vectors += [
        [1e6 + rng.randrange(4) / 256, scale * 1e6] for scale in (1, 0.5, 0.1) * 8
    ]
    vectors += [
        [],
        [0.0] * 6,
        [1.0] * 9,
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 0.0],
    ] * 5
    labels = rng.choices(["a", "b", "c", "", None], [9, 4, 4, 2, 1], k=len(vectors))
    rows = list(zip(rng.sample(range(-300, 900), len(vectors)), vectors, labels))
    rows += [(1000, [1.0], "alone"), (1005, [1.0], "two"), (1006, [-1.0], "two")]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    result = mine_hard_negatives(df, col("vec_id") % 5 == 0, tiling=tiling)
    assert_rows(result, brute_force_pairs(rows, 5))


def test_score_band_bounds_are_inclusive(spark):
    scores = {0: 1, 1: 100, 2: 91, 3: 90, 4: 30, 5: 29}
    rows = [
        (vec_id, [score / 256], "ab"[vec_id > 1]) for vec_id, score in scores.items()
    ]
    result = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), col("vec_id") == 0
    )
    assert_rows(result, [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 30)])


def test_handles_dirty_and_empty_input(spark):
    rows = [(0, [1.0], "a"), (1, [1.0] * 300_000, "a"), (2, [0.5], "b")]
    df = spark.createDataFrame(
        [*rows, *rows, (None, [0.6], "b"), (2, [0.4], "b")], EMBEDDINGS_SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["vector", "bands", "rank", "tile"], lit("other"))
    )
    assert_rows(mine_hard_negatives(df, df.tile == "other"), brute_force_pairs(rows, 1))
    assert mine_hard_negatives(df, lit(False)).isEmpty()
    assert mine_hard_negatives(df.filter("false"), lit(True)).isEmpty()


def test_search_stops_early_on_tight_clusters_without_losing_recall():
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 16))[rng.integers(40, size=20_000)]
    vectors = np.floor(256 * (centroids + rng.normal(0, 0.05, centroids.shape))).astype(
        np.int64
    )
    ids = np.arange(len(vectors))
    batch = pa.record_batch({"vec_id": ids, "label": ids, "vector": list(vectors)})
    bands = pa.array([[{"low": 0, "high": 2**40}]] * 1_000)
    anchors = batch[:1_000].append_column("bands", bands)
    search = TileNeighbourSearch(
        anchors, 10, same_label=False, tiling=TilingConfig(cluster_size=16)
    )
    search.walk(batch[:10_000])
    search.walk(batch[10_000:])
    scores = vectors[:1_000] @ vectors.T
    np.fill_diagonal(scores, -1)
    assert np.array_equal(search.results()["score"], -np.sort(-scores)[:, :10].ravel())
    assert search.n_scored < scores.size / 5


def test_sample_embeddings_match_brute_force(spark, tables):
    df = spark.read.parquet(f"{tables}/embeddings.parquet")
    result = mine_hard_negatives(df, col("vec_id") % 20 == 0)
    assert_rows(
        result,
        brute_force_pairs(df.select("vec_id", "embedding", "label").collect(), 20),
    )
