"""Test the toxicity model trained on document-level labels. The insults are invented words."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from flightlag.llm import queries, toxicity
from flightlag.llm.toxicity import ToxicityModel, fit_toxicity
from flightlag.llm.words import IS_ALPHANUMERIC, Words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    book,
    collect_by_id,
    make_corpus,
    lower,
    prose,
    make_dirty_corpus,
)

INSULTS = ["grobnak", "zilchwort", "fnurdle"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for doc_id in range(300):
        sentences = [prose(rng, 8) for _ in range(rng.randint(2, 12))]
        if doc_id % 6 == 0:
            sentences.insert(rng.randrange(3), f"{prose(rng, 3)} {rng.choice(INSULTS)}")
        texts.append(". ".join(sentences))
        labels.append((doc_id, int(doc_id % 6 == 0)))
    dirty_labels = [(1, None), (2, 7), (900, 1), (None, 1), (0, 1)]
    return fit_toxicity(
        make_corpus(spark, texts),
        spark.createDataFrame(labels + dirty_labels, LABELS_SCHEMA),
    )


def test_locates_offending_sentences(spark, model):
    text = "Tä lo ße. Kalo mi!  Su GROBNAK ne? Vori do\nfnurdle"
    ((score, offending),) = collect_by_id(
        model.score(make_corpus(spark, [text])), "toxicity", "offending"
    ).values()
    assert [span.sentence for span in offending] == ["Su GROBNAK ne?", "fnurdle"]
    assert all(text[span.start :].startswith(span.sentence) for span in offending)
    assert score >= 1 - (1 - offending[0].score) * (1 - offending[1].score) > 0.9


def noisy_or(leak, evidence):
    """Return the toxicity probability given each sentence's summed feature weights."""
    non_toxic_probs = (
        (1 + math.exp(-4)) / (1 + math.exp(weight_sum - 4)) for weight_sum in evidence
    )
    return 1 - math.exp(-leak) * math.prod(non_toxic_probs)


def test_scores_match_noisy_or_over_sentences(spark):
    # Use three features: a whole word, a 4-byte prefix of another and a 6-byte prefix of a third.
    hashes = toxicity._hash_features(
        Words.split(pa.array([" ".join(INSULTS).encode()]), IS_ALPHANUMERIC)
    )
    weights = {(None, "grobnak"): 3, (4, "zilc"): 2, (6, "fnurdl"): 1}
    feature_hashes = hashes.diagonal()
    model = ToxicityModel(
        np.sort(feature_hashes),
        np.array([*weights.values()])[np.argsort(feature_hashes)],
        0.01,
    )
    rng = random.Random(7)
    fragments = [
        *INSULTS,
        "Grobnak",
        "grobnaks",
        "zilc",
        "zil",
        "fnurdling",
        "tä",
        *" ,. !?\n   ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    for doc_id, score in collect_by_id(
        model.score(make_corpus(spark, texts)), "toxicity"
    ).items():
        sentences = [
            re.findall(r"\w+", sentence)
            for sentence in re.split("[.!?\n]", lower(texts[doc_id]))
        ]
        evidence = [
            sum(
                w
                for (n, feature), w in weights.items()
                if any(word[:n] == feature for word in words)
            )
            for words in sentences
        ]
        assert score == pytest.approx(noisy_or(0.01, evidence))


def test_fitted_parameters_are_a_local_loss_minimum():
    rng = random.Random(8)
    bags = [
        [rng.sample(range(4), 2) for _ in range(rng.randint(0, 3))] for _ in range(500)
    ]

    def predict_proba(weights, leak):
        return [
            noisy_or(
                leak,
                [sum(weights[feature] for feature in sentence) for sentence in bag],
            )
            for bag in bags
        ]

    def loss(weights, leak):
        pairs = zip(predict_proba(weights, leak), labels)
        return 0.1 * sum(weights) - sum(
            math.log(p if toxic else 1 - p) for p, toxic in pairs
        )

    labels = [
        int(rng.random() < probability)
        for probability in predict_proba([3, 1, 0, 0], 0.05)
    ]
    table = pa.table({"label": labels, "bag": bags})
    weights, leak = toxicity._maximise_likelihood(table, np.full(4, 0.1))
    perturbed_params = [
        (np.maximum(weights + step, 0), leak)
        for step in [*np.eye(4) / 10, *np.eye(4) / -10]
    ]
    perturbed_params += [(weights, leak * 1.2), (weights, leak / 1.2)]
    assert all(loss(weights, leak) <= loss(*params) for params in perturbed_params)


def test_learns_insult_at_end_of_long_documents(spark):
    rng = random.Random(9)
    texts = [f"{doc_id} {'ka lo. ' * 300_000} grobnak" for doc_id in range(4)]
    texts += [f"ka lo. {prose(rng, 5)}" for _ in range(60)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 4)) for doc_id in range(64)], LABELS_SCHEMA
    )
    scored_df = fit_toxicity(make_corpus(spark, texts), labels_df).score(
        make_corpus(spark, [book(), "Grobnak!"])
    )
    scores = collect_by_id(scored_df, "toxicity")
    assert scores[0] < 0.5 < scores[1]


def test_classification_is_robust_to_document_length(spark, model):
    rng = random.Random(6)
    long_text = ". ".join(prose(rng, 8) for _ in range(20_000))
    scores = collect_by_id(
        model.score(make_corpus(spark, [long_text, f"{long_text} zilchwort"])),
        "toxicity",
    )
    assert scores[0] < 0.5 < scores[1]


def test_edge_case_rows_are_preserved_and_scored_non_toxic(spark, model):
    scored_rows = model.score(
        make_dirty_corpus(
            make_corpus(spark, EDGE_CASE_TEXTS), "toxicity", "offending", "score"
        )
    ).collect()
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) + 1
    assert all(
        row.toxicity < 0.1 and row.offending == [] and row.score == "other"
        for row in scored_rows
    )
    assert model.score(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 0)]])
def test_insufficient_labels_produce_constant_score(spark, labels):
    docs = make_corpus(spark, ["ka lo", "mi ne", None])
    scored_df = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).score(
        docs
    )
    assert len(set(collect_by_id(scored_df, "toxicity").values())) == 1


def test_holdout_accuracy_exceeds_threshold(spark, tables):
    labels_df = spark.read.parquet(f"{tables}/labels.parquet")
    predictions_df = (
        queries.toxicity_scores(spark, tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("predicted") == col("toxic")).cast("int"))).first()[
            0
        ]
        > 0.95
    )
