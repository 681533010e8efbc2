"""Toxicity classification with multiple-instance learning.

Labels are only available per document. Each document is modelled as a bag of sentences and is
toxic if any sentence is toxic (noisy-OR). Each sentence gets a logistic score over its cues (the
selected word and stem features), and training maximises the likelihood of the document labels.
The same sentence scores then identify the offending sentences.

The model sums hazards, -log(1 - p). A sentence without cues has a hazard of exactly 0, so length
alone does not raise the score of a non-toxic text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, flatten, log, when

from flightlag.llm.corpus import to_list_array, map_chunks, make_text_udf
from flightlag.llm.examples import collect_with_byte_limit, sample_labelled_texts
from flightlag.llm.words import (
    IS_ALPHANUMERIC,
    GOLDEN_GAMMA,
    Words,
    splitmix64,
    is_run_start,
)
from flightlag.session import materialize

_IS_SENTENCE_DELIMITER = np.array([byte in b".!?\n" for byte in range(256)])
_STEM_BYTES = (4, 6)
_BIAS = -4.0
_MIN_LEAK = 1e-4
# Minimum G-statistic for a cue (p < 0.001). It must also have 3x the sample's toxic rate.
_MIN_EVIDENCE = 11.0
# Within a text, a stem is counted once per distinct word form, up to this limit.
_MAX_FORMS = 8
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<start long, sentence string, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word and stem hashes, their weights, and the leak (hazard of a text without cues)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Score each full text, adding ``toxicity`` (0 to 1) and its ``offending`` sentences.

        Each offending entry has a ``start`` character offset, the ``sentence`` and its ``score``.
        All rows are kept, including duplicates. Null or empty texts get the minimum score. Existing
        columns with either name are overwritten. A very long text is scored by a single task, which
        needs about 20 times the text's size in memory.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predict_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.judge(texts, sentence_threshold),
            _PREDICTION_SCHEMA,
        )
        scored = docs.withColumn("offending", predict_udf("text"))
        return scored.withColumns(
            {
                "toxicity": col("offending.score"),
                "offending": col("offending.offending"),
            }
        )

    def judge(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        """Return the toxicity score and offending sentences for each text."""
        matches = _Sentences.with_cues(texts, self.cues)
        hazards = _hazard(
            np.bincount(matches.sentence, self.weights[matches.cue], len(matches.text))
        )
        scores = -np.expm1(-self.leak - np.bincount(matches.text, hazards, len(texts)))
        sentence_scores = -np.expm1(-hazards)
        offending_idx = np.flatnonzero(sentence_scores >= sentence_threshold)
        starts, sentences = matches.quote(texts, offending_idx)
        offending_sentences = pa.StructArray.from_arrays(
            [
                pa.array(starts, pa.int64()),
                pa.array(sentences, pa.string()),
                sentence_scores[offending_idx],
            ],
            ["start", "sentence", "score"],
        )
        offsets = np.searchsorted(
            matches.text[offending_idx], np.arange(len(texts) + 1)
        )
        return pa.StructArray.from_arrays(
            [scores, to_list_array(offsets, offending_sentences)],
            ["score", "offending"],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 40_000,
    max_cues: int = 5_000,
    l1_scale: float = 15.0,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents; see `sample_labelled_texts`.

    Spark selects at most `max_cues` candidate words and stems and reduces each example to the
    sentences that contain one, at four bytes per cue. Only these are collected to the driver for
    optimisation, and fewer examples are used if they would exceed `max_bytes`.

    A cue's L1 penalty is ``(l1_scale / G-statistic) ** 3``, so spurious associations get zero
    weight while significant cues keep theirs even when others explain the same labels. If the
    sample lacks either toxic or non-toxic examples, all texts get the same score.
    """
    examples = sample_labelled_texts(docs, labels, label_col, max_examples)
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_toxic in (0, n_examples):
        smoothed_rate = (n_toxic + 0.1) / (n_examples + 1)
        return ToxicityModel(
            np.empty(0, np.uint64), np.empty(0), -np.log1p(-smoothed_rate)
        )
    cues, g_statistics = _select_candidate_features(
        examples, n_toxic / n_examples, max_cues
    )

    def encode_bags(chunk):
        matches = _Sentences.with_cues(chunk["text"], cues)
        sentence_offsets = np.searchsorted(
            matches.sentence, np.arange(len(matches.text) + 1)
        )
        sentences = to_list_array(sentence_offsets, pa.array(matches.cue, pa.int32()))
        bags = to_list_array(
            np.searchsorted(matches.text, np.arange(len(chunk) + 1)), sentences
        )
        return pa.record_batch(
            {"draw": chunk["draw"], "label": chunk["label"], "bag": bags}
        )

    bags = materialize(
        map_chunks(examples, encode_bags, "draw long, label int, bag array<array<int>>")
    )
    bags = collect_with_byte_limit(
        bags, 4 * F.size(flatten("bag")).cast("long"), max_bytes
    )
    weights, leak = _maximise_likelihood(bags, (l1_scale / g_statistics) ** 3)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def _hash_features(words: Words) -> np.ndarray:
    """Return a matrix with one row of word hashes, then one row of hashes per stem length."""
    stems = [
        splitmix64(words.leading_bytes(size)) + np.uint64(size) for size in _STEM_BYTES
    ]
    return np.stack([words.hashes(), *stems])


def _select_candidate_features(
    examples: DataFrame, toxic_rate: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G-statistics of the features most associated with toxicity."""

    def count_features(chunk):
        words = Words.split(chunk["text"], IS_ALPHANUMERIC, lower=True)
        text_idx = np.repeat(np.arange(len(chunk), dtype=np.uint64), words.counts)
        features = _hash_features(words)
        _, form_idx = np.unique(
            features[0] + text_idx * GOLDEN_GAMMA, return_index=True
        )
        features, text_idx = features[:, form_idx].ravel(), np.tile(
            text_idx[form_idx], len(features)
        )
        _, first_idx, n = np.unique(
            features + text_idx * GOLDEN_GAMMA, return_index=True, return_counts=True
        )
        unique_features, feature_idx = np.unique(
            features[first_idx], return_inverse=True
        )
        n, is_toxic = (
            np.minimum(n, _MAX_FORMS),
            chunk["label"].to_numpy()[text_idx[first_idx]],
        )
        sums = [
            np.bincount(feature_idx, values).astype(np.int64)
            for values in (n, n * is_toxic, is_toxic)
        ]
        return pa.record_batch(
            [unique_features.view(np.int64), *sums], ["cue", *count_cols]
        )

    def g_test_term(observed, expected_rate: float):
        return when(
            observed > 0, observed * log(observed / (col("n") * expected_rate))
        ).otherwise(0)

    count_cols = ["n", "n_toxic", "n_toxic_texts"]
    n, n_toxic = col("n"), col("n_toxic")
    g_statistic = 2 * (
        g_test_term(n_toxic, toxic_rate) + g_test_term(n - n_toxic, 1 - toxic_rate)
    )
    selected = (
        map_chunks(
            examples,
            count_features,
            ", ".join(f"{name} long" for name in ["cue", *count_cols]),
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(col("n_toxic_texts") > 1)
        .filter(n_toxic >= n * min(3 * toxic_rate, (1 + toxic_rate) / 2))
        .select("cue", g_statistic.alias("evidence"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    cues = selected["cue"].to_numpy().view(np.uint64)
    order = np.argsort(cues)
    return cues[order], selected["evidence"].to_numpy()[order]


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _maximise_likelihood(
    bags: pa.Table, penalties: np.ndarray, steps: int = 600
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak using full-batch projected Adam."""
    is_toxic = bags["label"].to_numpy() == 1
    n_cues = len(penalties)
    sentences = bags["bag"].combine_chunks()
    bag_idx = sentences.value_parent_indices().to_numpy()
    sentence_idx = sentences.flatten().value_parent_indices().to_numpy()
    cue_idx = sentences.flatten().flatten().to_numpy()

    # The last parameter is the logarithm of the leak.
    parameters = np.append(np.zeros(n_cues), np.log(max(is_toxic.mean(), _MIN_LEAK)))
    lower_bounds = np.append(np.zeros(n_cues), np.log(_MIN_LEAK))
    first_moment = np.zeros(n_cues + 1)
    second_moment = np.zeros(n_cues + 1)
    for step in range(1, steps + 1):
        weight_sums = np.bincount(sentence_idx, parameters[cue_idx], len(bag_idx))
        leak = np.exp(parameters[-1])
        hazards = leak + np.bincount(bag_idx, _hazard(weight_sums), len(is_toxic))
        bag_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        sentence_grad = bag_grad[bag_idx] / (1 + np.exp(-_BIAS - weight_sums))
        cue_grad = np.bincount(cue_idx, sentence_grad[sentence_idx], n_cues) + penalties
        gradient = np.append(cue_grad, bag_grad.sum() * leak)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.15 * (1 - step / (steps + 1))
        parameters = np.maximum(
            parameters - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8),
            lower_bounds,
        )
    return parameters[:-1], float(np.exp(parameters[-1]))


@dataclass(frozen=True)
class _Sentences:
    """Text indices and byte ranges of sentences containing a cue, plus (sentence, cue) pairs."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    @classmethod
    def with_cues(cls, texts: pa.Array, cues: np.ndarray) -> "_Sentences":
        words = Words.split(texts, IS_ALPHANUMERIC, lower=True)
        features = _hash_features(words)
        is_cue_prefix = np.zeros(1 << 20, bool)
        is_cue_prefix[cues >> 44] = True
        feature_type, word_idx = np.nonzero(is_cue_prefix[features >> 44])
        cue_idx = np.searchsorted(cues, features[feature_type, word_idx]) % max(
            len(cues), 1
        )
        is_cue = cues[cue_idx] == features[feature_type, word_idx]

        boundaries = np.append(
            -1, np.flatnonzero(_IS_SENTENCE_DELIMITER.take(words.data))
        )
        boundary_idx = np.searchsorted(boundaries, words.starts[word_idx[is_cue]])
        boundary_idx, cue_idx = np.unique(
            np.stack([boundary_idx, cue_idx[is_cue]]), axis=1
        )
        is_first = is_run_start(boundary_idx)
        start = boundaries[boundary_idx[is_first] - 1] + 1
        end = boundaries[boundary_idx[is_first]] + 1
        text_idx = np.searchsorted(words.text_bounds, start, side="right") - 1
        text_start = words.text_bounds[text_idx]
        return cls(
            text_idx,
            start - text_start,
            end - text_start,
            np.cumsum(is_first) - 1,
            cue_idx,
        )

    def quote(
        self, texts: pa.Array, indices: np.ndarray
    ) -> tuple[list[int], list[str]]:
        """Return the starting character offsets and text of the sentences at `indices`."""
        starts, sentences, current_idx = [], [], None
        for text_idx, start, end in zip(
            self.text[indices], self.start[indices], self.end[indices]
        ):
            if text_idx != current_idx:
                current_idx = text_idx
                content = texts[text_idx].as_py()
                byte_offset = 0
                char_offset = 0
            char_offset += len(content[byte_offset:start].decode(errors="replace"))
            byte_offset = start
            sentence = content[start:end].decode(errors="replace")
            starts.append(char_offset + len(sentence) - len(sentence.lstrip()))
            sentences.append(sentence.strip())
        return starts, sentences
