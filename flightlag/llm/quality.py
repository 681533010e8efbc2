"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text compresses better with the
dictionary of its own class. A logistic regression, fitted on examples held out from both
dictionaries, converts the normalised size difference into a probability. Highly repetitive text
compresses equally well with either dictionary, so the compression ratio is used as a second
feature.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, length, xxhash64

from flightlag.llm.corpus import make_text_udf
from flightlag.llm.examples import collect_with_byte_limit, sample_labelled_texts

# Compress in blocks; otherwise a long text would act as its own dictionary.
_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_RIDGE_PENALTY = 1e-2
_FEATURE_COLUMNS = ["size_difference", "log_ratio"]


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and regression weights (intercept, then `_FEATURE_COLUMNS`)."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality``, the probability that the whole text is good, and its feature columns.

        ``size_difference`` is the bytes saved by the good dictionary over the bad one, per byte of
        text. ``log_ratio`` is the log of compressed size over uncompressed size. Both are 0 for
        null or empty text. All rows are preserved, including duplicates, and existing columns with
        these names are overwritten. Each text is processed in a single task, with time and memory
        proportional to its length.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return_type = ", ".join(f"{name} double" for name in _FEATURE_COLUMNS)
        features_udf = make_text_udf(
            docs.sparkSession, lambda texts: model.value.measure(texts), return_type
        )
        features = {name: col("quality")[name] for name in _FEATURE_COLUMNS}
        intercept, *coefs = self.weights
        logit = intercept + sum(
            coef * value for coef, value in zip(coefs, features.values())
        )
        with_features = docs.withColumn("quality", features_udf("text"))
        return with_features.withColumns(features | {"quality": 1 / (1 + exp(-logit))})

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `_FEATURE_COLUMNS` for each text."""
        blocks = [_blocks(text) for text in texts.to_pylist()]
        good_size, bad_size, raw_size = (
            np.array(
                [
                    sum(len(encode(block)) for block in text_blocks) or 1
                    for text_blocks in blocks
                ]
            )
            for encode in (
                _build_compressor(self.good).compress,
                _build_compressor(self.bad).compress,
                bytes,
            )
        )
        return pa.StructArray.from_arrays(
            [(bad_size - good_size) / raw_size, np.log(good_size / raw_size)],
            _FEATURE_COLUMNS,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8_000,
    max_bytes: int = 64 << 20,
    dictionary_bytes: int = 65_536,
) -> QualityModel:
    """Fit a model on at most `max_examples` labelled documents; see `sample_labelled_texts`.

    The dictionaries are trained on the full texts of half the sample. These are collected to the
    driver, so fewer are used if they would exceed `max_bytes`. The other half is scored to fit the
    logistic regression. With no examples, every text scores 0.5.
    """
    examples = sample_labelled_texts(docs, labels, label_col, max_examples)
    in_dictionary_split = xxhash64("text") > 0
    dictionary_examples = collect_with_byte_limit(
        examples.filter(in_dictionary_split), length("text"), max_bytes
    )
    good_dictionary, bad_dictionary = (
        _train_dictionary(
            dictionary_examples.filter(pc.field("label") == label)["text"].to_pylist(),
            dictionary_bytes,
        )
        for label in (1, 0)
    )
    model = QualityModel(good_dictionary, bad_dictionary)
    labelled_features = model.score(examples.filter(~in_dictionary_split)).select(
        "label", *_FEATURE_COLUMNS
    )
    columns = (
        np.array(sorted(labelled_features.collect()))
        .reshape(-1, 1 + len(_FEATURE_COLUMNS))
        .T
    )
    return replace(model, weights=_fit_logistic_regression(columns[1:], columns[0]))


def _blocks(text: bytes) -> list[bytes]:
    """Split `text` into blocks of nearly equal size."""
    count = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data. Fall back to the raw text, which is also a valid dictionary.
        return b"".join(blocks)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data, write_content_size=False, write_dict_id=False
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit the intercept and coefficients using Newton's method.

    The ridge penalty keeps the weights finite on linearly separable data.
    """
    design = np.vstack([np.ones_like(labels), features])
    scales = np.array([(row.std() if len(row) else 0) or 1 for row in design])
    design, weights = design / scales[:, None], np.zeros(len(design))
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(weights @ design / 2)
        hessian = design * (probs * (1 - probs)) @ design.T + _RIDGE_PENALTY * np.eye(
            len(design)
        )
        step = np.linalg.solve(
            hessian, design @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return tuple((weights / scales).tolist())
