"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve their input columns.

Every stage applies `deduplicate_by_key`, so rows with a null id are dropped and duplicate ids
count once. A null or empty text is treated as clean, is never a duplicate, and is packed as a
single end token. Very long texts are not truncated. Empty input produces empty output.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from flightlag.functions.values import quoted
from flightlag.llm.corpus import deduplicate_by_key, exclude_by_ids
from flightlag.llm.decontamination import drop_contaminated
from flightlag.llm.jaccard_join import drop_near_duplicates
from flightlag.llm.line_dedup import remove_lines, find_duplicate_lines
from flightlag.llm.packing import pack_documents
from flightlag.llm.queries import TOXICITY_THRESHOLD, load_training_labels
from flightlag.llm.suspected_copies import verify_duplicate_pairs
from flightlag.llm.toxicity import fit_toxicity
from flightlag.session import materialize, new_scratch_dir
from flightlag.sources.tables import read_table

NEAR_DUPLICATE_PARAMS = {"shingle_words": 5, "threshold": 0.8}
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    The operators process a few MB at a time. Spark's 64 MB default only grows off-heap buffers
    in both the JVM and Python, which executors then retain through all later stages.
    """

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted toxic."""
    docs = deduplicate_by_key(docs)
    scored = fit_toxicity(docs, load_training_labels(spark, sf_dir)).score(
        _nest_extra_columns(docs)
    )
    return _restore_columns(
        scored.filter(col("toxicity") < TOXICITY_THRESHOLD), docs.columns
    )


@_with_arrow_batch_limit
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank.

    A document is also dropped if it is a near duplicate of a source of its duplicate lines.
    Otherwise only its edited lines would remain, a fragment the next stage could not match.
    """
    docs = deduplicate_by_key(docs)
    duplicate_lines = materialize(find_duplicate_lines(docs))
    near_duplicates = verify_duplicate_pairs(
        docs, duplicate_lines, **NEAR_DUPLICATE_PARAMS
    )
    cleaned = remove_lines(
        exclude_by_ids(_nest_extra_columns(docs), near_duplicates), duplicate_lines
    )
    filtered = cleaned.filter((col("n_lines_removed") == 0) | col("text").rlike(r"\S"))
    return _restore_columns(filtered, docs.columns, n_chars=length("text").cast("long"))


@_with_arrow_batch_limit
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


@_with_arrow_batch_limit
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item.

    Shorter items are matched in full, so a one-word item drops every document containing it.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_arrow_batch_limit
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        df = spark.read.parquet(f"{scratch_dir}/{name}")
    return df


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting non-text columns in a struct so operators can't overwrite them."""
    extra_columns = [quoted(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _restore_columns(df: DataFrame, names: list[str], **overrides: Column) -> DataFrame:
    overrides["text"] = col("text")
    return df.select(
        *(overrides.get(name, col("others")[name]).alias(name) for name in names)
    )
