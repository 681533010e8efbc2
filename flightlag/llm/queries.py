"""Queries that run each operator on a folder of tables with production settings.

Texts and token ids are reported as digests, so two runs are cheap to compare. All queries run on
documents deduplicated with `deduplicate_by_key`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from flightlag.llm.collocations import mine_collocations
from flightlag.llm.corpus import deduplicate_by_key
from flightlag.llm.decontamination import find_contamination
from flightlag.llm.jaccard_join import similarity_components
from flightlag.llm.language_model import fit_language_model
from flightlag.llm.line_dedup import drop_duplicate_lines
from flightlag.llm.packing import pack_documents
from flightlag.llm.quality import fit_quality
from flightlag.llm.substring_dedup import remove_duplicate_spans
from flightlag.llm.toxicity import fit_toxicity
from flightlag.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def in_fold(fold: int) -> Column:
    """Return whether a row is in `fold`, one of five folds assigned by hashing ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % 5 == fold


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents in `folder`, deduplicated by id."""
    return deduplicate_by_key(read_table(spark, folder, "documents"))


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the classifier training labels, holding out fold 0 for evaluation."""
    return read_table(spark, folder, "labels").filter(~in_fold(0))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_documents(load_documents(spark, folder))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = load_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = load_documents(spark, folder)
    scored = fit_quality(docs, load_training_labels(spark, folder)).score(docs)
    return scored.select(
        *_prediction_columns("quality", QUALITY_THRESHOLD), "size_difference"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and number of toxic sentences."""
    docs = load_documents(spark, folder)
    scored = fit_toxicity(docs, load_training_labels(spark, folder)).score(docs)
    n_offending = size("offending").alias("n_offending")
    return scored.select(
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD), n_offending
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model with fold 1 held out."""
    docs = load_documents(spark, folder)
    model = fit_language_model(docs.filter(~coalesce(in_fold(1), lit(False))))
    return model.score(docs).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = load_documents(spark, folder)
    return similarity_components(docs, shingle_words=4, threshold=0.85)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    cleaned = drop_duplicate_lines(load_documents(spark, folder))
    return cleaned.select("doc_id", "n_lines_removed", "text")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word spans that occur more than once and return a digest of the remaining text."""
    cleaned = remove_duplicate_spans(load_documents(spark, folder))
    normalised_text = regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association score."""
    return mine_collocations(load_documents(spark, folder))


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    return [
        col("doc_id"),
        in_fold(0).alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    ]
