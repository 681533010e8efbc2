"""I-Match document fingerprints in pure Spark SQL.

The lexicon holds terms with mid-range inverse document frequency: common terms are uninformative,
and rare ones are mostly noise. A signature is the hash of a text's sorted distinct terms within a
subset of the lexicon, so edits outside the subset leave it unchanged. A fingerprint combines
signatures for the full lexicon and many random subsets (Chowdhury et al., 2002; Kolcz et al.,
2004). Large subsets detect near-duplicates, while small ones still match after heavy edits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from flightlag.llm.neighbours import POSITION_COLUMNS, lag_in_block
from flightlag.session import broadcast_if_small, materialize

# Pairs of (number of hash buckets for terms, number of those buckets used as disjoint subsets).
SUBSETS = ((1, 1), (2, 2), (8, 4), (32, 12), (128, 24), (512, 24), (2048, 16))


def fit_lexicon(
    docs: DataFrame, min_idf: float = 1.5, max_idf: float = 8.0
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of each term with an IDF from `min_idf` to `max_idf`.

    IDF is ln(rows / rows containing the term). Terms are lowercased runs of letters and digits.
    Every row counts, including duplicates and null texts. The lexicon has at most e ** `max_idf`
    times as many terms as an average text, so its size is bounded as the corpus grows.
    """
    terms = docs.select(explode(_extract_terms(col("text"))).alias("word"))
    doc_freqs = terms.groupBy(xxhash64("word").alias("term")).count()
    idf = log(lit(max(docs.count(), 1)) / col("count")).alias("idf")
    return materialize(
        doc_freqs.select("term", idf).filter(col("idf").between(min_idf, max_idf))
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: Sequence[tuple[int, int]] = SUBSETS,
) -> DataFrame:
    """Return the `keys` and the ``fingerprint`` of each full text, dropping other columns.

    A fingerprint is a colon-separated list of hex signatures, with an empty entry for each subset
    that has no term in the text. A text with no lexicon terms, such as a null or empty one, falls
    back to its own hash and so matches only exact duplicates. Rows with the same keys and text are
    deduplicated; null keys are treated like any other. Input already partitioned by a subset of
    the keys is not shuffled. A very long text is tokenized in memory by a single task.
    """
    text = coalesce("text", lit(""))
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    key_cols = [docs[name].alias(alias) for name, alias in zip(keys, key_aliases)]
    words = docs.select(
        *key_cols, xxhash64(text).alias("whole"), _extract_terms(text).alias("words")
    )
    terms = words.select(*key_aliases, "whole", posexplode_outer("words"))
    lexicon_terms = broadcast_if_small(lexicon.select("term"))
    # Always keep each text's first row so that texts with no lexicon terms are not dropped.
    filtered_terms = terms.join(
        lexicon_terms, xxhash64("col") == col("term"), "left"
    ).filter(col("term").isNotNull() | (coalesce("pos", lit(0)) == 0))
    term_sets = filtered_terms.groupBy(*key_aliases, "whole").agg(
        sort_array(collect_set("term")).alias("terms")
    )
    signatures = [
        _compute_signatures(col("terms"), seed, *spec)
        for seed, spec in enumerate(subsets)
    ]
    fingerprint_col = when(size("terms") == 0, F.hex("whole")).otherwise(
        concat_ws(":", *signatures)
    )
    output_keys = [col(alias).alias(name) for name, alias in zip(keys, key_aliases)]
    return term_sets.select(*output_keys, fingerprint_col.alias("fingerprint"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints."""

    def compare(a: Column, b: Column) -> Column:
        a = coalesce(a, lit(""))
        b = coalesce(b, lit(""))
        return when((a != "") | (b != ""), a == b)

    matches = array_compact(zip_with(split(left, ":"), split(right, ":"), compare))
    return try_divide(array_size(array_remove(matches, False)), array_size(matches))


def build_similarity_report(blocks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Report how robust fingerprints are to edits and how well they distinguish documents.

    `blocks` is the output of `partition_into_blocks` with an ``edited`` version of each text.
    For each document, returns ``n_chars``, ``edited_sha256``, both fingerprints, their similarity
    ``near_edited``, and ``near_next``, the similarity to the document with the next lower id.
    Texts are not shuffled.
    """
    edited = coalesce("edited", lit(""))
    versions = blocks.select(
        *POSITION_COLUMNS,
        length("text").cast("long").alias("n_chars"),
        unhex(sha2(edited, 256)).alias("digest"),
        posexplode(array("text", edited)).alias("version", "text"),
    )
    group_keys = [*POSITION_COLUMNS, "n_chars", "digest"]
    fingerprints = fingerprint(versions, lexicon, keys=[*group_keys, "version"])
    original_fp, edited_fp = (
        F.max(when(col("version") == i, col("fingerprint"))) for i in (0, 1)
    )
    return (
        fingerprints.groupBy(*group_keys)
        .agg(original_fp.alias("fingerprint"), edited_fp.alias("edited_fingerprint"))
        .withColumn("next_fingerprint", lag_in_block("fingerprint"))
        .filter("is_own")
        .select(
            "doc_id",
            "n_chars",
            lower(F.hex("digest")).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
                "near_edited"
            ),
            fingerprint_similarity("fingerprint", "next_fingerprint").alias(
                "near_next"
            ),
        )
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def _compute_signatures(
    terms: Column, seed: int, n_buckets: int, n_subsets: int
) -> Column:
    """Hash terms into `n_buckets` buckets and return the signatures of the first `n_subsets`."""

    def get_bucket(term: Column) -> Column:
        return pmod(xxhash64(term, lit(seed)), lit(n_buckets))

    def hash_subset(subset: Column) -> Column:
        high_bits = shiftrightunsigned(xxhash64(subset), 32)
        return when(size(subset) == 0, "").otherwise(F.hex(high_bits))

    def hash_subsets(sampled_terms: Column) -> Column:
        bucket_ids = sequence(lit(0), lit(n_subsets - 1))
        subsets = transform(
            bucket_ids,
            lambda i: F.filter(sampled_terms, lambda term: get_bucket(term) == i),
        )
        return transform(subsets, hash_subset)

    # The one-element array binds the sampled terms to a lambda variable, so the filter runs once.
    return transform(
        array(F.filter(terms, lambda term: get_bucket(term) < n_subsets)), hash_subsets
    )[0]
