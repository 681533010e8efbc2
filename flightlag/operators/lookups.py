"""Joins against lookup tables of any size, with a bounded broadcast size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)

BLOOM_WORDS = 2**20
# Broadcast only the most frequent codes, and only those within the byte limit.
BROADCAST_CODES = 100_000
BROADCAST_CODE_BYTES = 64


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, name: str, rest: bool = False
) -> DataFrame:
    """Return the rows whose column `name` is in `keys`, plus a few false positives.

    The keys are broadcast as a Bloom filter of at most `BLOOM_WORDS` words, so `df` is not
    shuffled. If `rest` is true, return the complement instead. The column must have the same
    type in both DataFrames.
    """
    key_hash = xxhash64(name)

    def build_bit_mask(shift: int) -> Column:
        position = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    word_idx = pmod(key_hash, lit(BLOOM_WORDS))
    mask = build_bit_mask(32).bitwiseOR(build_bit_mask(40))
    bloom_df = keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_idx == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(
        broadcast(bloom_df), might_contain, "left_anti" if rest else "left_semi"
    )


def with_category_indexes(
    df: DataFrame, index: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Add ``<code>_idx`` for each column in `codes` by looking up its value in `index`.

    `index` has the columns ``feature``, ``code`` and ``idx``. Each feature's null-code row holds
    the default index for null and unseen codes. Frequent codes have low indexes and are
    broadcast. The rest use a sort-merge join, with already resolved rows salted to avoid skew.
    """
    is_broadcast = isnull("code") | (
        (col("idx") < BROADCAST_CODES) & (octet_length("code") <= BROADCAST_CODE_BYTES)
    )
    nonzero_salt = xxhash64(*df.columns).bitwiseOR(1)
    for name in codes:
        lookup = index.filter(col("feature") == name)
        (default_idx,) = lookup.filter(isnull("code")).select("idx").first()
        frequent = lookup.filter(is_broadcast).select(
            col("code").alias("_code"), col("idx").alias("_near")
        )
        rare = lookup.filter(~is_broadcast).selectExpr(
            "code AS _rare", "idx AS _far", "0L AS _salt"
        )
        with_frequent = df.join(broadcast(frequent), col(name) == col("_code"), "left")
        salt = when(isnull("_near") & isnotnull(name), 0).otherwise(nonzero_salt)
        joined = with_frequent.join(
            rare.hint("merge"),
            (col(name) == col("_rare")) & (salt == col("_salt")),
            "left",
        )
        indexed = joined.withColumn(
            f"{name}_idx", coalesce("_near", "_far", lit(default_idx))
        )
        df = indexed.drop(*frequent.columns, *rare.columns)
    return df
