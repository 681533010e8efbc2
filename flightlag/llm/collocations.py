"""Collocation mining: find phrases whose words occur together far more often than apart.

A phrase is split in two at each word boundary. Each split is scored by symmetric conditional
probability, P(phrase | left) * P(phrase | right), and the phrase gets the minimum of these scores.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from flightlag.llm.hot_groups import top_n_per_group, salted_join_totals
from flightlag.llm.suffix_trees import MEMORY_BUDGET, phrase_counts
from flightlag.session import materialize

SCORE_SCALE = 1_000_000
_PHRASE_KEYS = ["lang", "phrase", "n_words"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_ratio: float = 0.5,
    top: int = 2_000,
    memory_budget: int = MEMORY_BUDGET,
) -> DataFrame:
    """Return the `top` collocations per ``lang``, with a 1-based ``rank``.

    Candidates are phrases of 2 to `max_words` words with a count ``a`` >= `min_count`. A candidate
    is dropped if a longer one contains it and occurs at least `subsumption_ratio` times as often.
    ``l`` and ``r`` are the counts of the two parts of the lowest-scoring split (the first on ties),
    and ``score`` is exactly floor(`SCORE_SCALE` * a * a / (l * r)). ``n`` is the language's word
    count. Ranking is by descending score, then descending ``a``, then ``phrase`` in byte order.

    Texts, nulls, duplicate rows and other columns are handled as in `phrase_counts`. Languages
    without candidates produce no rows.
    """
    if max_words < 2:
        raise ValueError("max_words must be at least 2")
    counts = materialize(phrase_counts(docs, max_words, min_count, memory_budget))
    phrases = materialize(_with_subphrase_stats(counts))
    is_subsumed = col("longer") >= _to_decimal(col("count")) * Decimal(
        str(subsumption_ratio)
    )
    scored = _score_candidates(
        phrases.filter(~coalesce(is_subsumed, lit(False))), phrases, max_words
    )
    order = [desc("score"), desc("a"), col("phrase")]
    top_phrases = top_n_per_group(scored, ["lang"], order, top, spread_by="phrase")
    word_totals = counts.filter(col("n_words") == 0).select(
        "lang", col("count").alias("n")
    )
    return top_phrases.join(word_totals, "lang").select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _explode_splits(phrases: DataFrame) -> DataFrame:
    """Emit a row per ``part`` of each split; ``taken`` is its word count, negated for suffixes."""
    n_words = col("n_words")
    signed_lengths = array_remove(sequence(1 - n_words, n_words - 1), 0)
    splits = phrases.filter(n_words > 1).select(
        *_PHRASE_KEYS, "count", explode(signed_lengths).alias("taken")
    )
    return splits.withColumn("part", _part())


def _part() -> Column:
    return expr("substring_index(phrase, ' ', taken)")


def _with_subphrase_stats(counts: DataFrame) -> DataFrame:
    """Add how many splits use each phrase, and the top count of a ``longer`` phrase containing it.

    Checking prefixes and suffixes is enough: a phrase in the middle of another is also the suffix
    of a third, which is at least as frequent.
    """
    subphrases = _explode_splits(counts).select(
        "lang",
        col("part").alias("phrase"),
        F.abs("taken").alias("n_words"),
        col("count").alias("longer"),
    )
    return (
        counts.unionByName(subphrases, allowMissingColumns=True)
        .groupBy(*_PHRASE_KEYS)
        .agg(
            F.max("count").alias("count"),
            F.max("longer").alias("longer"),
            F.count("longer").alias("n_uses"),
        )
    )


def _score_candidates(
    candidates: DataFrame, phrases: DataFrame, max_words: int
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a`` and the lowest-scoring split's ``score``, ``l``, ``r``."""
    # Salt the join: common words appear in many candidates, which skews the join key.
    subphrases = phrases.filter(col("n_uses") > 0).select(
        xxhash64("lang", "phrase").alias("key"),
        struct("lang", "phrase", "count").alias("used"),
        "n_uses",
    )
    parts = (
        _explode_splits(candidates)
        .withColumn("key", xxhash64("lang", "part"))
        .drop("part")
    )
    part_counts = salted_join_totals(
        parts, subphrases, ["key"], "n_uses", spread_by="phrase"
    )
    is_match = (col("used.lang") == col("lang")) & (col("used.phrase") == _part())

    def get_part_count(signed_length: Column | int) -> Column:
        return F.max(
            when((col("taken") == signed_length) & is_match, col("used.count"))
        )

    def score_split(k: int) -> Column:
        a = _to_decimal(col("count"))
        left = get_part_count(k)
        right = get_part_count(k - col("n_words"))
        score = call_function(
            "div", a * a * SCORE_SCALE, _to_decimal(left) * _to_decimal(right)
        )
        fields = [
            score.alias("score"),
            lit(k).alias("k"),
            left.alias("l"),
            right.alias("r"),
        ]
        return when(left.isNotNull(), struct(*fields))

    min_split = array_min(array(*map(score_split, range(1, max_words))))
    scored = part_counts.groupBy(*_PHRASE_KEYS, "count").agg(min_split.alias("cut"))
    return scored.select(
        "lang", "phrase", col("count").alias("a"), "cut.score", "cut.l", "cut.r"
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18, 0)")
