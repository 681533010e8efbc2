"""Hard negative mining for contrastive training: find rows of other labels that score near a positive.

Candidates that score as high as the positive are often mislabelled, and easy negatives provide no
training signal, so negatives come from a band in between. Both searches are exact; see `shared_lists`.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    floor,
    isnotnull,
    lit,
    reduce,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from flightlag.llm.corpus import deduplicate_by_key
from flightlag.llm.shared_lists import TilingConfig, search
from flightlag.session import materialize

# The inner product of two vectors is bounded by the larger of their squared norms.
_MAX_SCORE = 2**62


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    band: tuple[float, float] = (0.3, 0.9),
    scale: int = 256,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with scores and a ``rank``.

    `embeddings` has an integer ``vec_id``, an ``embedding`` and a ``label``. The `is_anchor`
    predicate selects the anchors and must be deterministic. Each component x is quantised to
    floor(`scale` * x), and a row's score is its integer inner product with the anchor. Rows are
    ranked by descending score, with ties broken by ascending id.

    An anchor's positives are the top `n_positives` other rows with the same label. Each positive
    is paired with the top `n_negatives` rows of other labels whose scores fall within `band` times
    its own score (inclusive), so a positive that scores below zero gets no negatives. If fewer
    rows qualify than requested, all of them are returned.

    Rows are deduplicated with `deduplicate_by_key`. A row is excluded if it has a null label,
    vector or component, a non-finite component, or a scaled norm of about 2**31 or more, which
    would overflow the score. Shorter vectors are zero-padded. Other columns are ignored, and an
    empty input returns no rows.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= band[0] <= band[1] <= 1:
        raise ValueError(
            "counts must be positive, and the band must lie between 0 and 1"
        )
    df = embeddings.select("vec_id", "embedding", "label", is_anchor.alias("is_anchor"))
    df = deduplicate_by_key(df, "vec_id", "embedding")
    anchors = _quantise_embeddings(df.filter("is_anchor"), scale)
    candidates = _quantise_embeddings(df, scale)

    full_range = array(_build_score_range(lit(-_MAX_SCORE), lit(_MAX_SCORE)))
    nearest = search(
        anchors.withColumn("bands", full_range), candidates, n_positives, True, tiling
    )
    positives = materialize(
        nearest.select(
            "anchor_id",
            (col("rank") - 1).alias("band"),
            col("found_id").alias("positive_id"),
            col("score").alias("positive_score"),
        )
    )

    def build_band(score: Column) -> Column:
        low, high = (
            score.cast("decimal(19, 0)") * Decimal(str(ratio)) for ratio in band
        )
        return _build_score_range(ceil(low), floor(high))

    bands = transform(sort_array(collect_list("positive_score"), asc=False), build_band)
    anchor_bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        bands.alias("bands")
    )
    negatives = search(
        anchors.join(anchor_bands, "vec_id"), candidates, n_negatives, False, tiling
    )
    return negatives.join(positives, ["anchor_id", "band"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("found_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantise_embeddings(df: DataFrame, scale: int) -> DataFrame:
    """Return the valid rows with a hashed ``label`` and a quantised integer ``vector``."""

    def rescale(component: Column) -> Column:
        return component.cast("double") * scale

    # Null if any component is null, and greater than any finite value if one is NaN or infinite.
    squared_norm = reduce(
        "embedding", lit(0.0), lambda acc, x: acc + (F.abs(rescale(x)) + 1) ** 2
    )
    return df.filter(isnotnull("label") & (squared_norm < _MAX_SCORE)).select(
        col("vec_id").cast("long"),
        xxhash64("label").alias("label"),
        transform("embedding", lambda x: floor(rescale(x))).alias("vector"),
    )


def _build_score_range(low: Column, high: Column) -> Column:
    return struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
