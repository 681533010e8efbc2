"""Calibration of predicted probabilities against observed late-arrival rates.

A calibration table has the columns ``model_version``, ``probability`` and ``calibrated``. Its rows
are the knots of a non-decreasing piecewise linear curve per version, constant beyond its endpoints.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
)

from flightlag.functions.delays import LABEL_DELAY_THRESHOLD
from flightlag.functions.values import is_not_missing
from flightlag.operators import isotonic
from flightlag.session import broadcast_if_small, materialize

_VERSION_COL = "model_version"
# Curve segments are binned by probability only to provide an equi-join key for the range join.
_N_BINS = 1024

cloudpickle.register_pickle_by_value(isotonic)


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression to the outcomes in `scores` for each model version.

    The fit is exact. Adjacent violators are pooled in parallel over range partitions of the
    distinct probabilities. One task per version then merges the resulting pools, which are few
    because each has a different late-arrival rate.
    """
    labeled_df = scores.filter(
        is_not_missing("probability") & is_not_missing("ArrDelay")
    )
    points_df = labeled_df.groupBy(_VERSION_COL, col("probability").alias("low")).agg(
        F.max("probability").alias("high"),
        count("*").alias("n"),
        count_if(col("ArrDelay") > LABEL_DELAY_THRESHOLD).alias("n_late"),
    )
    pools_df = points_df.repartitionByRange(_VERSION_COL, "low").transform(
        _merge_adjacent_pools
    )
    pools_df = pools_df.repartition(_VERSION_COL).transform(_merge_adjacent_pools)
    knots = explode(array_distinct(array("low", "high"))).alias("probability")
    return pools_df.select(
        _VERSION_COL, knots, (col("n_late") / col("n")).alias("calibrated")
    )


def apply_calibration(scores: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Add ``calibrated``, which is null if the probability or the version's curve is missing."""
    window = Window.partitionBy(_VERSION_COL).orderBy("probability")
    knot = struct(col("probability").alias("x"), col("calibrated").alias("y"))
    prev_knot = lag(knot).over(window)
    knot_pairs_df = calibration_df.select(
        _VERSION_COL, prev_knot.alias("_left"), knot.alias("_right")
    )
    last_knot_df = calibration_df.groupBy(_VERSION_COL).agg(F.max(knot).alias("_left"))
    segments_df = knot_pairs_df.unionByName(last_knot_df, allowMissingColumns=True)

    left, right = col("_left"), col("_right")
    low = coalesce(left.x, lit(float("-inf")))
    high = coalesce(right.x, lit(float("inf")))
    bins = explode(sequence(_probability_bin(low), _probability_bin(high))).alias(
        "_bin"
    )
    binned_df = materialize(
        segments_df.select(col(_VERSION_COL).alias("_version"), "_left", "_right", bins)
    )
    probability = col("probability")
    join_conditions = [
        col(_VERSION_COL) == col("_version"),
        _probability_bin(probability) == col("_bin"),
        low <= probability,
        probability < high,
    ]
    interpolated = left.y + (right.y - left.y) * (
        (probability - left.x) / (right.x - left.x)
    )
    joined_df = scores.join(broadcast_if_small(binned_df), join_conditions, "left")
    return joined_df.select(
        *scores.columns, coalesce(interpolated, left.y, right.y).alias("calibrated")
    )


def _merge_adjacent_pools(pools_df: DataFrame) -> DataFrame:
    sorted_df = pools_df.sortWithinPartitions(_VERSION_COL, "low")
    return sorted_df.mapInArrow(isotonic.pool_adjacent, isotonic.POOL_SCHEMA)


def _probability_bin(probability: Column) -> Column:
    return floor(least(greatest(probability, lit(0.0)), lit(1.0)) * _N_BINS)
