"""Class balance and feature-label correlation reports for the clean table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from flightlag.functions.delays import LABEL_DELAY_THRESHOLD, delay_label
from flightlag.models.inputs import CALENDAR_FEATURES, STANDARD_FEATURES
from flightlag.schemas import POST_ARRIVAL_COLUMNS, NUMERIC_COLUMNS
from flightlag.session import literal_table

LABEL_THRESHOLDS = (0, 15, 25, 45, 60)


def class_balance(
    flights_df: DataFrame, thresholds: Sequence[int] = (LABEL_DELAY_THRESHOLD,)
) -> DataFrame:
    """Return the row count and share of each class at each label threshold."""
    labels = [
        struct(
            lit(t).alias("threshold"), delay_label(col("ArrDelay"), t).alias("delayed")
        )
        for t in thresholds
    ]
    counts_df = (
        flights_df.select(inline(array(*labels)))
        .groupBy("threshold", "delayed")
        .agg(count("*").alias("n"))
    )
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("threshold"))
    )


def label_correlations(flights_df: DataFrame) -> DataFrame:
    """Return each candidate feature's correlation with the label and its mean per class."""
    candidate_features = [*NUMERIC_COLUMNS, "hour", *CALENDAR_FEATURES]
    unpivoted_df = (
        STANDARD_FEATURES.derive(flights_df)
        .select(
            STANDARD_FEATURES.label(),
            *(col(name).cast("double") for name in candidate_features)
        )
        .unpivot("delayed", candidate_features, "feature", "value")
    )
    value = col("value")
    is_late = col("delayed") == 1
    both_have_variance = (F.min(value) < F.max(value)) & (
        F.min("delayed") < F.max("delayed")
    )
    stddev_product = stddev_pop(value) * stddev_pop("delayed")
    stats_df = unpivoted_df.groupBy("feature").agg(
        when(
            both_have_variance, try_divide(covar_pop(value, "delayed"), stddev_product)
        ).alias("corr"),
        avg(when(is_late, value)).alias("mean_late"),
        avg(when(~is_late, value)).alias("mean_on_time"),
    )
    feature_names_df = literal_table(
        flights_df.sparkSession, zip(candidate_features), {"feature": "string"}
    )
    return feature_names_df.join(stats_df, "feature", "left").withColumn(
        "after_landing", col("feature").isin(*POST_ARRIVAL_COLUMNS)
    )
