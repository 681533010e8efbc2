"""Data drift reports that compare live traffic with a model's training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from flightlag.functions.calendar import departure_hour
from flightlag.functions.delays import delay_bucket
from flightlag.functions.values import string_array_literal
from flightlag.schemas import CODE_COLUMNS, RECORD_FIELDS
from flightlag.session import literal_table, materialize

DISTANCE_BUCKET_MILES = 250


def unseen_codes(
    records_df: DataFrame, labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the codes in scoring records that are not in a model's `labels`, with their frequencies."""
    counts_df = (
        records_df.unpivot("sent_at", list(labels), "feature", "code")
        .groupBy("feature", "code")
        .agg(count("*").alias("n_messages"), F.min("sent_at").alias("first_sent_at"))
    )
    counts_df = materialize(counts_df)
    # Every record has exactly one code per feature.
    n_records = counts_df.agg(F.sum("n_messages") / len(labels)).first()[0]
    known_codes = coalesce(
        *(
            when(col("feature") == name, string_array_literal(codes))
            for name, codes in labels.items()
        )
    )
    share = (col("n_messages") / lit(n_records)).alias("share")
    unseen_df = counts_df.filter(~array_contains(known_codes, col("code")))
    return unseen_df.select("feature", "code", "n_messages", share, "first_sent_at")


def _bucket_columns() -> list[Column]:
    """Return a bucket column per scoring field, cast to string so they can be unpivoted together."""
    buckets = {
        "Month": col("Month"),
        "DayOfWeek": col("DayOfWeek"),
        "CRSDepTime": departure_hour(col("CRSDepTime"), divisor=60),
        "Distance": floor(col("Distance") / DISTANCE_BUCKET_MILES),
        "DepDelay": delay_bucket(col("DepDelay")),
        **{name: coalesce(name, lit("")) for name in CODE_COLUMNS},
    }
    return [bucket.cast("string").alias(name) for name, bucket in buckets.items()]


def feature_drift(history_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Measure each scoring field's distribution drift between `history_df` and `records_df`.

    ``drift`` is the total variation distance over buckets, and ``new_share`` is the share of records
    in buckets absent from the history. Both are null if either input is empty.
    """
    is_live = col("live")
    combined_df = history_df.select(
        lit(False).alias("live"), *_bucket_columns()
    ).unionByName(records_df.select(lit(True).alias("live"), *_bucket_columns()))
    counts_df = materialize(
        combined_df.unpivot("live", list(RECORD_FIELDS), "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(
            count_if(~is_live).alias("in_history"),
            count_if(is_live).alias("in_messages"),
        )
    )
    # Every row falls in exactly one bucket per field.
    totals = counts_df.agg(F.sum("in_history"), F.sum("in_messages")).first()
    n_history, n_messages = ((total or 0) // len(RECORD_FIELDS) for total in totals)

    history_share = try_divide("in_history", lit(n_history))
    live_share = try_divide("in_messages", lit(n_messages))
    distances_df = counts_df.groupBy("feature").agg(
        (F.sum(F.abs(history_share - live_share)) / 2).alias("drift"),
        F.sum(live_share * (history_share == 0).cast("int")).alias("new_share"),
    )
    fields_df = literal_table(
        history_df.sparkSession,
        [(name, n_history, n_messages) for name in RECORD_FIELDS],
        {"feature": "string", "n_history": "bigint", "n_messages": "bigint"},
    )
    # Clamp the metrics so floating-point error cannot violate 0 <= new_share <= drift <= 1.
    drift = when(col("drift") > 1, 1.0).otherwise(col("drift"))
    clamped_metrics = {"drift": drift, "new_share": least("new_share", drift)}
    return fields_df.join(distances_df, "feature", "left").withColumns(clamped_metrics)
