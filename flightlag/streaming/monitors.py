"""Monitoring metrics updated incrementally from the message stream.

Messages can arrive days late and must still be counted, so there are no watermarks. Executors hold
no state either: each micro-batch is aggregated and merged into the stored table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnull,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flightlag.functions.calendar import weekday_name
from flightlag.functions.clock import SECONDS_PER_DAY, utc_date
from flightlag.functions.delays import LABEL_DELAY_THRESHOLD, is_late
from flightlag.models.registry import Model
from flightlag.operators.messages import valid_records
from flightlag.operators.metrics import accuracy
from flightlag.streaming.jobs import StreamJob
from flightlag.streaming.serving import score_messages

EPISODE_GAP_MINUTES = 60


def _week_partition(timestamp_col: str) -> Column:
    """Return a timestamp's weekly partition, so that a merge reads only the weeks in its batch."""
    return floor(unix_seconds(timestamp_col) / (7 * SECONDS_PER_DAY))


def _window_start(minutes: int) -> Column:
    """Return the start of the UTC-aligned tumbling window of `minutes` containing ``sent_at``."""
    sent_micros = unix_micros("sent_at")
    return timestamp_micros(sent_micros - pmod(sent_micros, lit(minutes * 60 * 10**6)))


def _with_condition_flags(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` with a 0/1 flag column per condition, and a sum expression for each flag."""
    flags = {
        name: when(condition, 1).otherwise(0) for name, condition in conditions.items()
    }
    return df.withColumns(flags), {name: F.sum(name) for name in flags}


def track_weekdays(messages_df: DataFrame, job: StreamJob) -> StreamingQuery:
    """Track the count and rate of late arrivals per weekday, for messages with an ``ArrDelay``."""
    labelled_df = valid_records(messages_df).dropna(subset=["ArrDelay"])
    weekday_df = labelled_df.withColumn("day_name", weekday_name(col("DayOfWeek")))
    flagged_df, aggs = _with_condition_flags(
        weekday_df, n_flights=lit(True), n_delayed=is_late(col("ArrDelay"))
    )
    derived_cols = {"delayed_rate": col("n_delayed") / col("n_flights")}
    return job.accumulate(
        flagged_df.select("DayOfWeek", "day_name", *aggs),
        ["DayOfWeek", "day_name"],
        aggs,
        derived_cols,
    )


def track_hourly_predictions(
    messages_df: DataFrame, model: Model, job: StreamJob
) -> StreamingQuery:
    """Track the predicted and expected number of late arrivals per origin airport and UTC hour."""
    scored_df = model.score(valid_records(messages_df)).withColumns(
        {"window_start": _window_start(60), "expected_late": col("probability")}
    )
    flagged_df, aggs = _with_condition_flags(
        scored_df, n_scored=lit(True), n_predicted_late=col("prediction") == 1
    )
    keys = ["Origin", "window_start"]
    aggs = aggs | {"expected_late": F.sum("expected_late")}
    return job.accumulate(
        flagged_df.select(*keys, *aggs),
        keys,
        aggs,
        part=_week_partition("window_start"),
    )


def track_accuracy(
    messages_df: DataFrame, model: Model, job: StreamJob
) -> StreamingQuery:
    """Track the model's confusion matrix per UTC day, using ``ArrDelay`` as ground truth."""
    actual_late = col("ArrDelay") > LABEL_DELAY_THRESHOLD
    predicted_late = col("prediction") == 1.0
    flagged_df, aggs = _with_condition_flags(
        score_messages(messages_df, model),
        n_messages=lit(True),
        n_invalid=~col("is_valid"),
        n_unlabelled=col("is_valid") & isnull("ArrDelay"),
        tp=actual_late & predicted_late,
        fp=~actual_late & predicted_late,
        fn=actual_late & ~predicted_late,
        tn=~actual_late & ~predicted_late,
    )
    dated_df = flagged_df.select(utc_date("sent_at").alias("sent_date"), *aggs)
    return job.accumulate(dated_df, ["sent_date"], aggs, {"accuracy": accuracy()})


def track_delayed_departures(
    messages_df: DataFrame, job: StreamJob, gap_minutes: int = EPISODE_GAP_MINUTES
) -> StreamingQuery:
    """Aggregate delayed departures per airport and tumbling window, for `delay_episodes`.

    The window length equals the episode gap, so a window never spans two episodes. Unlike session
    windows, these are pre-aggregated before the shuffle, and a late message updates only one.
    """
    delayed_df = valid_records(messages_df).filter(
        (col("DepDelay") > LABEL_DELAY_THRESHOLD) & (col("Origin") != "")
    )
    windowed_df = delayed_df.select(
        "Origin",
        _window_start(gap_minutes).alias("slot"),
        col("sent_at").alias("first_sent_at"),
        col("sent_at").alias("last_sent_at"),
        lit(1).alias("n_messages"),
        col("DepDelay").alias("max_dep_delay"),
    )
    return job.accumulate(
        windowed_df, ["Origin", "slot"], _episode_aggs(), part=_week_partition("slot")
    )


def _episode_aggs() -> dict[str, Column]:
    """Return the aggregations that roll up delayed departures or their partial aggregates."""
    return {
        "first_sent_at": F.min("first_sent_at"),
        "last_sent_at": F.max("last_sent_at"),
        "n_messages": F.sum("n_messages"),
        "max_dep_delay": F.max("max_dep_delay"),
    }


def delay_episodes(
    slots_df: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Sessionize `track_delayed_departures` output into episodes, split at gaps over `gap_minutes`."""
    origin_window = Window.partitionBy("Origin").orderBy("slot")
    prev_sent_at = lag("last_sent_at").over(origin_window)
    gap_micros = unix_micros("first_sent_at") - unix_micros(prev_sent_at)
    return (
        slots_df.withColumn("opens", gap_micros > gap_minutes * 60 * 10**6)
        .withColumn("episode", count_if("opens").over(origin_window))
        .groupBy("Origin", "episode")
        .agg(*(expr.alias(name) for name, expr in _episode_aggs().items()))
        .drop("episode")
    )
