"""Operational metrics that need raw report data not retained in the clean table.

Unless a function says otherwise, only the latest filing of each flight is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from flightlag.functions.delays import is_late
from flightlag.functions.values import nan_to_null
from flightlag.operators.filings import latest_filings
from flightlag.operators.ordering import running_totals
from flightlag.reports.punctuality import PERCENTS, late_arrivals, late_counts
from flightlag.schemas import DELAY_CAUSES

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def origin_rolling_late_rate(reports: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily late counts per origin and a rolling rate over the last `days` calendar days."""
    required_cols = ["Origin", "FlightDate", "ArrDelay"]
    filings = latest_filings(reports, required_cols).dropna(subset=required_cols)
    window = (
        Window.partitionBy("Origin")
        .orderBy(unix_date("FlightDate"))
        .rangeBetween(1 - days, 0)
    )
    n_flights = F.sum("n_flights").over(window)
    n_late = F.sum("n_late").over(window)
    return late_counts(filings, ["Origin", "FlightDate"]).withColumns(
        {
            f"n_flights_{days}d": n_flights,
            f"n_late_{days}d": n_late,
            f"late_rate_{days}d": n_late / n_flights,
        }
    )


def delay_causes_by_airline(reports: DataFrame) -> DataFrame:
    """Sum the reported delay minutes of late arrivals by airline and cause."""
    late = late_arrivals(
        latest_filings(reports, ["Operating_Airline", "ArrDelay", *DELAY_CAUSES])
    )
    minutes = coalesce(nan_to_null("filed"), lit(0.0))
    causes = (
        late.unpivot("Operating_Airline", list(DELAY_CAUSES), "cause", "filed")
        .groupBy("Operating_Airline", "cause")
        .agg(count_if(minutes > 0).alias("n_flights"), F.sum(minutes).alias("minutes"))
    )
    total_minutes = F.sum("minutes").over(Window.partitionBy("Operating_Airline"))
    return causes.withColumn("share", try_divide("minutes", total_minutes))


def cancellation_rates(reports: DataFrame) -> DataFrame:
    """Summarize cancellations, diversions and the top cancellation code per month and origin."""
    key = ["Year", "Month", "Origin"]
    is_cancelled = col("Cancelled") == 1
    by_code = (
        latest_filings(reports, [*key, "Cancelled", "Diverted", "CancellationCode"])
        .groupBy(*key, when(is_cancelled, col("CancellationCode")).alias("code"))
        .agg(
            count("*").alias("n_flights"),
            count_if(is_cancelled).alias("n_cancelled"),
            count_if(col("Diverted") == 1).alias("n_diverted"),
        )
    )
    sort_key = when(isnotnull("code"), struct(-col("n_cancelled"), "code"))
    return by_code.groupBy(*key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_flights", "n_cancelled", "n_diverted")
        ),
        (F.sum("n_cancelled") / F.sum("n_flights")).alias("cancel_rate"),
        F.min(sort_key)["code"].alias("top_code"),
    )


def aircraft_delay_chains(reports: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive late arrivals per aircraft and day.

    Uses gaps and islands: late legs with the same number of preceding on-time legs form one run.
    Placeholder tail numbers can cause unbounded skew, so no day is sorted in a single task.
    """
    group_cols = ["Tail_Number", "FlightDate"]
    order_cols = ["CRSDepTime", "flight_id", "ArrDelay"]
    required_cols = [*group_cols, "CRSDepTime", "ArrDelay"]
    legs = (
        latest_filings(reports, required_cols)
        .dropna(subset=required_cols)
        .filter(col("Tail_Number") != "")
        .groupBy(*group_cols, *order_cols)
        .agg(
            count("*").alias("legs"),
            count_if(~is_late(col("ArrDelay"))).alias("punctual"),
        )
    )
    legs_with_totals = running_totals(
        legs, group_cols, order_cols, ["legs", "punctual"]
    )
    chains = (
        late_arrivals(legs_with_totals)
        .groupBy(*group_cols, "punctual_before")
        .agg(
            (F.min("legs_before") + 1).cast("int").alias("first_leg"),
            min_by("flight_id", "legs_before").alias("first_flight_id"),
            F.sum("legs").cast("int").alias("n_legs"),
            min_by("ArrDelay", "legs_before").alias("first_delay"),
            F.sum(col("ArrDelay") * col("legs")).alias("total_delay"),
        )
    )
    return chains.filter(col("n_legs") >= 2).drop("punctual_before")


def approx_delay_quantiles(
    reports: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate arrival delay percentiles per origin over all reports, without deduplication."""
    fractions = [percent / 100 for percent in percents]
    estimates = (
        reports.dropna(subset=["ArrDelay"])
        .groupBy("Origin")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("ArrDelay", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles = (
        col("quantiles")[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    )
    return estimates.select("Origin", "n_rows", *quantiles)
