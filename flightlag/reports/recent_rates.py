"""Point-in-time rolling late rates for use as model features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from flightlag.functions.clock import utc_date
from flightlag.functions.delays import LABEL_DELAY_THRESHOLD
from flightlag.functions.values import nan_to_null
from flightlag.operators.cleaning import distinct_reports
from flightlag.session import materialize

LOOKBACK_DAYS = 28
GROUPS = {
    "airline": ["Operating_Airline"],
    "origin": ["Origin"],
    "route": ["Origin", "Dest"],
}
_CODE_COLUMNS = ["Operating_Airline", "Origin", "Dest"]


def recent_late_rates(
    reports: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each distinct dated report with its label and lookback features for `GROUPS`.

    The count ``<group>_n`` and ``<group>_late_rate`` cover flights in the previous
    `lookback_days`, using each flight's latest filing before midnight UTC on the report's date.
    Later filings, including corrections, are ignored. A null group key gets a zero count and a
    null rate.

    To avoid a flight-to-flight self-join, each filing is assigned a validity date range. Ranges
    are aggregated per group, expanded to daily totals, and joined back to the reports.
    """
    delayed = (
        (nan_to_null("ArrDelay") > LABEL_DELAY_THRESHOLD).cast("int").alias("delayed")
    )
    filings = materialize(
        distinct_reports(
            reports, ["flight_id", "filed_at", "FlightDate", *_CODE_COLUMNS, delayed]
        )
    )
    range_counts = materialize(_counts_by_date_range(filings, lookback_days))

    enriched = filings.dropna(subset=["FlightDate"])
    feature_cols = []
    for group, group_cols in GROUPS.items():
        count_col = f"{group}_n"
        rate_col = f"{group}_late_rate"
        sums = [F.sum(name).alias(name) for name in ("n", "n_late")]
        daily_rates = (
            range_counts.groupBy(*group_cols, "first_day", "last_day")
            .agg(*sums)
            .withColumn("FlightDate", explode(sequence("first_day", "last_day")))
            .groupBy(*group_cols, "FlightDate")
            .agg(
                F.sum("n").alias(count_col),
                (F.sum("n_late") / F.sum("n")).alias(rate_col),
            )
        )
        enriched = enriched.join(daily_rates, [*group_cols, "FlightDate"], "left")
        feature_cols += [coalesce(count_col, lit(0)).alias(count_col), rate_col]
    return enriched.select(
        "flight_id", "filed_at", "FlightDate", *feature_cols, "delayed"
    )


def _counts_by_date_range(filings: DataFrame, lookback_days: int) -> DataFrame:
    """Count total and delayed-flight filings per airline, route and validity date range."""
    # Only a day's last filing can be current at midnight, so keep one row per flight and day.
    daily = filings.groupBy("flight_id", utc_date("filed_at").alias("filed_on")).agg(
        F.max("filed_at").alias("filed_at")
    )
    replaced_on = lead("filed_on").over(
        Window.partitionBy("flight_id").orderBy("filed_on")
    )
    filing_history = daily.withColumn("replaced_on", replaced_on).hint("merge")
    date_bounds = {
        "first_day": date_add(greatest("filed_on", "FlightDate"), 1),
        "last_day": least("replaced_on", date_add("FlightDate", lookback_days)),
    }
    return (
        filings.dropna(subset=["FlightDate", "delayed"])
        .join(filing_history, ["flight_id", "filed_at"])
        .withColumns(date_bounds)
        .filter(col("first_day") <= col("last_day"))
        .groupBy(*_CODE_COLUMNS, *date_bounds)
        .agg(count("*").alias("n"), F.sum("delayed").alias("n_late"))
    )
