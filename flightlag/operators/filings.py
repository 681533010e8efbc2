"""Deduplication of flights that have more than one filing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from flightlag.functions.values import nan_to_null
from flightlag.operators.cleaning import distinct_reports
from flightlag.schemas import REPORT_SCHEMA

# Columns of the current flights table. Ties on filed_at are broken by the greatest values,
# compared in this order.
CURRENT_COLUMNS = (
    "filed_at",
    "FlightDate",
    "Operating_Airline",
    "Origin",
    "Dest",
    "Tail_Number",
    "CRSDepTime",
    "DepTime",
    "CRSArrTime",
    "ArrTime",
    "Cancelled",
    "Diverted",
)


def latest_filings(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` of the distinct reports at each flight's latest ``filed_at``.

    A window would put all filings of a flight in one task. This join also partitions by filing
    time, allows the caller's filters to be pushed down, and lets Spark split skewed partitions.
    The hint stops Spark from broadcasting one row per flight based on the compressed file size.
    """
    join_keys = ["flight_id", "filed_at"]
    latest = reports.groupBy("flight_id").agg(F.max("filed_at").alias("filed_at"))
    deduplicated = distinct_reports(reports, [*join_keys, *columns])
    return deduplicated.join(latest.hint("merge"), join_keys, "left_semi")


def to_current_rows(reports: DataFrame) -> DataFrame:
    """Project reports to the schema of the current flights table, converting NaN to null."""
    columns = [
        nan_to_null(name).alias(name) if REPORT_SCHEMA[name] == "double" else col(name)
        for name in CURRENT_COLUMNS
    ]
    return reports.select(
        "flight_id", *columns, col("filed_at").alias("first_filed_at")
    )


def keep_current(rows: DataFrame) -> DataFrame:
    """Return one row per flight with its latest filing and its earliest filing time.

    The result can be merged again with more rows, in any order and any number of times.
    """
    return (
        rows.groupBy("flight_id")
        .agg(
            F.max(struct(*CURRENT_COLUMNS)).alias("winner"),
            F.min("first_filed_at").alias("first_filed_at"),
        )
        .select("flight_id", "winner.*", "first_filed_at")
    )


def filed_outcomes(reports: DataFrame) -> DataFrame:
    """Return the maximum arrival delay among each flight's latest filings, dropping nulls."""
    filing = struct("filed_at", nan_to_null("ArrDelay").alias("ArrDelay"))
    return (
        reports.groupBy("flight_id")
        .agg(F.max(filing)["ArrDelay"].alias("ArrDelay"))
        .dropna(subset=["ArrDelay"])
    )
