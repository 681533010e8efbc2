"""Punctuality, operations and correlation queries."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators import cleaning, correlation
from flightlag.plans.explore import explore
from flightlag.reports import features, operations, punctuality
from flightlag.schemas import NUMERIC_COLUMNS
from flightlag.session import new_scratch_dir
from flightlag.sources.tables import read_table, table_path


def _read_reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flight_reports")


def _read_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flight_history")


def delays_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Count late arrivals by weekday, directly from raw reports."""
    flights = cleaning.prepare_columns(
        _read_reports(spark, tables), ["DayOfWeek", "ArrDelay"]
    )
    return punctuality.delays_by_weekday(flights)


def explore_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Run the exploration job and return the correlation matrix and weekday counts as one table."""
    source = table_path(tables, "flight_history")
    return explore(spark, source, new_scratch_dir(spark, "explore")).as_one_table()


def correlation_by_airline(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns per airline and year."""
    group_cols = ["Operating_Airline", "Year"]
    return correlation.pair_correlations(
        _read_history(spark, tables), NUMERIC_COLUMNS, group_cols
    )


def rank_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Spearman correlation matrix, which is far less sensitive to extreme delays."""
    return correlation.rank_correlation_matrix(
        _read_history(spark, tables), NUMERIC_COLUMNS
    )


def label_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate each candidate feature with the label and flag those known only after landing."""
    return features.label_correlations(_read_history(spark, tables))


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Count flights in each class at the label threshold and at four alternative thresholds."""
    return features.class_balance(
        _read_history(spark, tables), features.LABEL_THRESHOLDS
    )


def late_rate_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute late rates by month, weekday, airline and origin, with all subtotals."""
    return punctuality.late_rate_cube(_read_history(spark, tables))


def late_rate_by_season(spark: SparkSession, tables: str) -> DataFrame:
    """Compute late rates by season and time of day."""
    return punctuality.late_rate_by_season(_read_history(spark, tables))


def late_rate_by_departure_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Compute late rates by departure delay bucket and distance group."""
    return punctuality.late_rate_by_departure_delay(_read_history(spark, tables))


def airline_monthly_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank airlines by punctuality each month, with the previous month's rank and late rate."""
    return punctuality.airline_monthly_ranking(_read_history(spark, tables))


def top_late_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each airline's top ten routes by number of late arrivals."""
    return punctuality.top_late_routes(_read_history(spark, tables))


def route_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of arrival delay per route."""
    return punctuality.route_delay_percentiles(_read_history(spark, tables))


def approx_busiest_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Find routes with a large share of all late arrivals (heavy hitters) in bounded memory."""
    return punctuality.approx_busiest_routes(_read_history(spark, tables))


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate arrival delay percentiles per origin airport in bounded memory."""
    return operations.approx_delay_quantiles(_read_reports(spark, tables))


def origin_rolling_late_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rolling 7-day late rate per origin airport and day."""
    return operations.origin_rolling_late_rate(_read_reports(spark, tables))


def delay_causes_by_airline(spark: SparkSession, tables: str) -> DataFrame:
    """Sum delay minutes by airline and reported cause."""
    return operations.delay_causes_by_airline(_read_reports(spark, tables))


def cancellation_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize cancellations and diversions per airport and month."""
    return operations.cancellation_rates(_read_reports(spark, tables))


def aircraft_delay_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of consecutive late arrivals by the same aircraft within a day."""
    return operations.aircraft_delay_chains(_read_reports(spark, tables))
