"""Queries that run individual pipeline steps, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.models.inputs import STANDARD_FEATURES
from flightlag.operators import cleaning, correlation, messages
from flightlag.reports.punctuality import late_arrivals
from flightlag.schemas import NUMERIC_COLUMNS, RECORD_FIELDS
from flightlag.sources.tables import read_table


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Remove exact duplicates from the raw reports, keeping all columns."""
    return cleaning.drop_duplicates(read_table(spark, tables, "flight_reports"))


def drop_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select the clean table's columns from the raw reports without converting their values."""
    return cleaning.select_clean_columns(read_table(spark, tables, "flight_reports"))


def drop_null_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows of `drop_columns` whose raw values contain no null or NaN."""
    return cleaning.drop_incomplete(drop_columns(spark, tables))


def filter_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the clean flights that punctuality reports count as late."""
    return late_arrivals(read_table(spark, tables, "flight_history"))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the clean table's numeric columns."""
    return correlation.correlation_matrix(
        read_table(spark, tables, "flight_history"), NUMERIC_COLUMNS
    )


def select_model_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select the nine features and the label, as passed to the feature transform."""
    features_df = STANDARD_FEATURES.derive(
        STANDARD_FEATURES.model_table(read_table(spark, tables, "flight_history"))
    )
    return features_df.select(*STANDARD_FEATURES.names, "delayed")


def json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Serialize each clean flight to the JSON payload that would be published."""
    return messages.encode_flights(read_table(spark, tables, "flight_history"))


def json_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each message's scoring fields as raw strings, without validation or defaults."""
    parsed_df = messages.parse_payloads(
        read_table(spark, tables, "flight_messages"), RECORD_FIELDS
    )
    return parsed_df.select("message_id", *(f"fields.{name}" for name in RECORD_FIELDS))


def coerce_with_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Decode all messages into typed scoring records in a single batch."""
    records_df = messages.decode_messages(read_table(spark, tables, "flight_messages"))
    return records_df.select("message_id", "sent_at", "is_valid", *RECORD_FIELDS)
