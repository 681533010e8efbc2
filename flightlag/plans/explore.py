"""The exploration job: the data behind the correlation heat map and the weekday chart."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightlag.operators.correlation import correlation_matrix
from flightlag.reports.punctuality import delays_by_weekday
from flightlag.schemas import NUMERIC_COLUMNS
from flightlag.sources.storage import check_no_overlap
from flightlag.sources.tables import describe_columns, read_clean, overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplorationResult:
    """The correlation and weekday reports written by the exploration job."""

    correlation: DataFrame
    late_by_weekday: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union both reports in long format: ``report``, ``item``, ``other_item``, ``value``."""

        def to_long_format(report_name: str, df: DataFrame) -> DataFrame:
            item_col, other_item_col, value_col = df.columns
            return df.select(
                lit(report_name).alias("report"),
                col(item_col).cast("string").alias("item"),
                col(other_item_col).alias("other_item"),
                col(value_col).cast("double").alias("value"),
            )

        correlation = to_long_format("correlation", self.correlation)
        return correlation.unionByName(
            to_long_format("late_by_weekday", self.late_by_weekday)
        )


def explore(spark: SparkSession, source: str, output: str) -> ExplorationResult:
    """Build both reports from the clean table at `source` and overwrite them under `output`."""
    correlation_path = f"{output}/correlation"
    weekday_path = f"{output}/late_by_weekday"
    check_no_overlap(spark, [correlation_path, weekday_path], [source])
    flights = read_clean(spark, source)
    log.info("Input columns: %s", describe_columns(flights))
    return ExplorationResult(
        overwrite_table(correlation_matrix(flights, NUMERIC_COLUMNS), correlation_path),
        overwrite_table(delays_by_weekday(flights), weekday_path),
    )
