"""The preparation job: build the clean table and the streaming sample from raw reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from flightlag.operators import cleaning, csv_lines
from flightlag.operators.sampling import take_sample
from flightlag.schemas import REPORT_SCHEMA
from flightlag.session import persisted
from flightlag.sources.csv_files import read_csv, read_lines, write_csv
from flightlag.sources.storage import check_no_overlap
from flightlag.sources.tables import describe_columns, read_reports, overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """The written clean table and the row counts at each cleaning step."""

    flights: DataFrame
    raw_rows: int = 0
    distinct_rows: int = 0
    clean_rows: int = 0


def prepare_reports(
    spark: SparkSession,
    source: str,
    clean_path: str,
    sample_path: str,
    wrap_midnight: bool = False,
    single_file: bool = False,
) -> PreparationResult:
    """Clean the reports at `source` (Parquet or CSV with a header) and overwrite both outputs."""
    check_no_overlap(spark, [clean_path, sample_path], [source])
    reports = read_reports(spark, source)
    return _write_clean(reports, clean_path, sample_path, wrap_midnight, single_file)


def prepare_deliveries(
    spark: SparkSession,
    source: str,
    clean_path: str,
    sample_path: str,
    quarantine_path: str,
    wrap_midnight: bool = False,
    single_file: bool = False,
) -> PreparationResult:
    """Clean delivered CSV files using the declared schema and quarantine malformed lines."""
    check_no_overlap(spark, [clean_path, sample_path, quarantine_path], [source])
    with persisted(
        csv_lines.classify_lines(read_lines(spark, source), REPORT_SCHEMA)
    ) as lines:
        quarantine(csv_lines.rejected_lines(lines), quarantine_path)
        reports = csv_lines.parse_typed_records(lines, REPORT_SCHEMA)
        return _write_clean(
            reports, clean_path, sample_path, wrap_midnight, single_file
        )


def quarantine(rejected_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the rejected rows, and log the path and row count."""
    quarantined_df = overwrite_table(rejected_df, path)
    log.info("Rows set aside in %s: %d", path, quarantined_df.count())
    return quarantined_df


def write_sample(flights: DataFrame, path: str, n_rows: int | None = None) -> DataFrame:
    """Sample `flights`, overwrite the streaming sample at `path`, and read it back."""
    write_csv(take_sample(flights, n_rows=n_rows), path)
    return read_csv(flights.sparkSession, path, dict(flights.dtypes))


def _write_clean(
    reports: DataFrame,
    clean_path: str,
    sample_path: str,
    wrap_midnight: bool,
    single_file: bool,
) -> PreparationResult:
    """Write the clean table and sample, shuffling reports once and observing counts on write."""
    log.info("Input columns: %s", describe_columns(reports))
    counts = Observation()
    observed_df = cleaning.count_duplicates(reports).observe(
        counts,
        *cleaning.row_counts(
            col(cleaning.COPY_COUNT_COL), cleaning.is_complete(reports)
        )
    )
    flights = cleaning.clean(observed_df, wrap_midnight)
    # Only a job's final stage counts each task exactly once, so no shuffle may follow observe().
    write_csv(flights, clean_path, single_file)

    written_df = read_csv(reports.sparkSession, clean_path, dict(flights.dtypes))
    result = PreparationResult(written_df, **counts.get)
    log.info(
        "Rows as read: %d, without copies: %d, clean: %d",
        result.raw_rows,
        result.distinct_rows,
        result.clean_rows,
    )
    write_sample(result.flights, sample_path, result.clean_rows)
    return result
