"""Incrementally loaded, append-only storage for the clean table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, unix_micros

from flightlag.operators.cleaning import FINGERPRINT_COL, clean, distinct_reports
from flightlag.schemas import CLEAN_SCHEMA, REPORT_SCHEMA, to_ddl
from flightlag.session import persisted
from flightlag.sources import storage

PARTITION_COLUMNS = ("Year", "Month")
# The filing time is stored as epoch microseconds so that Parquet keeps min/max statistics for it.
_FILED_AT_COLUMN = "report_filed_micros"
_STORED_SCHEMA = {
    **CLEAN_SCHEMA,
    _FILED_AT_COLUMN: "bigint",
    FINGERPRINT_COL: "struct<high: bigint, low: bigint>",
}


class CleanTable:
    """Parquet table of clean flights at `path`, partitioned by year and month.

    Each row is stored with the fingerprint of its raw report, which makes loads idempotent:
    repeating a load, or resuming one after a partial write, appends only the missing rows.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        """Read the clean flights, equivalent to cleaning all added reports in a single batch."""
        return self._stored().select(*CLEAN_SCHEMA)

    def add(self, reports: DataFrame) -> None:
        """Clean `reports` and append rows that are not already stored to their month partitions."""
        filed_micros = coalesce(unix_micros("filed_at"), lit(0)).alias(_FILED_AT_COLUMN)
        # Use a fixed column order so that fingerprints match across loads.
        deduped = distinct_reports(
            reports.selectExpr(*REPORT_SCHEMA), [*CLEAN_SCHEMA, filed_micros]
        )
        cleaned = clean(deduped, carry=[_FILED_AT_COLUMN, FINGERPRINT_COL])
        if not storage.first_data_file(self._spark, self._path):
            self._append(cleaned)
            return
        with persisted(cleaned):
            self._append(
                cleaned.join(
                    self._possible_copies(cleaned), FINGERPRINT_COL, "left_anti"
                )
            )

    def _possible_copies(self, df: DataFrame) -> DataFrame:
        """Return the stored fingerprints that could match rows in `df`.

        Duplicates share a month and filing time, so partition pruning skips other months and
        Parquet min/max statistics skip earlier loads.
        """
        months, start, end = df.agg(
            collect_set(_year_month_key()),
            F.min(_FILED_AT_COLUMN),
            F.max(_FILED_AT_COLUMN),
        ).first()
        same_period = _year_month_key().isin(months) & col(_FILED_AT_COLUMN).between(
            start, end
        )
        return self._stored().filter(same_period).select(FINGERPRINT_COL)

    def _append(self, df: DataFrame) -> None:
        rebalanced = df.selectExpr(*_STORED_SCHEMA).hint(
            "rebalance", *PARTITION_COLUMNS
        )
        rebalanced.write.partitionBy(*PARTITION_COLUMNS).mode("append").parquet(
            self._path
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(to_ddl(_STORED_SCHEMA)).parquet(self._path)


def _year_month_key() -> Column:
    """Encode year and month as a single unique bigint key."""
    return col("Year").cast("bigint") * 2**32 + col("Month")
