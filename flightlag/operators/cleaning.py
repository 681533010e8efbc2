"""Deduplicate and clean raw flight records."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, lit

from flightlag.functions.clock import delay_minutes, hhmm_to_minutes
from flightlag.functions.values import fingerprint, is_missing_sql, quoted
from flightlag.schemas import CLEAN_SCHEMA, CLOCK_TIME_COLUMNS

FINGERPRINT_COL = "report_fingerprint"
COPY_COUNT_COL = "_copies"

# Fields compared per task, at about 10 bytes each. Spark streams shuffle writes for up to 200
# partitions but buffers rows beyond that, so tasks grow to the maximum size before exceeding 200.
FIELDS_PER_TASK = 6_000_000
MAX_FIELDS_PER_TASK = 40_000_000
_STREAMED_PARTITIONS = 200
# A row is a hot key if it occurs this often in a sample of `_DRAWS_PER_TASK` rows per task.
_FREQUENT_DRAWS, _DRAWS_PER_TASK = 10, 50
_MAX_HOT_KEYS = 1000
# A row can only be a hot key if its leading fields are, and those are much cheaper to read.
_LEADING_FIELDS = 8
_SHUFFLE_KEY_COL = "_route"

# Maps each delay column to the actual and scheduled time columns it is recomputed from.
DELAY_CLOCKS = {
    "DepDelay": ("DepTime", "CRSDepTime"),
    "ArrDelay": ("ArrTime", "CRSArrTime"),
}


def prepare(raw_df: DataFrame, wrap: bool = False) -> DataFrame:
    """Build the clean table, with one row per distinct, complete record.

    Deduplication runs first, so records that differ only in a dropped column are both kept.
    """
    return clean(drop_duplicates(raw_df), wrap)


def prepare_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` of the `prepare` output, shuffling only those and a row fingerprint."""
    fingerprinted_df = raw_df.withColumn(FINGERPRINT_COL, fingerprint(raw_df.columns))
    clean_df = clean(fingerprinted_df, carry=[FINGERPRINT_COL])
    return clean_df.select(*columns, FINGERPRINT_COL).distinct().drop(FINGERPRINT_COL)


def clean(
    raw_df: DataFrame, wrap: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Apply the row-level steps of `prepare`, passing through the `carry` columns."""
    converted_df = convert_clocks(select_clean_columns(raw_df, carry), wrap)
    return drop_incomplete(converted_df, get_clean_columns(raw_df))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns."""
    return count_duplicates(df).drop(COPY_COUNT_COL)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `COPY_COUNT_COL`.

    A plain groupBy would hold a whole input split of wide, mostly distinct rows in memory, so rows
    are first hash-partitioned into tasks of bounded size. Only hot keys found by sampling are
    pre-aggregated before the shuffle. Hashing and sampling only affect how rows are distributed;
    duplicates are still identified by comparing full rows.
    """
    columns = [*map(quoted, df.columns)]
    copy_count = count("*").alias(COPY_COUNT_COL)
    n_rows = 0 if df.isStreaming else df.count()
    n_fields = n_rows * len(columns)
    if n_fields <= 4 * FIELDS_PER_TASK:
        return df.groupBy(*columns).agg(copy_count)
    n_partitions = max(
        min(math.ceil(n_fields / FIELDS_PER_TASK), _STREAMED_PARTITIONS),
        math.ceil(n_fields / MAX_FIELDS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    fraction = min(1.0, _DRAWS_PER_TASK * n_partitions / n_rows)
    hot_prefixes = _find_hot_keys(df, columns[:_LEADING_FIELDS], fraction)
    hot_keys = _find_hot_keys(df, columns, fraction) if hot_prefixes else []

    def count_occurrences(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(_SHUFFLE_KEY_COL, *columns)
            .agg(copy_count)
            .drop(_SHUFFLE_KEY_COL)
        )

    keyed_df = df.select("*", _route(columns))
    is_hot_key = col(_SHUFFLE_KEY_COL).isin(hot_keys)
    non_skewed_df = count_occurrences(
        keyed_df.filter(~is_hot_key).repartition(n_partitions, _SHUFFLE_KEY_COL)
    )
    return (
        non_skewed_df.union(count_occurrences(keyed_df.filter(is_hot_key)))
        if hot_keys
        else non_skewed_df
    )


def _route(columns: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(columns)})").alias(_SHUFFLE_KEY_COL)


def _find_hot_keys(df: DataFrame, columns: Sequence[str], fraction: float) -> list[int]:
    """Return the frequent hashes of `columns` in a sample of rows, reading only those columns."""
    key_counts_df = (
        df.select(*columns).sample(fraction, seed=0).groupBy(_route(columns)).count()
    )
    hot_keys_df = key_counts_df.filter(col("count") >= _FREQUENT_DRAWS).orderBy(
        desc("count")
    )
    return [row[_SHUFFLE_KEY_COL] for row in hot_keys_df.take(_MAX_HOT_KEYS)]


def distinct_reports(df: DataFrame, columns: Iterable[Column | str]) -> DataFrame:
    """Return `columns` and a fingerprint for each distinct record.

    A query that needs five of 120 columns shuffles those five plus 16 bytes instead of full rows.
    """
    return df.select(
        *columns, fingerprint(df.columns).alias(FINGERPRINT_COL)
    ).distinct()


def get_clean_columns(df: DataFrame) -> list[str]:
    """Return the `CLEAN_SCHEMA` columns in `df`. All except ``flight_id`` are required."""
    present = set(df.columns)
    missing = [
        name for name in CLEAN_SCHEMA if name not in present and name != "flight_id"
    ]
    if missing:
        raise ValueError(f"The flights lack the columns {', '.join(missing)}")
    return [name for name in CLEAN_SCHEMA if name in present]


def select_clean_columns(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Drop IDs, redundant delay measures, diversion stops and delay causes."""
    return df.selectExpr(*map(quoted, [*get_clean_columns(df), *carry]))


def convert_clocks(df: DataFrame, wrap: bool = False) -> DataFrame:
    """Convert the four HHMM time columns to minutes and recompute the delays from them."""
    minutes = {name: hhmm_to_minutes(col(name)) for name in CLOCK_TIME_COLUMNS}
    delays = {
        name: delay_minutes(minutes[actual], minutes[scheduled], wrap)
        for name, (actual, scheduled) in DELAY_CLOCKS.items()
    }
    converted = {**minutes, **delays}
    return df.withColumns(
        {name: value.cast(CLEAN_SCHEMA[name]) for name, value in converted.items()}
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, or in any of `subset`. Empty strings are kept."""
    return df.dropna(subset=list(subset) if subset else None)


def is_complete(raw_df: DataFrame) -> Column:
    """Return a predicate for the raw records that `clean` keeps. Reported delays are ignored."""
    dtypes = dict(raw_df.dtypes)
    required = [name for name in get_clean_columns(raw_df) if name not in DELAY_CLOCKS]
    return ~expr(" OR ".join(is_missing_sql(name, dtypes[name]) for name in required))


def row_counts(copy_count: Column, complete_flag: Column) -> list[Column]:
    """Return aggregates over deduplicated records for the raw, distinct and clean row counts."""
    return [
        coalesce(F.sum(copy_count), lit(0)).alias("raw_rows"),
        count("*").alias("distinct_rows"),
        count_if(complete_flag).alias("clean_rows"),
    ]
