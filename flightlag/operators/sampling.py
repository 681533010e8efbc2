"""Deterministic sampling and train/test splits, independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from flightlag.functions.values import quoted
from flightlag.session import materialize

SEED = 42
SAMPLE_SIZE = 1000
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

_HASH_BUCKETS = 2**32


def uniform_draw(names: Sequence[str], seed: int = SEED) -> Column:
    """Hash the columns in `names` to a deterministic pseudo-random number in [0, 1)."""
    return expr(
        f"pmod(xxhash64({seed}, {', '.join(map(quoted, names))}), {_HASH_BUCKETS}) / {_HASH_BUCKETS}"
    )


def take_sample(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED, n_rows: int | None = None
) -> DataFrame:
    """Return the `size` rows with the lowest hash values, or all rows if there are fewer.

    A plain limit would send `size` rows from every task to a single task, so rows are first
    filtered by a hash threshold, which is raised in the rare case that too few pass. Pass
    `n_rows`, if known, to avoid counting the input.
    """
    row_hash = uniform_draw(df.columns, seed)
    threshold = 4 * size / max(df.count() if n_rows is None else n_rows, 1)
    while True:
        candidates = (
            df.filter(row_hash < threshold)
            .orderBy(row_hash, *map(quoted, df.columns))
            .limit(size)
        )
        sample = materialize(candidates)
        if threshold >= 1 or sample.count() == size:
            return sample
        threshold *= 16


def id_columns(flights: DataFrame) -> list[str]:
    """Return ``["flight_id"]`` if the column exists, else ``[]``. Raw airline reports lack it."""
    return ["flight_id"] if "flight_id" in flights.columns else []


def is_held_out(
    flights: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Flag about `fraction` of the flights as holdout, keeping all rows of a flight together.

    In a table without flight ids, each distinct row counts as a flight.
    """
    return uniform_draw(id_columns(flights) or flights.columns, seed) < fraction


def with_split(flights: DataFrame, is_test: Column | None = None) -> DataFrame:
    """Add ``side``: "test" where `is_test` (by default a random 20% of flights), else "train"."""
    is_test = is_held_out(flights) if is_test is None else is_test
    return flights.withColumn("side", when(is_test, TEST).otherwise(TRAIN))


def in_latest_year(flights: DataFrame) -> Column:
    """Check whether a flight is in the table's most recent year."""
    return col("Year") == lit(flights.agg(F.max("Year")).first()[0])
