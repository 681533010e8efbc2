"""Skew-tolerant joins to group totals and top-N per group, for data with hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Totals
are already grouped by the join keys, so a plain join would send each group to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from flightlag.llm.corpus import get_shuffle_partitions
from flightlag.session import materialize

ROWS_PER_SALT = 100
# Limit on the hot keys to broadcast. Any other group holds at most 1 / MAX_HOT_GROUPS of all rows.
MAX_HOT_GROUPS = 100_000
_SALTS_PER_PARTITION = 4
_SALT_MERGE_FAN_IN = 16


def salted_join_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    size_col: str,
    spread_by: str = "doc_id",
    max_hot_groups: int = MAX_HOT_GROUPS,
) -> DataFrame:
    """Inner join `df` and `totals` on fixed-width `keys`, salting the hot keys.

    `totals` has one row per group, with its approximate row count in `size_col`. A hot group's
    rows are salted by hashing the `spread_by` column, and its totals are replicated for each salt.
    """
    keys, totals = list(keys), materialize(totals)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        totals.filter(col(size_col) > ROWS_PER_SALT)
        .orderBy(desc(size_col), *keys)
        .limit(max_hot_groups)
        .select(
            *keys,
            least(ceil(col(size_col) / ROWS_PER_SALT), lit(max_salts)).alias("_salts"),
        )
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(xxhash64(spread_by, *keys), n_salts))
    replicated_totals = add_salt(totals, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_totals, [*keys, "_salt"]).drop("_salt")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    spread_by: str,
) -> DataFrame:
    """Return the top `n` rows of each group with their ``rank``. `order_by` must have no ties.

    Each group is salted by the `spread_by` column, and the partial results are merged a few salts
    at a time, so no task sorts an entire group.
    """
    n_salts = get_shuffle_partitions(df.sparkSession) * _SALT_MERGE_FAN_IN
    while n_salts > 1:
        n_salts = -(-n_salts // _SALT_MERGE_FAN_IN)
        salted_window = Window.partitionBy(
            *keys, pmod(xxhash64(spread_by), lit(n_salts))
        )
        df = df.withColumn("rank", row_number().over(salted_window.orderBy(*order_by)))
        df = df.filter(col("rank") <= n)
    return df
