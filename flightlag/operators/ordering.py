"""Running totals and ranks that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    when,
)

from flightlag.session import materialize

_PARTITION_COL = "_slice"
_GLOBAL_GROUP_COL = "_whole_table"


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total`` for each column in `sum_cols`.

    The first sums the preceding rows in the group, the second the whole group. `order_by` must
    be unique within a group, so aggregate ties first.

    Rows are range-partitioned by the sort order, which spreads a large group over many tasks.
    Sums are computed per partition, then offset for groups that span partitions. The partitions
    are eagerly materialized to shared storage so that their boundaries cannot change.
    """
    group_cols = list(by) or [_GLOBAL_GROUP_COL]
    df = df.withColumn(_GLOBAL_GROUP_COL, lit(0))
    repartitioned = df.repartitionByRange(*([slices] if slices else []), *by, *order_by)
    materialized = materialize(
        repartitioned.withColumn(_PARTITION_COL, spark_partition_id())
    )

    partition_keys = [_PARTITION_COL, *group_cols]
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    local_sums = materialized.withColumns(_sums_over(local_window, sum_cols))

    # Each boundary splits at most one group, so there are fewer than two rows per partition.
    offsets = broadcast(_partition_offsets(materialized, group_cols, sum_cols))
    join_condition = [
        col(name).eqNullSafe(col(f"_carried_{name}")) for name in partition_keys
    ]
    totals = {}
    for column in sum_cols:
        before_col = f"{column}_before"
        total_col = f"{column}_total"
        totals[before_col] = col(before_col) + coalesce(
            f"_carried_{before_col}", lit(0)
        )
        totals[total_col] = coalesce(f"_carried_{total_col}", total_col)
    joined = local_sums.join(offsets, join_condition, "left").withColumns(totals)
    return joined.drop(_PARTITION_COL, _GLOBAL_GROUP_COL, *offsets.columns)


def _partition_offsets(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return per-partition offsets and group totals for groups that span multiple partitions."""
    subtotals = df.groupBy(_PARTITION_COL, *group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        subtotals.withColumns(
            _sums_over(group_window.orderBy(_PARTITION_COL), sum_cols)
        )
        .withColumn("_pieces", count("*").over(group_window))
        .filter(col("_pieces") > 1)
    )
    return offsets.toDF(*(f"_carried_{name}" for name in offsets.columns))


def _sums_over(window: WindowSpec, sum_cols: Sequence[str]) -> dict[str, Column]:
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for column in sum_cols:
        sums[f"{column}_before"] = F.sum(column).over(running_frame) - col(column)
        sums[f"{column}_total"] = F.sum(column).over(full_frame)
    return sums


def cumulative_value_counts(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value per group with its count ``n``, ``n_before`` and ``n_total``."""
    counts = df.groupBy(*by, value_col).agg(count("*").alias("n"))
    return running_totals(counts, by, [value_col], ["n"])


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``n_rows`` and each percentile per group, taken at rank ceil(percent * n / 100)."""
    scaled_rank = 100 * (col("n_before") + col("n"))
    percentiles = [
        F.min(when(scaled_rank >= percent * col("n_total"), col(value_col))).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    cumulative_counts = cumulative_value_counts(df, by, value_col)
    return cumulative_counts.groupBy(*by).agg(F.sum("n").alias("n_rows"), *percentiles)
