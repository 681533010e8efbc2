"""Pearson and Spearman correlation of many columns in one pass over the rows."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from flightlag.functions.values import is_not_missing
from flightlag.operators import moments
from flightlag.operators.ordering import cumulative_value_counts
from flightlag.schemas import to_ddl
from flightlag.session import literal_table, materialize

MAX_GROUPS_PER_TASK = 10_000
MAX_BROADCAST_RANKS = 100_000

# Pickle the moments module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(moments)


def pair_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``corr`` and ``n_rows`` per group and pair, ``col_a`` before ``col_b``.

    The correlation is null if a column is constant or has a missing value. Each task aggregates
    its rows into partial moments with one matrix product per batch. Only the moments are
    shuffled, so group size does not matter.
    """
    # Prefix the value columns, since they may also be grouping keys.
    numeric_df = df.select(
        *by, *(col(name).cast("double").alias(f"_{name}") for name in columns)
    )
    key_types = dict(numeric_df.dtypes[: len(by)])
    partial_moments = numeric_df.mapInArrow(
        partial(
            moments.task_moments, by=by, names=columns, max_groups=MAX_GROUPS_PER_TASK
        ),
        to_ddl(key_types | moments.MOMENTS_SCHEMA),
    )
    pairs = _merge_moments(partial_moments, [*by, "col_a", "col_b"])
    clamped = greatest(lit(-1.0), least(lit(1.0), "corr"))
    return pairs.withColumn("corr", when(is_not_missing("corr"), clamped))


def _merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the per-task moments into ``n_rows`` and ``corr`` for each column pair.

    Means are shifted by those of the task with the most rows, which keeps the merge exact for a
    constant column and numerically stable for values far from zero.
    """
    largest = F.max(struct("n", "mean_a", "mean_b")).over(Window.partitionBy(*keys))
    shifted = partial_moments.withColumns(
        {
            f"shift_{side}": col(f"mean_{side}") - largest[f"mean_{side}"]
            for side in "ab"
        }
    )

    def comoment(x: str, y: str) -> Column:
        n = col("n")
        shift_x = col(f"shift_{x}")
        shift_y = col(f"shift_{y}")
        shifted_sum = F.sum(col(f"sum_{x}{y}") + n * shift_x * shift_y)
        return shifted_sum - F.sum(n * shift_x) * F.sum(n * shift_y) / F.sum(n)

    corr = try_divide(
        comoment("a", "b"), sqrt(comoment("a", "a")) * sqrt(comoment("b", "b"))
    )
    return shifted.groupBy(*keys).agg(F.sum("n").alias("n_rows"), corr.alias("corr"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson's ``corr`` for each ordered pair ``col_a``, ``col_b``; 1.0 on the diagonal."""
    cell_schema = {"col_a": "string", "col_b": "string"}
    cells = literal_table(df.sparkSession, product(columns, repeat=2), cell_schema)
    symmetric_pairs = array(
        struct("col_a", "col_b"),
        struct(col("col_b").alias("col_a"), col("col_a").alias("col_b")),
    )
    correlations = pair_correlations(df, columns).select(
        inline(symmetric_pairs), "corr"
    )
    on_diagonal = col("col_a") == col("col_b")
    return cells.join(correlations, list(cell_schema), "left").withColumn(
        "corr", when(on_diagonal, 1.0).otherwise(col("corr"))
    )


def rank_correlation_matrix(
    df: DataFrame, columns: Sequence[str], max_broadcast: int = MAX_BROADCAST_RANKS
) -> DataFrame:
    """Compute Spearman's correlation from exact ranks, with the schema of `correlation_matrix`."""
    return correlation_matrix(to_average_ranks(df, columns, max_broadcast), columns)


def to_average_ranks(
    df: DataFrame, columns: Sequence[str], max_broadcast: int = MAX_BROADCAST_RANKS
) -> DataFrame:
    """Return `columns` with each value replaced by its rank, using the average rank for ties.

    Only distinct values are sorted. Columns with at most `max_broadcast` distinct values use a
    broadcast join. The others use a sort-merge join, where Spark can split skewed partitions.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    values = numeric_df.unpivot([], list(columns), "column", "value").filter(
        isnotnull("value")
    )
    rank = col("n_before") + (col("n") + 1) / 2
    ranks = materialize(
        cumulative_value_counts(values, ["column"], "value").select(
            "column", "value", rank.alias("rank")
        )
    )
    distinct_counts = dict(ranks.groupBy("column").count().collect())
    for name in columns:
        lookup = ranks.filter(col("column") == name).select(
            col("value").alias(name), col("rank").alias(f"{name}_rank")
        )
        strategy = (
            "broadcast" if distinct_counts.get(name, 0) <= max_broadcast else "merge"
        )
        numeric_df = numeric_df.join(lookup.hint(strategy), name, "left")
    return numeric_df.select(*(col(f"{name}_rank").alias(name) for name in columns))
