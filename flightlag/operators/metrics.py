"""Classification metrics for scored flights, with the 0/1 column ``delayed`` as the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from flightlag.functions.values import divide_or_zero
from flightlag.operators.ordering import running_totals

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_COLUMNS = ("accuracy", "f1", "weighted_precision", "weighted_recall")
# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``, ignoring rows with a null input."""
    cells = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [count_if(cell).alias(name) for name, cell in zip(CONFUSION_COLUMNS, cells)]


def class_counts() -> list[Column]:
    """Return the aggregates ``n_late`` and ``n_on_time``."""
    is_late = col("delayed") == 1
    return [count_if(is_late).alias("n_late"), count_if(~is_late).alias("n_on_time")]


def accuracy() -> Column:
    """Compute accuracy from the confusion counts; null if they are all 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return try_divide(tp + tn, tp + fp + fn + tn)


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS` to a DataFrame of confusion counts.

    Precision, recall and F1 are averaged over both classes, weighted by support. A class whose
    metric is undefined contributes 0.
    """
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)

    def weight_by_support(late_metric: Column, on_time_metric: Column) -> Column:
        return try_divide(
            (tp + fn) * late_metric + (tn + fp) * on_time_metric, tp + fp + fn + tn
        )

    def compute_f1(n_correct: Column) -> Column:
        return divide_or_zero(2 * n_correct, 2 * n_correct + fp + fn)

    return counts.withColumns(
        {
            "accuracy": accuracy(),
            "f1": weight_by_support(compute_f1(tp), compute_f1(tn)),
            "weighted_precision": weight_by_support(
                divide_or_zero(tp, tp + fp), divide_or_zero(tn, tn + fn)
            ),
            "weighted_recall": accuracy(),
        }
    )


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "probability",
    threshold: float = 0.5,
) -> DataFrame:
    """Compute class counts, confusion counts, `METRIC_COLUMNS` and the exact ``auc`` per group.

    A row is predicted late if its score is strictly above `threshold`. AUC is the fraction of
    (late, on-time) pairs that the score ranks correctly, with ties counting half; it is null if
    either class is absent. Pairs are counted from running totals, without a cross join.
    """
    n_late = col("n_late")
    n_on_time = col("n_on_time")
    above = col(score) > threshold

    def sum_counts(count: Column, where: Column | None = None) -> Column:
        return coalesce(F.sum(count if where is None else when(where, count)), lit(0))

    cells = (
        sum_counts(n_late, above),
        sum_counts(n_on_time, above),
        sum_counts(n_late, ~above),
        sum_counts(n_on_time, ~above),
    )
    counts = (
        _placements(scored, by, score)
        .groupBy(*by)
        .agg(
            sum_counts(n_late).alias("n_late"),
            sum_counts(n_on_time).alias("n_on_time"),
            *(cell.alias(name) for name, cell in zip(CONFUSION_COLUMNS, cells)),
            _auc().alias("auc"),
        )
    )
    return with_classification_metrics(counts)


def auc_interval(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute the exact ``auc``, DeLong's ``std_error`` and a 95% confidence interval per group.

    ``std_error`` and the bounds ``low`` and ``high`` are null unless both classes have at least
    two rows.
    """

    def variance_of_mean(count_col: str, placement_col: str) -> Column:
        n = F.sum(count_col)
        placement = col(placement_col)
        mean = try_divide(F.sum(col(count_col) * placement), n)
        mean_square = try_divide(F.sum(col(count_col) * placement * placement), n)
        return when(n > 1, greatest(mean_square - mean * mean, lit(0.0)) / (n - 1))

    variance = variance_of_mean("n_late", "on_time_below") + variance_of_mean(
        "n_on_time", "late_below"
    )
    estimates = (
        _placements(scored, by, score)
        .groupBy(*by)
        .agg(
            F.sum("n_late").alias("n_late"),
            F.sum("n_on_time").alias("n_on_time"),
            _auc().alias("auc"),
            sqrt(variance).alias("std_error"),
        )
    )
    auc = col("auc")
    margin = Z_95 * col("std_error")
    return estimates.withColumns(
        {
            "low": when(margin.isNotNull(), greatest(auc - margin, lit(0.0))),
            "high": when(margin.isNotNull(), least(auc + margin, lit(1.0))),
        }
    )


def _placements(scored: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Return each distinct score with its class counts and the fraction of each class below it."""
    score_counts = scored.groupBy(*by, score).agg(*class_counts())
    totals = running_totals(score_counts, by, [score], ["n_late", "n_on_time"])

    def fraction_below(name: str) -> Column:
        return try_divide(col(f"{name}_before") + col(name) / 2, col(f"{name}_total"))

    return totals.withColumns(
        {
            "late_below": fraction_below("n_late"),
            "on_time_below": fraction_below("n_on_time"),
        }
    )


def _auc() -> Column:
    """Aggregate `_placements` into the AUC. Pair counts are doubles to avoid 64-bit overflow."""
    concordant_pairs = F.sum(
        col("n_late") * (col("n_on_time_before") + col("n_on_time") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("n_late").cast("double") * F.sum("n_on_time")
    )
