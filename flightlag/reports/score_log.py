"""Evaluation metrics per model version, computed from the score log.

Retried writes produce exact duplicate rows, so each ``score_id`` is counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    percentile_approx,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from flightlag.functions.clock import utc_month
from flightlag.functions.delays import delay_label
from flightlag.functions.values import is_not_missing, divide_or_zero
from flightlag.operators.metrics import (
    class_counts,
    confusion_counts,
    with_classification_metrics,
)
from flightlag.session import materialize

VERSION_COLUMN = "model_version"
DECISION_THRESHOLD = 0.5
# Probabilities are clipped to this lower bound to avoid log(0).
MIN_PROBABILITY = 1e-15
CALIBRATION_BINS = 10

# ROC thresholds are this many quantiles per class, each with a relative rank error of at most
# 1 / QUANTILE_ACCURACY. This keeps the AUC within 0.003 of the exact value.
THRESHOLDS_PER_CLASS = 500
QUANTILE_ACCURACY = 2000
# Thresholds take 8 KB per version and are broadcast for up to this many versions.
MAX_BROADCAST_VERSIONS = 1000


def labeled_scores(score_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated scores with a known probability and outcome, adding label ``delayed``."""
    label = delay_label(col("ArrDelay")).alias("delayed")
    valid = score_log.dropna(subset=["probability", "ArrDelay"])
    return valid.select(
        "score_id", VERSION_COLUMN, "probability", label, *extra_cols
    ).distinct()


def _is_correct() -> Column:
    return (col("probability") > DECISION_THRESHOLD) == (col("delayed") == 1)


def _squared_error() -> Column:
    return F.pow(col("probability") - col("delayed"), 2)


def classification_metrics(
    scores: DataFrame, by: Sequence[str] = (VERSION_COLUMN,)
) -> DataFrame:
    """Compute per-group confusion counts, accuracy and class-weighted metrics of `labeled_scores`."""
    counts = confusion_counts(
        col("delayed") == 1, col("probability") > DECISION_THRESHOLD
    )
    return with_classification_metrics(scores.groupBy(*by).agg(*counts))


def monthly_metrics(score_log: DataFrame) -> DataFrame:
    """Compute failed and labeled score counts and evaluation metrics per version and UTC month."""
    probability = col("probability")
    arr_delay = col("ArrDelay")
    is_labeled = is_not_missing(probability) & is_not_missing(arr_delay)
    scores = score_log.select(
        "score_id",
        VERSION_COLUMN,
        utc_month("scored_at").alias("month_start"),
        "probability",
        when(is_labeled, delay_label(arr_delay)).alias("delayed"),
    ).distinct()
    true_class_probability = when(col("delayed") == 1, probability).otherwise(
        1 - probability
    )
    loss = -log(greatest(true_class_probability, lit(MIN_PROBABILITY)))
    return scores.groupBy(VERSION_COLUMN, "month_start").agg(
        count("*").alias("n_scores"),
        count_if(~is_not_missing(probability)).alias("n_failed"),
        count("delayed").alias("n_judged"),
        avg("delayed").alias("late_rate"),
        avg(_is_correct().cast("int")).alias("accuracy"),
        avg(_squared_error()).alias("brier"),
        avg(when(isnotnull("delayed"), loss)).alias("log_loss"),
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute confusion counts and rates per version in 1% threshold steps, flagging the best F1.

    Each score is bucketed once, by the lowest threshold that it does not exceed. The counts at
    each threshold are then summed from those 102 buckets.
    """
    probability = col("probability")
    # Scaling by 100 can add floating-point error, so compare with the nearest threshold directly.
    nearest_pct = least(greatest(rint(probability * 100), lit(0.0)), lit(100.0))
    bucket = nearest_pct.cast("int") + (probability > nearest_pct / 100).cast("int")
    histograms = (
        scores.groupBy(VERSION_COLUMN, bucket.alias("place"))
        .agg(*class_counts())
        .groupBy(VERSION_COLUMN)
        .agg(collect_list(struct("place", "n_late", "n_on_time")).alias("places"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
    )

    def sum_counts(count_field: str, predicted_late: bool) -> Column:
        def add_bucket(acc: Column, entry: Column) -> Column:
            matches_prediction = (
                entry["place"] > col("threshold_pct")
            ) == predicted_late
            return acc + when(matches_prediction, entry[count_field]).otherwise(0)

        return aggregate("places", lit(0).cast("bigint"), add_bucket)

    confusion = histograms.select(
        VERSION_COLUMN,
        "threshold_pct",
        sum_counts("n_late", True).alias("tp"),
        sum_counts("n_on_time", True).alias("fp"),
        sum_counts("n_late", False).alias("fn"),
        sum_counts("n_on_time", False).alias("tn"),
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    rates = confusion.withColumns(
        {
            "late_precision": divide_or_zero(tp, tp + fp),
            "late_recall": divide_or_zero(tp, tp + fn),
            "false_alarm_rate": divide_or_zero(fp, fp + tn),
            "late_f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )
    rank_window = Window.partitionBy(VERSION_COLUMN).orderBy(
        desc("late_f1"), "threshold_pct"
    )
    return rates.withColumn("is_best", row_number().over(rank_window) == 1)


def calibration_table(scores: DataFrame) -> DataFrame:
    """Compute each version's predicted and observed rates per bin and expected calibration error."""
    bin_id = floor(col("probability") * CALIBRATION_BINS).cast("int")
    bins = scores.groupBy(
        VERSION_COLUMN,
        when(bin_id == CALIBRATION_BINS, bin_id - 1).otherwise(bin_id).alias("bin"),
    ).agg(
        count("*").alias("n_scores"),
        F.sum("delayed").alias("n_late"),
        avg("probability").alias("mean_probability"),
        avg("delayed").alias("late_rate"),
    )
    version_window = Window.partitionBy(VERSION_COLUMN)
    weighted_errors = col("n_scores") * F.abs(
        col("mean_probability") - col("late_rate")
    )
    error = F.sum(weighted_errors).over(version_window) / F.sum("n_scores").over(
        version_window
    )
    return bins.withColumn("calibration_error", error)


def version_comparison(score_log: DataFrame) -> DataFrame:
    """Compare each pair of versions on the flights both scored, using their latest scores.

    Flights are pre-aggregated by outcome pattern: which versions scored them and which were
    correct. Version pairs are then generated from those few aggregates instead of per flight.
    """
    valid = score_log.dropna(subset=["flight_id", "probability", "ArrDelay"])
    evaluation = struct(_is_correct().alias("right"), _squared_error().alias("error"))
    latest_scores = (
        valid.withColumn("delayed", delay_label(col("ArrDelay")))
        .groupBy("flight_id", VERSION_COLUMN)
        .agg(max_by(evaluation, struct("scored_at", "score_id")).alias("verdict"))
    )
    # Each flight now has at most one row per version.
    flights = latest_scores.groupBy("flight_id").agg(
        collect_list(struct(VERSION_COLUMN, "verdict.right", "verdict.error")).alias(
            "verdicts"
        )
    )
    outcome_pattern = arrays_zip(f"verdicts.{VERSION_COLUMN}", "verdicts.right").cast(
        "array<struct<rival: string, rival_right: boolean>>"
    )
    totals = (
        flights.filter(size("verdicts") > 1)
        .select(sort_array(outcome_pattern).alias("line_up"), inline("verdicts"))
        .groupBy("line_up", VERSION_COLUMN, "right")
        .agg(count("*").alias("n"), F.sum("error").alias("error"))
    )
    # Each pair appears as both (a, b) and (b, a), and each row holds its first version's errors.
    pairs = totals.select("*", inline("line_up")).filter(
        col(VERSION_COLUMN) != col("rival")
    )
    is_a = col(VERSION_COLUMN) < col("rival")
    a = col("right")
    b = col("rival_right")
    n_shared = F.sum(when(is_a, col("n")))
    outcomes = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    version_a = least(VERSION_COLUMN, "rival")
    version_b = greatest(VERSION_COLUMN, "rival")
    return pairs.groupBy(
        version_a.alias("version_a"), version_b.alias("version_b")
    ).agg(
        n_shared.alias("n_flights"),
        *(
            F.sum(when(is_a & outcome, col("n")).otherwise(0)).alias(name)
            for name, outcome in outcomes.items()
        ),
        (F.sum(when(is_a, col("error"))) / n_shared).alias("brier_a"),
        (F.sum(when(~is_a, col("error"))) / n_shared).alias("brier_b"),
    )


def roc_curves(
    scores: DataFrame, max_broadcast: int = MAX_BROADCAST_VERSIONS
) -> DataFrame:
    """Compute about 1,000 exact points on each version's ROC curve, and the resulting AUC.

    Thresholds are approximate quantiles of each class, so no interval between two points holds
    a large share of a class unless its scores tie. Versions missing either class are omitted.
    """
    scores = materialize(scores.select(VERSION_COLUMN, "probability", "delayed"))
    fractions = [(i + 1) / THRESHOLDS_PER_CLASS for i in range(THRESHOLDS_PER_CLASS)]
    thresholds = materialize(
        scores.groupBy(VERSION_COLUMN, "delayed")
        .agg(
            percentile_approx("probability", fractions, QUANTILE_ACCURACY).alias("cuts")
        )
        .groupBy(VERSION_COLUMN)
        .agg(collect_list("cuts").alias("cuts"))
        .filter(size("cuts") == 2)
        .withColumn("cuts", sort_array(array_distinct(flatten("cuts"))))
    )
    strategy = "broadcast" if thresholds.count() <= max_broadcast else "merge"
    bucketed = _count_thresholds_below(
        scores.join(thresholds.hint(strategy), VERSION_COLUMN), 2 * THRESHOLDS_PER_CLASS
    )
    return _build_roc_points(
        bucketed.groupBy(VERSION_COLUMN, "cuts_below").agg(*class_counts())
    )


def _build_roc_points(bucket_counts: DataFrame) -> DataFrame:
    """Build ROC points from the class counts of the roughly 1,000 buckets between thresholds."""
    version_window = Window.partitionBy(VERSION_COLUMN)
    cumulative_window = version_window.orderBy(desc("cuts_below"))
    n_late = F.sum("n_late").over(version_window)
    n_on_time = F.sum("n_on_time").over(version_window)
    true_positives = F.sum("n_late").over(cumulative_window)
    trapezoid = (
        col("n_on_time") / n_on_time * (true_positives - col("n_late") / 2) / n_late
    )
    points = bucket_counts.select(
        VERSION_COLUMN,
        row_number().over(cumulative_window).alias("point_no"),
        (F.sum("n_on_time").over(cumulative_window) / n_on_time).alias(
            "false_positive_rate"
        ),
        (true_positives / n_late).alias("true_positive_rate"),
        trapezoid.alias("area"),
        n_late.alias("n_late"),
        n_on_time.alias("n_on_time"),
    ).withColumn("auc", F.sum("area").over(version_window))

    # Prepend the (0, 0) point to each curve.
    rates = ("false_positive_rate", "true_positive_rate")
    point = struct("point_no", *rates)
    start = struct(lit(0).alias("point_no"), *(lit(0.0).alias(rate) for rate in rates))
    with_start = when(col("point_no") == 1, array(start, point)).otherwise(array(point))
    return points.select(
        VERSION_COLUMN, inline(with_start), "n_late", "n_on_time", "auc"
    )


def _count_thresholds_below(scores: DataFrame, max_thresholds: int) -> DataFrame:
    """Add ``cuts_below``, found by binary search in the sorted threshold array ``cuts``."""
    index = col("cuts_below")
    scores = scores.withColumn("cuts_below", lit(0))
    for bit in reversed(range(max_thresholds.bit_length())):
        is_below = get("cuts", index + 2**bit - 1) < col("probability")
        scores = scores.withColumn(
            "cuts_below", when(is_below, index + 2**bit).otherwise(index)
        )
    return scores
