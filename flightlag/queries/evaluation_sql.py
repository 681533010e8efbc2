"""DuckDB SQL equivalents of the `evaluation` queries."""

from flightlag.queries.shared_sql import (
    VALID_RECORDS,
    confusion_counts_sql,
    score_sql,
    tree_scores,
)
from flightlag.schemas import CODE_COLUMNS

_LABELED_SCORES = """
    SELECT DISTINCT *, ArrDelay > 25 AS late, CAST(ArrDelay > 25 AS INT) AS y
    FROM score_log WHERE NOT isnan(probability) AND NOT isnan(ArrDelay)
"""
_CLASS_COUNTS = (
    "count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late) AS n_on_time"
)
_ACCURACY = "(tp + tn) / (tp + fp + fn + tn) AS accuracy"
_WEIGHTED_F1 = """((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
    + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / (tp + fp + fn + tn) AS f1"""

# ROC AUC via the rank-sum (Mann-Whitney U) formula. Expects rows from `_with_average_rank`.
_AUC = """(sum(mean_rank) FILTER (late) - count(*) FILTER (late) * (count(*) FILTER (late) + 1) / 2)
    / nullif(count(*) FILTER (late) * count(*) FILTER (NOT late), 0)"""


def _average_rank(by: str, score_col: str) -> str:
    return f"""(rank() OVER (PARTITION BY {by} ORDER BY {score_col})
        + (count(*) OVER (PARTITION BY {by}, {score_col}) - 1) / 2)"""


def _with_average_rank(query: str, by: str, score_col: str = "probability") -> str:
    return f"SELECT *, {_average_rank(by, score_col)} AS mean_rank FROM ({query})"


AUC_BY_VERSION = f"""
    SELECT model_version, {_CLASS_COUNTS}, {_AUC} AS auc
    FROM ({_with_average_rank(_LABELED_SCORES, "model_version")}) GROUP BY model_version
"""

AUC_INTERVALS = f"""
    WITH placed AS (
        SELECT *, mean_rank - {_average_rank("model_version, late", "probability")} AS others_below
        FROM ({_with_average_rank(_LABELED_SCORES, "model_version")})
    )
    SELECT *, CASE WHEN std_error IS NOT NULL THEN greatest(auc - 1.96 * std_error, 0) END AS low,
        CASE WHEN std_error IS NOT NULL THEN least(auc + 1.96 * std_error, 1) END AS high
    FROM (
        SELECT model_version, {_CLASS_COUNTS}, {_AUC} AS auc,
            sqrt(var_samp(others_below) FILTER (late) / n_on_time / n_on_time / n_late
                + var_samp(others_below) FILTER (NOT late) / n_late / n_late / n_on_time
            ) AS std_error
        FROM placed GROUP BY model_version
    )
"""

# The full ROC curves. `auc_roc_binned` uses a subset of these points.
FULL_ROC_CURVES = f"""
    SELECT DISTINCT model_version,
        sum(1 - y) OVER from_top / sum(1 - y) OVER (PARTITION BY model_version)
            AS false_positive_rate,
        sum(y) OVER from_top / sum(y) OVER (PARTITION BY model_version) AS true_positive_rate
    FROM ({_LABELED_SCORES}) WINDOW from_top AS (PARTITION BY model_version ORDER BY probability DESC)
"""

METRICS_BY_VERSION = f"""
    SELECT *, {_ACCURACY}, {_WEIGHTED_F1},
        ((tp + fn) * coalesce(tp / nullif(tp + fp, 0), 0)
            + (tn + fp) * coalesce(tn / nullif(tn + fn, 0), 0)) / (tp + fp + fn + tn)
            AS weighted_precision,
        ((tp + fn) * coalesce(tp / nullif(tp + fn, 0), 0)
            + (tn + fp) * coalesce(tn / nullif(tn + fp, 0), 0)) / (tp + fp + fn + tn)
            AS weighted_recall
    FROM (
        SELECT model_version, {confusion_counts_sql("late", "probability > 0.5")}
        FROM ({_LABELED_SCORES}) GROUP BY model_version
    )
"""

METRICS_BY_ORIGIN = f"""
    SELECT model_version, Origin, {confusion_counts_sql("late", "probability > 0.5")},
        {_ACCURACY}, {_AUC} AS auc
    FROM ({_with_average_rank(_LABELED_SCORES, "model_version, Origin")}) GROUP BY model_version, Origin
"""

METRICS_BY_MONTH = """
    SELECT model_version,
        CAST(date_trunc('month', make_timestamp(epoch_us(scored_at))) AS DATE) AS month_start,
        count(*) AS n_scores, count(*) FILTER (p IS NULL) AS n_failed, count(y) AS n_judged,
        avg(y) AS late_rate, avg(CAST((p > 0.5) = (y = 1) AS INT)) AS accuracy,
        avg((p - y) ** 2) AS brier,
        avg(-ln(greatest(CASE y WHEN 1 THEN p ELSE 1 - p END, 1e-15))) FILTER (y >= 0) AS log_loss
    FROM (
        SELECT DISTINCT *, nullif(probability, 'NaN') AS p,
            CASE WHEN NOT isnan(probability + ArrDelay) THEN CAST(ArrDelay > 25 AS INT) END AS y
        FROM score_log
    ) GROUP BY 1, 2
"""

METRICS_BY_THRESHOLD = f"""
    SELECT *, row_number() OVER (
        PARTITION BY model_version ORDER BY late_f1 DESC, threshold_pct) = 1 AS is_best
    FROM (
        SELECT model_version, CAST(pct AS INT) AS threshold_pct,
            {confusion_counts_sql("late", "probability > CAST(pct AS DOUBLE) / 100")},
            coalesce(tp / nullif(tp + fp, 0), 0) AS late_precision,
            coalesce(tp / nullif(tp + fn, 0), 0) AS late_recall,
            coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate,
            coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS late_f1
        FROM ({_LABELED_SCORES}), range(101) thresholds(pct) GROUP BY model_version, pct
    )
"""

CALIBRATION = f"""
    SELECT *, sum(n_scores * abs(mean_probability - late_rate)) OVER (PARTITION BY model_version)
        / sum(n_scores) OVER (PARTITION BY model_version) AS calibration_error
    FROM (
        SELECT model_version, CAST(least(floor(probability * 10), 9) AS INT) AS bin,
            count(*) AS n_scores, count(*) FILTER (late) AS n_late,
            avg(probability) AS mean_probability, n_late / n_scores AS late_rate
        FROM ({_LABELED_SCORES}) GROUP BY 1, 2
    )
"""

VERSION_COMPARISON = f"""
    WITH last AS (
        SELECT *, (probability > 0.5) = late AS ok FROM ({_LABELED_SCORES}) WHERE flight_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY model_version, flight_id ORDER BY scored_at DESC, score_id DESC) = 1
    )
    SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_flights,
        count(*) FILTER (a.ok AND b.ok) AS both_right,
        count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
        count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
        count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
        avg((a.probability - a.y) ** 2) AS brier_a, avg((b.probability - b.y) ** 2) AS brier_b
    FROM last a JOIN last b ON a.flight_id = b.flight_id AND a.model_version < b.model_version
    GROUP BY 1, 2
"""

BASELINE_METRICS = f"""
    SELECT Year, {confusion_counts_sql("late", "DepDelay > 25")}, {_ACCURACY}, {_WEIGHTED_F1}, {_AUC} AS auc
    FROM ({_with_average_rank("SELECT *, ArrDelay > 25 AS late FROM flight_history", "Year", "DepDelay")})
    GROUP BY Year
"""

HISTORY_SCORES = f"""
    SELECT flight_id, margin, probability, prediction, CAST(ArrDelay > 25 AS INT) AS delayed
    FROM ({score_sql("SELECT * FROM flight_history")})
"""

LOSS_BY_TREE = f"""
    WITH {tree_scores("SELECT * FROM flight_history")}, staged AS (
        SELECT row_no, CAST(row_number() OVER so_far AS INT) AS n_trees,
            sum(score) OVER so_far AS margin
        FROM leaves WINDOW so_far AS (PARTITION BY row_no ORDER BY tree_id)
    )
    SELECT n_trees,
        avg(ln(1 + exp(CASE WHEN ArrDelay > 25 THEN -2 ELSE 2 END * margin))) AS log_loss,
        count(*) FILTER (margin > 0) AS n_predicted_late,
        avg(CAST((margin > 0) = (ArrDelay > 25) AS INT)) AS accuracy
    FROM staged JOIN inputs USING (row_no) GROUP BY n_trees
"""

_ASSUMED_DELAYS = """
    SELECT * REPLACE (assumed_delay AS DepDelay)
    FROM flight_history, (VALUES (-15), (0), (15), (30), (45), (60)) delays(assumed_delay)
"""

RATES_AT_ASSUMED_DELAYS = f"""
    SELECT Operating_Airline, assumed_delay, count(*) AS n_flights,
        avg(probability) AS mean_probability, count(*) FILTER (margin > 0) AS n_predicted_late
    FROM ({score_sql(_ASSUMED_DELAYS)}) GROUP BY 1, 2
"""

UNSEEN_CATEGORIES = f"WITH records AS MATERIALIZED ({VALID_RECORDS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {name} AS code, count(*) AS n_messages,
        count(*) / (SELECT count(*) FROM records) AS share, min(sent_at) AS first_sent_at
    FROM records
    WHERE {name} NOT IN (SELECT unnest(labels) FROM saved_features WHERE feature = '{name}')
    GROUP BY {name}""" for name in CODE_COLUMNS
)

_SHARE = "count(*) / sum(count(*)) OVER ()"
_BUCKETS = {
    "Month": "Month",
    "DayOfWeek": "DayOfWeek",
    "CRSDepTime": "floor(CRSDepTime / 60)",
    "Distance": "floor(Distance / 250)",
    "DepDelay": "least(greatest(floor(DepDelay / 15), -2), 12)",
    **{name: f"coalesce({name}, '')" for name in CODE_COLUMNS},
}

FEATURE_DRIFT = f"WITH records AS MATERIALIZED ({VALID_RECORDS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, (SELECT count(*) FROM flight_history) AS n_history,
        (SELECT count(*) FROM records) AS n_messages,
        sum(abs(coalesce(past, 0) - coalesce(live, 0))) / 2 AS drift,
        coalesce(sum(live) FILTER (past IS NULL), 0) AS new_share
    FROM (SELECT {bucket} AS b, {_SHARE} AS past FROM flight_history GROUP BY b)
    FULL JOIN (SELECT {bucket} AS b, {_SHARE} AS live FROM records GROUP BY b)
    USING (b)""" for name, bucket in _BUCKETS.items()
)
