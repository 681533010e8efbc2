"""DuckDB SQL equivalents of the `realtime` queries' final results."""

from flightlag.queries.shared_sql import (
    DAY_NAME,
    DECODED_MESSAGES,
    INDEX_COLUMNS,
    SCALED_COLUMNS,
    VALID_RECORDS,
    confusion_counts_sql,
    saved_features_sql,
    score_sql,
)
from flightlag.schemas import CODE_COLUMNS, RECORD_FIELDS

_SCORED_RECORDS = score_sql(VALID_RECORDS)
_LABEL = "CASE WHEN prediction = 1 THEN 'ATRASADO ✈ ' ELSE 'A TEMPO ✅' END"
_LINE = f"Origin || ' → ' || Dest || ' | ' || Operating_Airline || ' | Previsão: ' || {_LABEL}"

PUBLISHED_MESSAGES = f"""
    SELECT flight_id, {", ".join(RECORD_FIELDS)},
        concat('Enviado: ', Origin, ' → ', Dest, ' | ArrDelay: ', ArrDelay) AS sent_line,
        CAST(to_json(texts) AS VARCHAR) AS payload
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM flight_history) texts
"""

PREDICTIONS = f"""
    SELECT message_id, is_valid IS NOT NULL AS is_valid, {", ".join(CODE_COLUMNS)},
        probability, prediction, CASE WHEN is_valid THEN {_LABEL} END AS label, {_LINE} AS line
    FROM flight_messages LEFT JOIN ({_SCORED_RECORDS}) USING (message_id)
"""

_CODES_OR_EMPTY = ", ".join(f"coalesce({name}, '') AS {name}" for name in CODE_COLUMNS)
_PUBLISHED_RECORDS = f"""
    SELECT * REPLACE (trunc(DepDelay) AS DepDelay, {_CODES_OR_EMPTY}) FROM flight_history
"""

HISTORY_PREDICTIONS = f"""
    SELECT flight_id, probability, prediction, {_LINE} AS line FROM ({score_sql(_PUBLISHED_RECORDS)})
"""

SCORING_RECORDS = f"""
    SELECT message_id, sent_at, is_valid,
        {", ".join(f"CASE WHEN is_valid THEN {name} END AS {name}" for name in RECORD_FIELDS)}
    FROM ({DECODED_MESSAGES})
"""

DEAD_LETTERS = f"""
    SELECT message_id, sent_at,
        CASE WHEN trim(coalesce(payload, ''), ' ') = '' THEN 'empty'
            WHEN body IS NULL THEN 'not_object' ELSE 'bad_field' END AS reason,
        field_name, payload
    FROM ({DECODED_MESSAGES}) WHERE NOT is_valid
"""

MESSAGE_FEATURES = f"""
    SELECT message_id, hour, {INDEX_COLUMNS}, {SCALED_COLUMNS} FROM ({saved_features_sql(VALID_RECORDS)})
"""

PREDICTION_PER_PAYLOAD = f"""
    SELECT DISTINCT ON (payload) flight_id, {", ".join(CODE_COLUMNS)}, probability, prediction
    FROM ({_SCORED_RECORDS})
"""

LATEST_PREDICTIONS = f"""
    SELECT flight_id, message_id, sent_at, Origin, Dest, DepDelay, probability, prediction,
        count(*) OVER (PARTITION BY flight_id) AS n_messages
    FROM ({_SCORED_RECORDS}) WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

WEEKDAY_COUNTS = f"""
    SELECT DayOfWeek, {DAY_NAME} AS day_name, count(*) AS n_flights,
        count(*) FILTER (ArrDelay > 15) AS n_delayed, n_delayed / n_flights AS delayed_rate
    FROM ({VALID_RECORDS}) WHERE ArrDelay IS NOT NULL GROUP BY DayOfWeek
"""

HOURLY_PREDICTIONS = f"""
    SELECT Origin, to_timestamp(3600 * floor(epoch(sent_at) / 3600)) AS window_start,
        count(*) AS n_scored, count(*) FILTER (margin > 0) AS n_predicted_late,
        sum(probability) AS expected_late
    FROM ({_SCORED_RECORDS}) GROUP BY 1, 2
"""

DAILY_ACCURACY = f"""
    SELECT CAST(make_timestamp(epoch_us(m.sent_at)) AS DATE) AS sent_date, count(*) AS n_messages,
        count(*) FILTER (is_valid IS NULL) AS n_invalid,
        count(*) FILTER (is_valid AND ArrDelay IS NULL) AS n_unlabelled,
        {confusion_counts_sql("ArrDelay > 25", "margin > 0")},
        (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
    FROM flight_messages m LEFT JOIN ({_SCORED_RECORDS}) USING (message_id) GROUP BY 1
"""

DELAY_EPISODES = f"""
    WITH delayed AS (
        SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (
            PARTITION BY Origin ORDER BY sent_at)) > 3600000000 AS opens
        FROM ({VALID_RECORDS}) WHERE DepDelay > 25 AND Origin <> ''
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY Origin ORDER BY sent_at) AS episode
        FROM delayed
    )
    SELECT Origin, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
        count(*) AS n_messages, max(DepDelay) AS max_dep_delay
    FROM numbered GROUP BY Origin, episode
"""
