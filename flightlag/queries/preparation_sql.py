"""DuckDB SQL equivalents of the `preparation` queries."""

from flightlag.queries.shared_sql import (
    CLASSIFIED_LINES,
    IS_COMPLETE,
    NORMALIZED_REPORTS,
    hhmm_to_minutes_sql,
    clean_reports_sql,
    wrap_delay_sql,
)
from flightlag.schemas import CLEAN_SCHEMA, CLOCK_TIME_COLUMNS, REPORT_SCHEMA

CLEAN_FLIGHTS = clean_reports_sql("flight_reports")

ROW_COUNTS = f"""
    SELECT (SELECT count(*) FROM flight_reports) AS raw_rows,
        count(*) AS distinct_rows, count(*) FILTER ({IS_COMPLETE}) AS clean_rows
    FROM (SELECT DISTINCT * FROM flight_reports)
"""

COLUMN_PROFILE = f"WITH known AS ({NORMALIZED_REPORTS}) " + " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) - count({name}) AS n_missing, n_missing / nullif(count(*), 0) AS missing_share,
        {name in CLEAN_SCHEMA} AS is_kept FROM known"""
    for position, (name, data_type) in enumerate(REPORT_SCHEMA.items())
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in REPORT_SCHEMA
)

REFILED_FLIGHTS = f"""
    SELECT flight_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
        concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns
    FROM (
        SELECT *, count(*) AS copies FROM flight_reports
        WHERE flight_id IN (SELECT flight_id FROM flight_reports GROUP BY ALL HAVING count(*) > 1)
        GROUP BY ALL
    )
    GROUP BY flight_id
"""

CLEANING_LOSS = f"""
    SELECT Operating_Airline, count(*) AS n_reports,
        count(*) FILTER (kept) AS n_kept,
        count(*) FILTER (NOT kept AND Cancelled = 1) AS n_lost_cancelled,
        count(*) FILTER (NOT kept AND Cancelled IS DISTINCT FROM 1 AND Diverted = 1)
            AS n_lost_diverted,
        n_reports - n_kept - n_lost_cancelled - n_lost_diverted AS n_lost_other,
        1 - n_kept / n_reports AS loss_rate
    FROM (SELECT DISTINCT *, {IS_COMPLETE} AS kept FROM flight_reports)
    GROUP BY Operating_Airline
"""

_VALIDATION_RULES = {
    "bad_clock": " OR ".join(
        f"{c} < 0 OR {c} > 2400 OR {c} % 100 >= 60" for c in CLOCK_TIME_COLUMNS
    ),
    "bad_calendar": "Month NOT BETWEEN 1 AND 12 OR DayOfWeek NOT BETWEEN 1 AND 7",
    "bad_distance": "Distance <= 0",
    "bad_airport": "Origin NOT SIMILAR TO '[A-Z]{3}' OR Dest NOT SIMILAR TO '[A-Z]{3}'",
    "same_airport": "Origin = Dest",
    "elapsed_mismatch": "abs(TaxiOut + AirTime + TaxiIn - ActualElapsedTime) > 0.5",
    "missing_clock": f"Cancelled = 0 AND Diverted = 0 AND {' + '.join(CLOCK_TIME_COLUMNS)} IS NULL",
}

RULE_VIOLATIONS = f"WITH known AS ({NORMALIZED_REPORTS}) " + " UNION ALL ".join(
    f"SELECT flight_id, '{rule}' AS rule, count(*) AS n_rows FROM known WHERE {predicate} GROUP BY 1"
    for rule, predicate in _VALIDATION_RULES.items()
)

CLOCK_DELAYS = f"""
    SELECT flight_id,
        CAST({hhmm_to_minutes_sql("CRSDepTime")} AS BIGINT) AS sched_dep, {hhmm_to_minutes_sql("DepTime")} AS actual_dep,
        CAST({hhmm_to_minutes_sql("CRSArrTime")} AS BIGINT) AS sched_arr, {hhmm_to_minutes_sql("ArrTime")} AS actual_arr,
        actual_dep - sched_dep AS dep_delay, actual_arr - sched_arr AS arr_delay,
        {wrap_delay_sql("dep_delay")} AS dep_delay_wrapped, {wrap_delay_sql("arr_delay")} AS arr_delay_wrapped
    FROM ({NORMALIZED_REPORTS})
"""

MIDNIGHT_LABELS = f"""
    SELECT CAST(floor(CRSArrTime / 100) AS INT) AS arrival_hour, count(*) AS n_reports,
        count(*) FILTER (plain <> ArrDelay) AS n_wrong_delay,
        count(*) FILTER (ArrDelay > 25 AND plain <= 25) AS n_missed_late,
        count(*) FILTER (ArrDelay <= 25 AND plain > 25) AS n_false_late,
        count(*) FILTER ((ArrDelay > 25) <> ({wrap_delay_sql("plain")} > 25)) AS n_wrong_wrapped
    FROM (
        SELECT DISTINCT *, {hhmm_to_minutes_sql("ArrTime")} - {hhmm_to_minutes_sql("CRSArrTime")} AS plain
        FROM flight_reports
    )
    WHERE NOT isnan(plain + ArrDelay)
    GROUP BY arrival_hour
"""

# The exact counts that `approx_distinct_counts` estimates.
EXACT_DISTINCT_COUNTS = """
    SELECT ['month', 'year', NULL, 'all'][grouping(Year, Month) + 1] AS level, Year, Month,
        count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights,
        count(DISTINCT Tail_Number) AS n_aircraft,
        count(DISTINCT (Origin, Dest)) FILTER (Origin || Dest IS NOT NULL) AS n_routes
    FROM flight_reports GROUP BY ROLLUP (Year, Month)
"""

INVALID_LINES = f"""
    SELECT line_id, file_name, line_no, replace(l.reason, 'header', 'stray_header') AS reason,
        CASE WHEN l.reason = 'bad_value' THEN misfit END AS bad_column, line_text
    FROM ({CLASSIFIED_LINES}) l
    WHERE l.reason IS NOT NULL AND NOT (l.reason = 'header' AND line_no = 1)
"""

CSV_ROUND_TRIP_FLIGHTS = "SELECT {} FROM flight_history".format(
    ", ".join(
        f"nullif({name}, '') AS {name}" if data_type == "string" else name
        for name, data_type in CLEAN_SCHEMA.items()
    )
)

BACKFILLED_SCORES = f"""
    WITH filed AS (
        SELECT flight_id, max(ArrDelay) AS filed_delay FROM (
            SELECT * FROM ({NORMALIZED_REPORTS})
            QUALIFY filed_at = max(filed_at) OVER (PARTITION BY flight_id)
        ) GROUP BY flight_id
    ), scores AS (
        SELECT DISTINCT score_id, flight_id, model_version,
            nullif(probability, 'NaN') AS probability, nullif(ArrDelay, 'NaN') AS logged_delay
        FROM score_log
    )
    SELECT score_id, flight_id, model_version, probability,
        coalesce(logged_delay, filed_delay) AS ArrDelay,
        CASE WHEN logged_delay IS NOT NULL THEN 'log'
            WHEN filed_delay IS NOT NULL THEN 'report' ELSE 'none' END AS source
    FROM scores LEFT JOIN filed USING (flight_id)
"""
