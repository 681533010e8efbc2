"""DuckDB SQL equivalents of the `training` queries that do not fit tree models."""

from flightlag.queries.shared_sql import (
    INDEX_COLUMNS,
    SCALED_COLUMNS,
    fitted_features_sql,
    time_of_day_sql,
)
from flightlag.schemas import CODE_COLUMNS, RECORD_FIELDS

_ALL_YEARS = "SELECT * FROM flight_history"
_EARLIER_YEARS = f"{_ALL_YEARS} WHERE Year < (SELECT max(Year) FROM flight_history)"
_LATEST_YEAR = f"{_ALL_YEARS} WHERE Year = (SELECT max(Year) FROM flight_history)"

MODEL_TABLE = f"""
    SELECT flight_id, {", ".join(RECORD_FIELDS)},
        CAST(floor(CRSDepTime / 100) AS BIGINT) AS hour,
        CAST(floor(CRSDepTime / 60) AS BIGINT) AS clock_hour,
        CAST(Month BETWEEN 6 AND 8 AS INT) AS is_summer,
        CAST(Month IN (11, 12) AS INT) AS is_holiday_season,
        {time_of_day_sql("hour")} AS time_of_day, CAST(ArrDelay > 25 AS INT) AS delayed
    FROM flight_history
"""

CATEGORY_INDEXES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {name} AS code,
        CAST(row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS DOUBLE) AS idx,
        count(*) AS n_rows
    FROM flight_history WHERE {name} IS NOT NULL GROUP BY {name}
    UNION ALL
    SELECT '{name}', NULL, count(DISTINCT {name}), count(*) - count({name}) FROM flight_history"""
    for name in CODE_COLUMNS
)

SCALED_FEATURES = f"""
    SELECT flight_id, {INDEX_COLUMNS}, {SCALED_COLUMNS}, CAST(ArrDelay > 25 AS INT) AS delayed
    FROM ({fitted_features_sql(_ALL_YEARS, _ALL_YEARS)})
"""

LATEST_YEAR_FEATURES = f"""
    SELECT flight_id, {INDEX_COLUMNS}, {SCALED_COLUMNS}
    FROM ({fitted_features_sql(_EARLIER_YEARS, _LATEST_YEAR)}) WHERE EXISTS ({_EARLIER_YEARS})
"""


def _recent_rates_join_sql(prefix: str, join_keys: str) -> str:
    return f"""
        LEFT JOIN (
            SELECT day, {join_keys}, count(*) AS {prefix}_n, avg(delayed) AS {prefix}_late_rate
            FROM past GROUP BY ALL
        ) USING (day, {join_keys})
    """


RECENT_LATE_RATES = f"""
    WITH filings AS (
        SELECT flight_id, filed_at, FlightDate, FlightDate AS day, Operating_Airline, Origin, Dest,
            CASE WHEN NOT isnan(ArrDelay) THEN CAST(ArrDelay > 25 AS INT) END AS delayed
        FROM (SELECT DISTINCT * FROM flight_reports)
    ), known AS (
        SELECT d.day, f.* EXCLUDE (day)
        FROM (SELECT DISTINCT day FROM filings) d
        JOIN filings f ON epoch_us(f.filed_at) < epoch_us(CAST(d.day AS TIMESTAMP))
        QUALIFY f.filed_at = max(f.filed_at) OVER (PARTITION BY d.day, f.flight_id)
    ), past AS (
        SELECT * FROM known WHERE day - FlightDate BETWEEN 1 AND 28 AND delayed IS NOT NULL
    )
    SELECT flight_id, filed_at, FlightDate,
        coalesce(airline_n, 0) AS airline_n, airline_late_rate,
        coalesce(origin_n, 0) AS origin_n, origin_late_rate,
        coalesce(route_n, 0) AS route_n, route_late_rate, delayed
    FROM filings
        {_recent_rates_join_sql("airline", "Operating_Airline")}
        {_recent_rates_join_sql("origin", "Origin")}
        {_recent_rates_join_sql("route", "Origin, Dest")}
    WHERE day IS NOT NULL
"""
