"""DuckDB SQL reference implementations of the `analysis` queries."""

from itertools import combinations

from flightlag.queries.shared_sql import (
    DAY_NAME,
    LATEST_FILINGS,
    time_of_day_sql,
    clean_reports_sql,
    wrap_delay_sql,
)
from flightlag.schemas import DELAY_CAUSES, POST_ARRIVAL_COLUMNS, NUMERIC_COLUMNS

_LATE_COUNTS = """count(*) AS n_flights, count(*) FILTER (ArrDelay > 15) AS n_late,
    n_late / n_flights AS late_rate"""
_SEASON_FLAGS = """CAST(Month BETWEEN 6 AND 8 AS INT) AS is_summer,
    CAST(Month IN (11, 12) AS INT) AS is_holiday_season"""

# Unpivot to one row per flight and numeric column.
_MEASURE_VALUES = f"""
    SELECT * FROM (
        SELECT row_number() OVER () AS row_no, Operating_Airline, Year AS group_year,
            {", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in NUMERIC_COLUMNS)}
        FROM flight_history
    ) UNPIVOT (value FOR name IN ({", ".join(NUMERIC_COLUMNS)}))
"""
_CORR = """CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
    THEN corr(a.value, b.value) END"""


def _correlation_matrix_sql(values_sql: str) -> str:
    return f"""
        WITH v AS MATERIALIZED ({values_sql})
        SELECT a.name AS col_a, b.name AS col_b,
            CASE WHEN a.name = b.name THEN 1.0 ELSE {_CORR} END AS corr
        FROM v a JOIN v b USING (row_no) GROUP BY a.name, b.name
    """


LATE_BY_WEEKDAY = f"""
    SELECT DayOfWeek, {DAY_NAME} AS day_name, count(*) AS n_delayed
    FROM ({clean_reports_sql("flight_reports")}) WHERE ArrDelay > 15 GROUP BY DayOfWeek
"""

CORRELATIONS = _correlation_matrix_sql(_MEASURE_VALUES)

EXPLORATION = f"""
    SELECT 'correlation' AS report, col_a AS item, col_b AS other_item, corr AS value
    FROM ({CORRELATIONS})
    UNION ALL
    SELECT 'late_by_weekday', CAST(DayOfWeek AS VARCHAR), {DAY_NAME}, count(*)
    FROM flight_history WHERE ArrDelay > 15 GROUP BY DayOfWeek
"""

CORRELATIONS_BY_AIRLINE = f"""
    WITH v AS MATERIALIZED ({_MEASURE_VALUES})
    SELECT a.Operating_Airline, a.group_year AS Year, a.name AS col_a, b.name AS col_b,
        count(*) AS n_rows, {_CORR} AS corr
    FROM v a JOIN v b USING (row_no)
    WHERE list_position({list(NUMERIC_COLUMNS)}, a.name) < list_position({list(NUMERIC_COLUMNS)}, b.name)
    GROUP BY 1, 2, 3, 4
"""

RANK_CORRELATIONS = _correlation_matrix_sql(f"""
    SELECT row_no, name, rank() OVER (PARTITION BY name ORDER BY m.value)
        + (count(*) OVER (PARTITION BY name, m.value) - 1) / 2 AS value
    FROM ({_MEASURE_VALUES}) m
""")

LABEL_CORRELATIONS = f"""
    WITH flights AS (
        SELECT *, floor(CRSDepTime / 100) AS hour, {_SEASON_FLAGS}, {time_of_day_sql("hour")} AS time_of_day,
            CAST(ArrDelay > 25 AS INT) AS y
        FROM flight_history
    )
""" + " UNION ALL ".join(
    f"""SELECT '{x}' AS feature,
        CASE WHEN min({x}) < max({x}) AND min(y) < max(y) THEN corr({x}, y) END AS corr,
        avg({x}) FILTER (y = 1) AS mean_late, avg({x}) FILTER (y = 0) AS mean_on_time,
        {x in POST_ARRIVAL_COLUMNS} AS after_landing FROM flights"""
    for x in (*NUMERIC_COLUMNS, "hour", "is_summer", "is_holiday_season", "time_of_day")
)

CLASS_SIZES = """
    SELECT threshold, CAST(ArrDelay > threshold AS INT) AS delayed, count(*) AS n,
        count(*) / (SELECT count(*) FROM flight_history) AS share
    FROM flight_history, (VALUES (0), (15), (25), (45), (60)) thresholds(threshold)
    GROUP BY threshold, delayed
"""

_DIMENSIONS = ("Month", "DayOfWeek", "Operating_Airline", "Origin")

LATE_RATE_CUBE = " UNION ALL ".join(
    f"""SELECT '{",".join(grouping_set) or "all"}' AS grouped_by,
        {", ".join(name if name in grouping_set else f"NULL AS {name}" for name in _DIMENSIONS)},
        {_LATE_COUNTS} FROM flight_history GROUP BY ({", ".join(grouping_set)})"""
    for size in reversed(range(len(_DIMENSIONS) + 1))
    for grouping_set in combinations(_DIMENSIONS, size)
)

LATE_RATE_BY_SEASON = f"""
    SELECT {_SEASON_FLAGS}, {time_of_day_sql("floor(CRSDepTime / 100)")} AS time_of_day,
        {time_of_day_sql("floor(CRSDepTime / 60)")} AS clock_time_of_day,
        count(*) AS n_flights, count(*) FILTER (ArrDelay > 25) AS n_delayed,
        n_delayed / n_flights AS delayed_rate
    FROM flight_history GROUP BY 1, 2, 3, 4
"""

LATE_RATE_BY_DEPARTURE_DELAY = f"""
    SELECT CAST(least(greatest(floor(departure / 15), -2), 12) AS INT) AS delay_band, DistanceGroup,
        count(*) AS n_flights, count(*) FILTER (arrival > 25) AS n_delayed,
        n_delayed / n_flights AS delayed_rate,
        sum(departure - arrival) AS total_recovered, avg(departure - arrival) AS mean_recovered
    FROM (
        SELECT DistanceGroup, {wrap_delay_sql("DepDelay")} AS departure, {wrap_delay_sql("ArrDelay")} AS arrival
        FROM flight_history
    ) GROUP BY 1, 2
"""

AIRLINE_RANKING = f"""
    WITH months AS (
        SELECT Year, Month, Operating_Airline, {_LATE_COUNTS}
        FROM flight_history WHERE Operating_Airline IS NOT NULL GROUP BY 1, 2, 3
    ), ranked AS (
        SELECT *,
            CAST(rank() OVER (PARTITION BY Year, Month ORDER BY late_rate) AS INT) AS late_rank
        FROM months
    )
    SELECT cur.*, prev.late_rank AS previous_rank, prev.late_rate AS previous_rate
    FROM ranked cur LEFT JOIN ranked prev ON prev.Operating_Airline = cur.Operating_Airline
        AND prev.Year * 12 + prev.Month = cur.Year * 12 + cur.Month - 1
"""

TOP_LATE_ROUTES = f"""
    SELECT Operating_Airline, CAST(row_number() OVER (
            PARTITION BY Operating_Airline ORDER BY n_late DESC, n_flights, Origin, Dest
        ) AS INT) AS place, Origin, Dest, n_flights, n_late, late_rate
    FROM (
        SELECT Operating_Airline, Origin, Dest, {_LATE_COUNTS} FROM flight_history
        WHERE Operating_Airline || Origin || Dest IS NOT NULL GROUP BY 1, 2, 3
    ) WHERE n_late > 0 QUALIFY place <= 10
"""

ROUTE_PERCENTILES = """
    SELECT Origin, Dest, len(delays) AS n_flights, delays[(50 * n_flights + 99) // 100] AS p50,
        delays[(90 * n_flights + 99) // 100] AS p90, delays[(99 * n_flights + 99) // 100] AS p99
    FROM (
        SELECT Origin, Dest, list_sort(list(ArrDelay)) AS delays FROM flight_history GROUP BY 1, 2
    )
"""

# Exact late counts for every route, to validate the `approx_busiest_routes` estimates.
EXACT_LATE_ROUTES = """
    SELECT Origin, Dest, count(*) AS n_late, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
    FROM flight_history WHERE ArrDelay > 15 AND Origin || Dest IS NOT NULL GROUP BY Origin, Dest
"""

# Sorted delays per origin, to validate the `approx_delay_quantiles` estimates.
SORTED_DELAYS = """
    SELECT Origin, list_sort(list(ArrDelay)) AS delays
    FROM flight_reports WHERE NOT isnan(ArrDelay) GROUP BY Origin
"""

ROLLING_LATE_RATE = f"""
    WITH days AS (
        SELECT Origin, FlightDate, {_LATE_COUNTS} FROM ({LATEST_FILINGS})
        WHERE Origin IS NOT NULL AND FlightDate IS NOT NULL AND ArrDelay IS NOT NULL GROUP BY 1, 2
    )
    SELECT d.Origin, d.FlightDate, d.n_flights, d.n_late,
        CAST(sum(w.n_flights) AS BIGINT) AS n_flights_7d,
        CAST(sum(w.n_late) AS BIGINT) AS n_late_7d, n_late_7d / n_flights_7d AS late_rate_7d
    FROM days d JOIN days w ON w.Origin = d.Origin
        AND w.FlightDate BETWEEN d.FlightDate - 6 AND d.FlightDate
    GROUP BY 1, 2, 3, 4
"""

_CAUSE_TOTALS = " UNION ALL ".join(
    f"""SELECT Operating_Airline, '{cause}' AS cause, count(*) FILTER ({cause} > 0) AS n_flights,
        coalesce(sum({cause}), 0) AS minutes FROM late GROUP BY Operating_Airline"""
    for cause in DELAY_CAUSES
)

DELAY_CAUSE_SHARES = f"""
    WITH late AS (SELECT * FROM ({LATEST_FILINGS}) WHERE ArrDelay > 15)
    SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY Operating_Airline), 0) AS share
    FROM ({_CAUSE_TOTALS})
"""

CANCELLATIONS = f"""
    WITH filings AS (
        SELECT *, count(*) FILTER (Cancelled = 1)
            OVER (PARTITION BY Year, Month, Origin, CancellationCode) AS code_count
        FROM ({LATEST_FILINGS})
    )
    SELECT Year, Month, Origin, count(*) AS n_flights,
        count(*) FILTER (Cancelled = 1) AS n_cancelled,
        count(*) FILTER (Diverted = 1) AS n_diverted, n_cancelled / n_flights AS cancel_rate,
        first(CancellationCode ORDER BY code_count DESC, CancellationCode)
            FILTER (Cancelled = 1 AND CancellationCode IS NOT NULL) AS top_code
    FROM filings GROUP BY 1, 2, 3
"""

DELAY_CHAINS = f"""
    WITH legs AS (
        SELECT Tail_Number, FlightDate, flight_id, ArrDelay, row_number() OVER (
            PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime, flight_id, ArrDelay) AS leg
        FROM ({LATEST_FILINGS})
        WHERE Tail_Number <> '' AND FlightDate IS NOT NULL AND CRSDepTime + ArrDelay IS NOT NULL
    ), late AS (
        SELECT *, leg - row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY leg) AS run
        FROM legs WHERE ArrDelay > 15
    )
    SELECT Tail_Number, FlightDate, CAST(min(leg) AS INT) AS first_leg,
        arg_min(flight_id, leg) AS first_flight_id, CAST(count(*) AS INT) AS n_legs,
        arg_min(ArrDelay, leg) AS first_delay, sum(ArrDelay) AS total_delay
    FROM late GROUP BY Tail_Number, FlightDate, run HAVING count(*) >= 2
"""
