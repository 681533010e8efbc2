"""DuckDB SQL equivalents of the `steps` queries."""

from flightlag.queries.realtime_sql import PUBLISHED_MESSAGES
from flightlag.queries.shared_sql import DECODED_MESSAGES, IS_COMPLETE
from flightlag.schemas import CLEAN_SCHEMA, RECORD_FIELDS

DISTINCT_REPORTS = "SELECT DISTINCT * FROM flight_reports"

RETAINED_COLUMNS = f"SELECT {', '.join(CLEAN_SCHEMA)} FROM flight_reports"

COMPLETE_ROWS = (
    f"{RETAINED_COLUMNS} WHERE {IS_COMPLETE} AND NOT isnan(DepDelay + ArrDelay)"
)

LATE_ARRIVALS = "SELECT * FROM flight_history WHERE ArrDelay > 15"

MODEL_COLUMNS = """
    SELECT Month, DayOfWeek, CRSDepTime, Distance, DepDelay,
        CAST(floor(CRSDepTime / 100) AS BIGINT) AS hour, Operating_Airline, Origin, Dest,
        CAST(ArrDelay > 25 AS INT) AS delayed
    FROM flight_history
"""

PAYLOADS = f"SELECT payload FROM ({PUBLISHED_MESSAGES})"

_JSON_TEXT_FIELDS = ", ".join(
    f"json_extract_string(body, '$.{name}') AS {name}" for name in RECORD_FIELDS
)

PAYLOAD_FIELDS = f"SELECT message_id, {_JSON_TEXT_FIELDS} FROM ({DECODED_MESSAGES})"
