"""Column names and types of the tables that the jobs read and write, in table order."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _airport_fields(prefix: str) -> Schema:
    return {
        f"{prefix}AirportID": "bigint",
        f"{prefix}AirportSeqID": "bigint",
        f"{prefix}CityMarketID": "bigint",
        prefix: "string",
        f"{prefix}CityNameState": "string",
        f"{prefix}State": "string",
        f"{prefix}StateFips": "int",
        f"{prefix}Wac": "int",
    }


def _diversion_fields(stop: int) -> Schema:
    return {
        f"Div{stop}Airport": "string",
        f"Div{stop}AirportID": "bigint",
        f"Div{stop}AirportSeqID": "bigint",
        f"Div{stop}WheelsOn": "double",
        f"Div{stop}TotalGTime": "double",
        f"Div{stop}LongestGTime": "double",
        f"Div{stop}WheelsOff": "double",
        f"Div{stop}TailNum": "string",
    }


# A raw on-time report as filed by airlines. The first two columns are added at ingestion; the
# last one has a blank header. Clock times are local and formatted as HHMM.
REPORT_SCHEMA: Schema = {
    "flight_id": "bigint",
    "filed_at": "timestamp",
    "Year": "int",
    "Quarter": "int",
    "Month": "int",
    "DayofMonth": "int",
    "DayOfWeek": "int",
    "FlightDate": "date",
    "Marketing_Airline_Network": "string",
    "Operated_or_Branded_Code_Share_Partners": "string",
    "DOT_ID_Marketing_Airline": "bigint",
    "IATA_Code_Marketing_Airline": "string",
    "Flight_Number_Marketing_Airline": "int",
    "Originally_Scheduled_Code_Share_Airline": "string",
    "DOT_ID_Originally_Scheduled_Code_Share_Airline": "bigint",
    "IATA_Code_Originally_Scheduled_Code_Share_Airline": "string",
    "Flight_Num_Originally_Scheduled_Code_Share_Airline": "int",
    "Operating_Airline": "string",
    "DOT_ID_Operating_Airline": "bigint",
    "IATA_Code_Operating_Airline": "string",
    "Tail_Number": "string",
    "Flight_Number_Operating_Airline": "int",
    **_airport_fields("Origin"),
    **_airport_fields("Dest"),
    "CRSDepTime": "int",
    "DepTime": "double",
    "DepDelay": "double",
    "DepDelayMinutes": "double",
    "DepDel15": "double",
    "DepartureDelayGroups": "int",
    "DepTimeBlk": "string",
    "TaxiOut": "double",
    "WheelsOff": "double",
    "WheelsOn": "double",
    "TaxiIn": "double",
    "CRSArrTime": "int",
    "ArrTime": "double",
    "ArrDelay": "double",
    "ArrDelayMinutes": "double",
    "ArrDel15": "double",
    "ArrivalDelayGroups": "int",
    "ArrTimeBlk": "string",
    "Cancelled": "double",
    "CancellationCode": "string",
    "Diverted": "double",
    "CRSElapsedTime": "double",
    "ActualElapsedTime": "double",
    "AirTime": "double",
    "Flights": "double",
    "Distance": "double",
    "DistanceGroup": "int",
    "CarrierDelay": "double",
    "WeatherDelay": "double",
    "NASDelay": "double",
    "SecurityDelay": "double",
    "LateAircraftDelay": "double",
    "FirstDepTime": "double",
    "TotalAddGTime": "double",
    "LongestAddGTime": "double",
    "DivAirportLandings": "int",
    "DivReachedDest": "double",
    "DivActualElapsedTime": "double",
    "DivArrDelay": "double",
    "DivDistance": "double",
    **{
        name: dtype
        for stop in range(1, 6)
        for name, dtype in _diversion_fields(stop).items()
    },
    "Duplicate": "string",
    "_c119": "string",
}

# A cleaned flight. CLOCK_TIME_COLUMNS are minutes since midnight; both delays derive from them.
CLEAN_SCHEMA: Schema = {
    "flight_id": "bigint",
    "Year": "int",
    "Quarter": "int",
    "Month": "int",
    "DayOfWeek": "int",
    "Operated_or_Branded_Code_Share_Partners": "string",
    "Operating_Airline": "string",
    "Flight_Number_Operating_Airline": "int",
    "Origin": "string",
    "OriginCityNameState": "string",
    "Dest": "string",
    "DestCityNameState": "string",
    "CRSDepTime": "bigint",
    "DepTime": "double",
    "DepDelay": "double",
    "TaxiOut": "double",
    "WheelsOff": "double",
    "WheelsOn": "double",
    "TaxiIn": "double",
    "CRSArrTime": "bigint",
    "ArrTime": "double",
    "ArrDelay": "double",
    "CRSElapsedTime": "double",
    "ActualElapsedTime": "double",
    "AirTime": "double",
    "Distance": "double",
    "DistanceGroup": "int",
}

# A topic message: its offset, the producer timestamp and a clean flight as a JSON payload.
MESSAGE_SCHEMA: Schema = {
    "message_id": "bigint",
    "sent_at": "timestamp",
    "payload": "string",
}

# Fields that the scoring jobs parse from a message: five numeric and three categorical.
RECORD_NUMERIC_SCHEMA: Schema = {
    "Month": "int",
    "DayOfWeek": "int",
    "CRSDepTime": "int",
    "Distance": "double",
    "DepDelay": "int",
}
CODE_COLUMNS = ("Operating_Airline", "Origin", "Dest")
RECORD_FIELDS = (*RECORD_NUMERIC_SCHEMA, *CODE_COLUMNS)

CLOCK_TIME_COLUMNS = ("CRSDepTime", "DepTime", "CRSArrTime", "ArrTime")
NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in CLEAN_SCHEMA.items()
    if dtype != "string" and name != "flight_id"
)
POST_ARRIVAL_COLUMNS = (
    "WheelsOn",
    "TaxiIn",
    "ArrTime",
    "ArrDelay",
    "ActualElapsedTime",
    "AirTime",
)
DELAY_CAUSES = (
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)
