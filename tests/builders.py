"""Builders for small test rows and DataFrames. All airlines, airports and flights are fictional."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from flightlag.schemas import CLEAN_SCHEMA, MESSAGE_SCHEMA, REPORT_SCHEMA, Schema
from flightlag.session import literal_table

NAN = float("nan")
START = datetime(2025, 3, 1, tzinfo=UTC)

_COMMON_FIELDS = {
    "flight_id": 1,
    "Year": 2025,
    "Quarter": 1,
    "Month": 3,
    "DayOfWeek": 6,
    "Operated_or_Branded_Code_Share_Partners": "Z1",
    "Operating_Airline": "Z1",
    "Flight_Number_Operating_Airline": 12,
    "Origin": "XAA",
    "OriginCityNameState": "Aton, XA",
    "Dest": "XBB",
    "DestCityNameState": "Beton, XB",
    "DepDelay": 5.0,
    "TaxiOut": 10.0,
    "WheelsOff": 915.0,
    "WheelsOn": 1015.0,
    "TaxiIn": 5.0,
    "ArrDelay": 0.0,
    "CRSElapsedTime": 80.0,
    "ActualElapsedTime": 75.0,
    "AirTime": 60.0,
    "Distance": 400.0,
    "DistanceGroup": 2,
}


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after `START`."""
    return START + timedelta(minutes=minutes)


def make_report(**overrides) -> dict:
    """Build a complete, valid raw report with optional field overrides."""
    times = {"CRSDepTime": 900, "DepTime": 905.0, "CRSArrTime": 1020, "ArrTime": 1020.0}
    metadata = {
        "filed_at": START,
        "FlightDate": date(2025, 3, 1),
        "Tail_Number": "XQ-1",
    }
    return (
        _COMMON_FIELDS
        | times
        | metadata
        | {"Cancelled": 0.0, "Diverted": 0.0}
        | overrides
    )


def make_flight(**overrides) -> dict:
    """Build a cleaned flight record with optional field overrides."""
    times = {"CRSDepTime": 540, "DepTime": 545.0, "CRSArrTime": 620, "ArrTime": 620.0}
    return _COMMON_FIELDS | times | overrides


def make_learnable_flights(
    count: int, years: tuple[int, ...] = (2021, 2022)
) -> list[dict]:
    """Generate flights with correlated departure and arrival delays and some null or unusual origins."""
    rng = random.Random(7)
    rows = []
    for flight_id in range(count):
        delay = float(
            rng.randint(30, 120) if rng.random() < 0.2 else rng.randint(-10, 10)
        )
        overrides = {
            "flight_id": flight_id,
            "Year": rng.choice(years),
            "Month": rng.randint(1, 12),
            "CRSDepTime": rng.randrange(1440),
            "Origin": rng.choice(["XAA", "XAA", "XCC", "xaa", "", None]),
            "DepDelay": delay,
            "ArrDelay": delay + rng.randint(-12, 12),
        }
        rows.append(make_flight(**overrides))
    return rows


def make_message(
    message_id: int, minutes: float = 0, payload: str | None = None, **overrides
) -> dict:
    """Build a message. `payload` defaults to the JSON of a cleaned flight with `overrides` applied."""
    if payload is None:
        fields = make_flight(**overrides).items()
        payload = json.dumps({key: None if v is None else str(v) for key, v in fields})
    return {
        "message_id": message_id,
        "sent_at": timestamp_at(minutes),
        "payload": payload,
    }


def make_corrupted_texts(text: str, characters: str, count: int) -> list[str]:
    """Generate copies of `text` corrupted by random truncation, deletion or insertion."""
    rng = random.Random(9)
    corrupted_texts = []
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(corrupted))
            suffix = rng.choice(
                [corrupted[pos + 1 :], corrupted[pos:], corrupted[pos:], ""]
            )
            corrupted = corrupted[:pos] + rng.choice(["", *characters]) + suffix
        corrupted_texts.append(corrupted)
    return corrupted_texts


def table(spark: SparkSession, rows: Iterable[dict], schema: Schema) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    return literal_table(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def reports(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, REPORT_SCHEMA)


def flights(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, CLEAN_SCHEMA)


def make_messages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, MESSAGE_SCHEMA)


def csv_line(row: dict) -> str:
    """Serialize a raw report as a line in the source CSV format."""

    def format_field(name: str) -> str:
        value = row.get(name)
        if value is None:
            return ""
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%dT%H:%M:%SZ")
        return (
            '"' + value.replace('"', '""') + '"'
            if REPORT_SCHEMA[name] == "string"
            else str(value)
        )

    return ",".join(map(format_field, REPORT_SCHEMA))


CSV_HEADER = ",".join(REPORT_SCHEMA).removesuffix("_c119")
