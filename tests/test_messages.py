"""Tests for encoding and decoding flight messages. The malformed payloads are synthetic."""

import json
import math
import re

from flightlag.operators.messages import decode_messages, encode_flights
from flightlag.schemas import CLEAN_SCHEMA, RECORD_FIELDS, RECORD_NUMERIC_SCHEMA
from flightlag.session import literal_table
from flightlag.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from tests.builders import (
    START,
    make_flight,
    flights,
    make_corrupted_texts,
    make_messages_df,
)
from tests.comparing import assert_rows, collect_rows

DEFAULTS = dict(zip(RECORD_FIELDS, (0, 0, 0, 0.0, 0, "", "", ""))) | {
    "flight_id": None,
    "ArrDelay": None,
}

VALID_PAYLOADS = {
    "{}": {},
    ' {"Month": 7, "DayOfWeek": "5"}\n': {"Month": 7, "DayOfWeek": 5},
    '{"Month": null, "Distance": "", "Origin": null}': {},
    '{"DepDelay": -5.7, "Month": " 5.0 ", "Distance": 1e2}': {
        "DepDelay": -5,
        "Month": 5,
        "Distance": 100.0,
    },
    '{"month": "abc", "gate": {"Month": "abc"}, "_seal": "1"}': {},
    '{"Month": "abc", "Month": "3"}': {"Month": 3},
    '{"Month": "3", "Month": null}': {},
    '{"Origin": " ｘa\\u00e9\\"", "Dest": 12, "Operating_Airline": [true]}': {
        "Origin": ' ｘaé"',
        "Dest": "12",
        "Operating_Airline": "[true]",
    },
    '{"flight_id": 12, "ArrDelay": "25.5"}': {"flight_id": 12, "ArrDelay": 25.5},
    '{"flight_id": "12.0", "ArrDelay": "NaN"}': {},
    '{"gate": ' + "[" * 1200 + "]" * 1200 + ', "Month": 4}': {"Month": 4},
    '{"gate": ' + "9" * 1200 + ', "Month": 4}': {"Month": 4},
    '{"DepDelay": "25.99999999999999999", "Month": -2599999999999999999e-17}': {
        "DepDelay": 25,
        "Month": -25,
    },
    '{"CRSDepTime": 2147483647.99999999999, "Month": "0.99999999999999999999"}': {
        "CRSDepTime": 2**31 - 1,
    },
    '{"Origin": 1.50, "Dest" : 1e2 }': {"Origin": "1.50", "Dest": "1e2"},
    json.dumps({"remark": "x" * 100_000, "Month": "2"}): {"Month": 2},
}

NON_OBJECT_PAYLOADS = [
    "null",
    "[1]",
    "[{}]",
    "5",
    '""',
    "{bad",
    '{"Month": "3',
    '{"Month": "3",}',
    "{'Month': '3'}",
    '{"gate": NaN}',
    "{} trailing",
    "{}{}",
    "{},{}",
    "{}]",
    '{},{"_seal":"1"}]}',
    '{"Month": "7\t, "DayOfWeek": 5}',
    "\t",
]

INVALID_FIELD_PAYLOADS = {
    '{"DepDelay": "abc"}': "DepDelay",
    '{"DepDelay": "NaN", "Distance": "Infinity"}': "Distance",
    '{"CRSDepTime": 2147483648}': "CRSDepTime",
    '{"Distance": 1e400}': "Distance",
    '{"DayOfWeek": true}': "DayOfWeek",
    '{"Month": [7]}': "Month",
    '{"Month": " "}': "Month",
}


def decode_payloads(spark, payloads):
    rows = [
        {"message_id": n, "sent_at": START, "payload": p}
        for n, p in enumerate(payloads)
    ]
    return decode_messages(make_messages_df(spark, *rows))


def test_valid_messages_decode_with_defaults(spark):
    records = decode_payloads(spark, VALID_PAYLOADS).select(
        "message_id", "is_valid", "reason", *DEFAULTS
    )
    expected = [
        (n, True, None, *(DEFAULTS | overrides).values())
        for n, overrides in enumerate(VALID_PAYLOADS.values())
    ]
    assert_rows(records, expected)


def test_invalid_messages_have_failure_reason_and_null_fields(spark):
    expected_errors = (
        dict.fromkeys([None, "", "  "], ("empty", None))
        | dict.fromkeys(NON_OBJECT_PAYLOADS, ("not_object", None))
        | {
            payload: ("bad_field", name)
            for payload, name in INVALID_FIELD_PAYLOADS.items()
        }
    )
    columns = ("payload", "is_valid", "reason", "field_name", *DEFAULTS)
    records = decode_payloads(spark, expected_errors).select(*columns)
    null_fields = [None] * len(DEFAULTS)
    assert_rows(
        records,
        [
            (payload, False, *error, *null_fields)
            for payload, error in expected_errors.items()
        ],
    )


def reference_numeric_fields(payload: str) -> list | None:
    """Parse the five numeric fields with Python's JSON parser, or return None if invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    numbers = []
    for name, data_type in RECORD_NUMERIC_SCHEMA.items():
        text = "0" if body.get(name) in (None, "") else str(body[name])
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        number = float(text)
        if math.isinf(number) or (
            data_type == "int" and not -(2**31) <= int(number) < 2**31
        ):
            return None
        numbers.append(int(number) if data_type == "int" else number)
    return numbers


def test_decoding_corrupted_messages_matches_python_parser(spark):
    valid_payload = '{"Month": "7", "DayOfWeek":5, "x": [{}, "\\n"], "Distance": 2.5e3, "DepDelay": "-4.0"}'
    payloads = make_corrupted_texts(valid_payload, '{}[]",:\\ \t09e.-+', 6000)
    reference_rows = [reference_numeric_fields(payload) for payload in payloads]
    assert 200 < sum(map(bool, reference_rows)) < 5000
    expected = [
        (n, bool(row), *(row or [None] * 5)) for n, row in enumerate(reference_rows)
    ]
    records = decode_payloads(spark, payloads).select(
        "message_id", "is_valid", *RECORD_NUMERIC_SCHEMA
    )
    assert_rows(records, expected)


def test_filter_does_not_reparse_payloads(spark, small_tables):
    topic = FolderTopic(f"{small_tables}/flight_messages.parquet")
    filtered = decode_messages(topic.read(spark)).filter("is_valid AND Month > 3")
    assert (
        filtered._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_message_ids_increase_across_empty_batches_and_external_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))

    def publish(payload, count):
        topic.publish(spark.range(count).selectExpr(f"'{payload}' AS payload"))

    publish("a", 3)
    publish("none", 0)
    publish("b", 2)
    external_df = spark.sql(
        f"SELECT {2**50} AS message_id, now() AS sent_at, 'c' AS payload"
    )
    external_df.write.mode("append").parquet(topic.path)
    publish("d", 2)
    stored = sorted(topic.read(spark).select("message_id", "payload").collect())
    assert "".join(payload for _, payload in stored) == "aaabbcdd"
    assert len({message_id for message_id, _ in stored}) == len(stored)


def test_flight_encoding_round_trips(spark):
    edge_case_flight = make_flight(
        Origin=None, Dest=' "\\\n😀', Distance=1e9, DepDelay=0.1 + 0.2, flight_id=2**62
    )
    ((payload,),) = collect_rows(encode_flights(flights(spark, edge_case_flight)))
    body = json.loads(payload)
    parsers = {"int": int, "bigint": int, "double": float, "string": str}
    assert list(body) == list(CLEAN_SCHEMA)
    assert body["Distance"] == "1000000000.0"
    assert {
        k: None if v is None else parsers[CLEAN_SCHEMA[k]](v) for k, v in body.items()
    } == edge_case_flight


def test_folder_topic_assigns_increasing_message_ids(spark, tmp_path):
    topic = open_topic(str(tmp_path / "topic"))
    for payload in ("first", "second"):
        topic.publish(spark.range(4).selectExpr(f"'{payload}' AS payload"))
    stored = topic.read(spark).orderBy("message_id").collect()
    assert [row.payload for row in stored] == ["first"] * 4 + ["second"] * 4
    assert len({row.message_id for row in stored}) == 8


def test_kafka_url_parsing_and_record_conversion(spark):
    topic = open_topic("kafka://a:9092,b:9092/flights?maxOffsetsPerTrigger=500")
    assert topic == KafkaTopic(
        "a:9092,b:9092", "flights", {"maxOffsetsPerTrigger": "500"}
    )
    schema = {
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    records = literal_table(
        spark, [("é".encode(), 3, 1, START), (None, 1, 3, START)], schema
    )
    assert_rows(
        from_kafka(records), [(2**16 + 3, START, "é"), (3 * 2**16 + 1, START, None)]
    )
