"""Serialization of flights to JSON messages, and parsing of messages into scoring records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from flightlag.functions.numbers import format_decimal, parse_id, read_int, read_number
from flightlag.functions.values import quoted
from flightlag.schemas import CODE_COLUMNS, RECORD_FIELDS, RECORD_NUMERIC_SCHEMA, to_ddl

_SEAL, _FAULT = "_seal", "_fault"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FAULT,
    # Lift the parser limits, since unused keys may hold arbitrary JSON.
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def encode_flights(flights: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in ``payload``, with every value a string or null."""

    def cast_to_string(name: str, data_type: str) -> Column:
        value = col(quoted(name))
        return (
            format_decimal(value) if data_type == "double" else value.cast("string")
        ).alias(name)

    values = struct(
        *(cast_to_string(name, data_type) for name, data_type in flights.dtypes)
    )
    return flights.select(
        to_json(values, {"ignoreNullFields": "false"}).alias("payload")
    )


def parse_payloads(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``fields``, the string values of `keys`; null unless the payload is one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel holding its hash, which is reached only if the
    payload ends exactly where its object does. The parser also continues after some errors,
    reporting them only in the corrupt record column. Unquoted numbers under `keys` are quoted
    first, because the parser would otherwise reformat them as doubles.
    """
    number_pattern = (
        rf'("(?:{"|".join(keys)})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,}}])'
    )
    payload = regexp_replace("payload", number_pattern, '$1"$2"')
    sentinel = xxhash64("payload").cast("string")
    wrapped = concat(
        lit('{"items":['), payload, lit(f',{{"{_SEAL}":'), sentinel, lit("}]}")
    )
    item_ddl = to_ddl(dict.fromkeys([*keys, _SEAL], "string"))
    envelope = from_json(
        wrapped,
        f"items array<struct<{item_ddl}>>, {_FAULT} string",
        STRICT_JSON_OPTIONS,
    )

    items = col("fields.items")
    is_well_formed = isnull(f"fields.{_FAULT}")
    is_object = is_well_formed & (size(items) == 2) & (get(items, 1)[_SEAL] == sentinel)
    parsed = messages.withColumn("fields", envelope)
    return parsed.withColumn("fields", when(is_object, get(items, 0)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's scoring record, or its rejection reason.

    ``is_valid`` is true if the payload is one JSON object whose five numeric fields are parseable,
    absent or empty. Valid messages have the eight `RECORD_FIELDS`, with missing values defaulting
    to 0 or an empty string, plus ``flight_id`` and ``ArrDelay`` where parseable. Invalid messages
    have nulls in those columns, a ``reason`` ("empty", "not_object" or "bad_field") and, for
    "bad_field", a ``field_name``.
    """
    fields = col("fields")
    numeric_cols = {
        name: _parse_number(fields[name], dtype)
        for name, dtype in RECORD_NUMERIC_SCHEMA.items()
    }
    typed = parse_payloads(
        messages, [*RECORD_FIELDS, "flight_id", "ArrDelay"]
    ).withColumns(numeric_cols)

    invalid_field = coalesce(
        *(when(isnull(name), name) for name in RECORD_NUMERIC_SCHEMA)
    )
    # Predicate pushdown would repeat the whole parse in every filter on these columns.
    # The generator blocks pushdown, and every column below depends on its output.
    validated = typed.withColumn("field_name", invalid_field).withColumn(
        "is_valid", explode(array(fields.isNotNull() & isnull("field_name")))
    )
    is_valid = col("is_valid")
    reason = (
        when(is_valid, None)
        .when(fields.isNotNull(), "bad_field")
        .when(trim("payload") != "", "not_object")
        .otherwise("empty")
    )
    record = {
        **{name: col(name) for name in RECORD_NUMERIC_SCHEMA},
        **{name: coalesce(fields[name], lit("")) for name in CODE_COLUMNS},
        "flight_id": parse_id(fields["flight_id"]),
        "ArrDelay": read_number(fields["ArrDelay"]),
    }
    return validated.select(
        *messages.columns,
        is_valid,
        reason.alias("reason"),
        when(~is_valid, col("field_name")).alias("field_name"),
        *(when(is_valid, value).alias(name) for name, value in record.items()),
    )


def valid_records(messages: DataFrame) -> DataFrame:
    """Decode messages and return those that are valid for scoring."""
    return decode_messages(messages).filter("is_valid")


def _parse_number(text: Column, data_type: str) -> Column:
    """Parse a numeric field, returning 0 if it is absent or empty and null if it is invalid."""
    parse = read_int if data_type == "int" else read_number
    return when(text.isNull() | (text == ""), 0).otherwise(parse(text))
