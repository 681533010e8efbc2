"""Validation, parsing and type inference for raw CSV lines in the ``line_text`` column.

Each line is one record. Text is double-quoted with inner quotes doubled, a backslash is an
ordinary character, and an empty field is null. Spark's CSV reader is too permissive for these
files: it pads short lines, closes open quotes and reads "1e3" or " 5" as numbers. Lines are
therefore validated against the format first, and only valid ones are parsed.
"""

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    every,
    from_csv,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from flightlag.functions.values import quoted
from flightlag.schemas import Schema, to_ddl
from flightlag.session import literal_table

# Quotes are escaped by doubling. Without the second option, the parser drops NUL characters.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
HEADER = "header"
EMPTY = "empty"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"

# The expected format of each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "int": "-?[0-9]++",
    "bigint": "-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?+|NaN",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + _TIME_PATTERN,
}

# Patterns that guarantee an in-range value: short numbers, and dates valid in every year.
_STRICT_DATE_PATTERN = (
    "[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_STRICT_TYPE_PATTERNS = {
    **TYPE_PATTERNS,
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "date": _STRICT_DATE_PATTERN,
    "timestamp": _STRICT_DATE_PATTERN + _TIME_PATTERN,
}


def is_header(names: Sequence[str]) -> Column:
    """Check whether a line starts with the first column name, regardless of its line number."""
    return col("line_text").startswith(f"{names[0]},")


def has_field_count(count: int) -> Column:
    """Check whether a line has exactly `count` fields and no unclosed quotes."""
    return col("line_text").rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{count - 1}}}+{_FIELD_PATTERN}\z"
    )


def matches_type(text: Column, data_type: str) -> Column:
    """Check whether `text` is a valid `data_type` value in the expected format."""
    matches_format = text.rlike(rf"\A(?:{TYPE_PATTERNS[data_type]})\z")
    if data_type == "int":
        # Use a range check: failed casts are slow, and every id would fail a cast to int.
        return matches_format & text.try_cast("bigint").between(
            -(2**31), 2**31 - 1
        ).eqNullSafe(True)
    return matches_format & text.try_cast(data_type).isNotNull()


def classify_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Add ``reason`` (null for a valid record) and ``bad_column`` (set on a type mismatch).

    The reason is the first of "empty", "header", "field_count" and "bad_value" that applies.
    A single regex accepts nearly all lines; only the rest are validated field by field.
    """
    names = list(schema)

    def build_result(
        reason: Column | str | None, bad_column: Column | None = None
    ) -> Column:
        values = {"reason": reason, "bad_column": bad_column}
        return struct(
            *(lit(v).cast("string").alias(name) for name, v in values.items())
        )

    def build_type_check_result(bad_column: Column) -> Column:
        return build_result(when(bad_column.isNotNull(), BAD_VALUE), bad_column)

    classification = (
        when(col("line_text") == "", array(build_result(EMPTY)))
        .when(is_header(names), array(build_result(HEADER)))
        .when(
            col("line_text").rlike(_strict_line_pattern(schema)),
            array(build_result(None)),
        )
        .when(~has_field_count(len(names)), array(build_result(FIELD_COUNT)))
        .otherwise(
            transform(array(_first_invalid_column(schema)), build_type_check_result)
        )
    )
    return lines.select("*", inline(classification))


def _strict_line_pattern(schema: Schema) -> str:
    """Build a regex that matches only lines guaranteed to be valid for `schema`."""

    def get_field_pattern(data_type: str) -> str:
        if data_type == "string":
            return _FIELD_PATTERN
        return f"(?:{_STRICT_TYPE_PATTERNS[data_type]})?+"

    fields = ",".join(map(get_field_pattern, schema.values()))
    return rf"\A{fields}\z"


def _first_invalid_column(schema: Schema) -> Column:
    """Return the name of the first column with a type mismatch in a well-formed line."""
    raw_fields = regexp_extract_all(
        concat("line_text", lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    values = transform(raw_fields, lambda field: regexp_replace(field, r'\A"|"\z', ""))
    schema_json = json.dumps(
        [{"name": name, "kind": dtype} for name, dtype in schema.items()]
    )
    schema_fields = from_json(
        lit(schema_json), "array<struct<name: string, kind: string>>"
    )

    def get_name_if_invalid(text: Column, column: Column) -> Column:
        mismatches = [
            (column["kind"] == dtype) & ~matches_type(text, dtype)
            for dtype in TYPE_PATTERNS
        ]
        return when((text != "") & reduce(or_, mismatches), column["name"])

    return get(array_compact(zip_with(values, schema_fields, get_name_if_invalid)), 0)


def split_fields(
    lines: DataFrame, schema: Schema, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines into one column per field, followed by `extra_cols`."""
    # The generator blocks predicate pushdown, so downstream filters do not parse the line again.
    record = from_csv("line_text", to_ddl(schema), CSV_OPTIONS)
    return lines.select(inline(array(record)), *extra_cols)


def parse_typed_records(
    classified: DataFrame, schema: Schema, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the valid lines from `classify_lines` into typed rows."""
    return split_fields(classified.filter(isnull("reason")), schema, extra_cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the lines from `classify_lines` with a wrong field count or an invalid value."""
    return classified.filter(col("reason").isin(FIELD_COUNT, BAD_VALUE))


def invalid_lines(numbered_lines: DataFrame, schema: Schema) -> DataFrame:
    """Return lines the sender should fix: all but valid records and a header at ``line_no`` 1."""
    reason = col("reason")
    return (
        classify_lines(numbered_lines, schema)
        .filter(reason.isNotNull() & ~((reason == HEADER) & (col("line_no") == 1)))
        .replace(HEADER, "stray_header", "reason")
    )


def parse_text_records(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse non-header lines that have one field per name into string columns."""
    records = lines.filter(~is_header(names) & has_field_count(len(names)))
    return split_fields(records, dict.fromkeys(names, "string"))


def infer_types(df: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name``, ``data_type`` and ``n_values`` per string column.

    The inferred type is the narrowest that matches every value, or "string" if no type matches
    or the column has no values.
    """
    columns = literal_table(
        df.sparkSession,
        enumerate(df.columns),
        {"position": "int", "column_name": "string"},
    )
    array_expr = f"array({', '.join(map(quoted, df.columns))})"
    # Most columns have low cardinality, so aggregate to distinct values before checking types.
    value_counts = (
        df.selectExpr(f"posexplode({array_expr}) AS (position, text)")
        .filter(isnotnull("text"))
        .groupBy("position", "text")
        .count()
    )
    candidates = [
        when(every(matches_type(col("text"), dtype)), dtype) for dtype in TYPE_PATTERNS
    ]
    inferred = value_counts.groupBy("position").agg(
        coalesce(*candidates).alias("data_type"), F.sum("count").alias("n_values")
    )
    return columns.join(inferred, "position", "left").fillna(
        {"data_type": "string", "n_values": 0}
    )
