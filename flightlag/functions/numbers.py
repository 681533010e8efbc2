"""Parsing and formatting of numbers serialised as strings in messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rpad,
    when,
)

DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_DECIMAL_PARTS_PATTERN = r"([+-]?)(?=[0-9.])([0-9]*+)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)"
DIGITS_PATTERN = r"\A[0-9]+\z"
# A number format with enough fractional digits for any double.
FULL_DECIMAL_FORMAT = "0.0" + "#" * 339


def read_number(text: Column) -> Column:
    """Parse `text` as a finite decimal number, returning null if it is invalid."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def truncate_to_int(number: Column) -> Column:
    """Truncate a number toward zero, returning null on 32-bit overflow."""
    return number.try_cast("int")


def read_int(text: Column) -> Column:
    """Parse `text` and truncate toward zero, returning null if invalid or on 32-bit overflow.

    A double has 15 digits of precision. Longer values could round up to the next integer, so
    those strings are truncated at the decimal point instead.
    """
    number = read_number(text)
    sign, int_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PARTS_PATTERN, n) for n in range(1, 5)
    )
    decimal_pos = length(int_part) + coalesce(exponent.try_cast("int"), lit(0)).cast(
        "bigint"
    )
    digits = rpad(
        concat(lit("0"), int_part, fraction), (decimal_pos + 1).cast("int"), "0"
    )
    may_round_up = (length(text) > 15) & F.abs(number).between(1, 2**32)
    return when(may_round_up, concat(sign, digits).try_cast("int")).otherwise(
        truncate_to_int(number)
    )


def parse_id(text: Column) -> Column:
    """Parse a digits-only string as a 64-bit id, returning null if it is invalid."""
    return when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def format_decimal(number: Column) -> Column:
    """Format a double as a string that round-trips exactly, without scientific notation."""
    text = number.cast("string")
    fixed_point = call_function("format_number", number, lit(FULL_DECIMAL_FORMAT))
    return when(text.contains("E"), fixed_point).otherwise(text)
