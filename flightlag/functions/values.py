"""Missing values, safe division and row fingerprints."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    isnan,
    isnotnull,
    lit,
    nanvl,
    try_divide,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal of any length, passed to Spark in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return nanvl(column, lit(None))


def is_not_missing(column: Column | str) -> Column:
    """Return true where the value is neither null nor NaN."""
    return isnotnull(column) & ~isnan(column)


def is_missing_sql(name: str, data_type: str) -> str:
    """Build a SQL predicate that checks a column for null or NaN. Empty strings are not missing.

    Predicates over a hundred columns are built as SQL strings so they reach Spark in one call.
    """
    if data_type in ("float", "double"):
        return f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"
    return f"({quoted(name)} IS NULL)"


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`, returning 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def fingerprint(names: Iterable[str]) -> Column:
    """Hash columns into a 128-bit fingerprint to shuffle or store instead of their values.

    Spark's hash functions skip nulls, so each value is followed by its null flag; otherwise
    (x, null) and (null, x) would collide.
    """
    fields = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in names)
    return expr(
        f"named_struct('high', xxhash64(1, {fields}), 'low', xxhash64(2, {fields}))"
    )
