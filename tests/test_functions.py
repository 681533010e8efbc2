"""Edge case tests for column expressions."""

import pytest
from pyspark.sql.functions import array, lit

from flightlag.functions import delays, numbers
from flightlag.functions.values import fingerprint
from flightlag.session import literal_table
from tests.comparing import assert_rows


def test_log_loss_is_finite_for_extreme_margins(spark):
    losses = [
        delays.log_loss_from_margin(lit(margin), lit(1))
        for margin in (-1000.0, 0.0, 1000.0)
    ]
    assert_rows(spark.range(1).select(array(*losses)[0], losses[2]), [(2000.0, 0.0)])


def test_fingerprint_is_sensitive_to_column_position(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "a"),
        (None, None),
        ("a", None),
    ]
    pairs = literal_table(spark, rows, {"x": "string", "y": "string"})
    assert pairs.select(fingerprint(["x", "y"])).distinct().count() == len(set(rows))
