"""Tests that compare correlation results against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from flightlag.operators import correlation
from flightlag.session import literal_table
from tests.comparing import assert_rows

COLUMN_NAMES = ["near", "far", "tied", "constant"]


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    base_values = rng.normal(size=600)
    return pd.DataFrame(
        {
            "group": rng.choice(["a", "b", None], size=600, p=[0.7, 0.2, 0.1]),
            "near": base_values,
            "far": 1e6 + base_values + rng.normal(size=600),
            "tied": np.round(base_values + rng.normal(size=600)),
            "constant": 0.1,
        }
    )


@pytest.fixture
def rows(spark, frame):
    """Yield `frame` as a Spark DataFrame with several partitions, each spanning several Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    schema = {"group": "string"} | dict.fromkeys(COLUMN_NAMES, "double")
    yield literal_table(spark, frame.itertuples(index=False), schema).repartition(5)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def expected_corr(pdf: pd.DataFrame, a: str, b: str) -> float | None:
    if a == b:
        return 1.0
    return None if "constant" in (a, b) else float(np.corrcoef(pdf[a], pdf[b])[0, 1])


def test_matrix_is_numerically_stable_and_null_for_constant_columns(rows, frame):
    expected = [
        (a, b, expected_corr(frame, a, b)) for a in COLUMN_NAMES for b in COLUMN_NAMES
    ]
    assert_rows(correlation.correlation_matrix(rows, COLUMN_NAMES), expected)


@pytest.mark.parametrize("max_groups", [1, 100])
def test_pairwise_correlations_per_group(rows, frame, monkeypatch, max_groups):
    monkeypatch.setattr(correlation, "MAX_GROUPS_PER_TASK", max_groups)
    expected = [
        (
            None if pd.isna(group) else group,
            a,
            b,
            len(group_pdf),
            expected_corr(group_pdf, a, b),
        )
        for group, group_pdf in frame.groupby("group", dropna=False)
        for i, a in enumerate(COLUMN_NAMES)
        for b in COLUMN_NAMES[i + 1 :]
    ]
    assert_rows(correlation.pair_correlations(rows, COLUMN_NAMES, ["group"]), expected)


@pytest.mark.parametrize("max_broadcast", [0, 50, 1000])
def test_rank_correlation_is_independent_of_join_strategy(rows, frame, max_broadcast):
    ranks = frame[COLUMN_NAMES].rank()
    expected = [
        (a, b, expected_corr(ranks, a, b)) for a in COLUMN_NAMES for b in COLUMN_NAMES
    ]
    assert_rows(
        correlation.rank_correlation_matrix(rows, COLUMN_NAMES, max_broadcast), expected
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_off_diagonal_is_null_with_fewer_than_two_rows(rows, n_rows):
    expected = [
        (a, b, 1.0 if a == b else None) for a in COLUMN_NAMES for b in COLUMN_NAMES
    ]
    assert_rows(
        correlation.correlation_matrix(rows.limit(n_rows), COLUMN_NAMES), expected
    )
