"""Test that repeated loss of shuffle output and cached blocks does not change query results."""

import pytest

from flightlag.llm import queries
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import fan_out
from tests.test_losses import repeated_losses


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_passages,
        queries.benchmark_overlap,
        queries.packed_pieces,
        queries.language_model_scores,
        queries.collocations,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unaffected_by_executor_loss(spark, small_tables, query):
    baseline_rows = collect_rows(query(spark, small_tables))
    with fan_out(spark, 3), repeated_losses(spark, seconds_apart=2.0):
        assert_rows(query(spark, small_tables), baseline_rows)
