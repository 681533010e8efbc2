"""Per-task aggregation of the moments used to compute correlations.

This module runs on executors and must not import anything from the package.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Partial aggregates for a column pair within a group: the row count, both means, and the
# centred sums of squares and cross products.
MOMENTS_SCHEMA = {
    "col_a": "string",
    "col_b": "string",
    "n": "bigint",
    "mean_a": "double",
    "mean_b": "double",
    "sum_aa": "double",
    "sum_bb": "double",
    "sum_ab": "double",
}


class MomentsAccumulator:
    """Running count, means and centred cross products of the rows added so far."""

    def __init__(self, first_row: np.ndarray):
        self.n = 0
        # Starting from a real row keeps the deviations of a constant column at exactly zero.
        self.means = first_row.copy()
        self.products = np.zeros((len(first_row), len(first_row)))

    def add(self, rows: np.ndarray) -> None:
        """Add a batch of rows using the pairwise update of Chan, Golub and LeVeque."""
        deviations = rows - self.means
        delta = deviations.mean(axis=0)
        centred = deviations - delta
        weight = len(rows) / (self.n + len(rows))
        self.products += centred.T @ centred + np.outer(delta, delta) * self.n * weight
        self.means += delta * weight
        self.n += len(rows)

    def by_pair(self, names: Sequence[str]) -> list[np.ndarray]:
        """Return the `MOMENTS_SCHEMA` columns, with one row per pair of distinct columns."""
        a, b = np.triu_indices(len(names), k=1)
        labels = [np.take(names, a), np.take(names, b), np.full(len(a), self.n)]
        sums = [self.products[a, a], self.products[b, b], self.products[a, b]]
        return [*labels, self.means[a], self.means[b], *sums]


def task_moments(
    batches: Iterator[pa.RecordBatch],
    by: Sequence[str],
    names: Sequence[str],
    max_groups: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the partial moments of each group as its keys followed by `MOMENTS_SCHEMA`.

    Input batches hold the `by` columns followed by one column per name. Accumulators are flushed
    once there are more than `max_groups`, so a group may be emitted more than once.
    """
    accumulators: dict[tuple[pa.Scalar, ...], MomentsAccumulator] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while accumulators:
            key, accumulator = accumulators.popitem()
            moment_cols = accumulator.by_pair(names)
            key_cols = [pa.repeat(value, len(moment_cols[0])) for value in key]
            yield pa.record_batch(
                [*key_cols, *moment_cols], names=[*by, *MOMENTS_SCHEMA]
            )

    for batch in filter(len, batches):
        for key, rows in _split(batch, list(by)):
            accumulators.setdefault(key, MomentsAccumulator(rows[0])).add(rows)
        if len(accumulators) > max_groups:
            yield from flush()
    yield from flush()


def _split(batch: pa.RecordBatch, by: list[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield the key and value matrix of each group in a batch, with nulls converted to NaN."""
    rows = np.column_stack(
        [c.to_numpy(zero_copy_only=False) for c in batch.columns[len(by) :]]
    )
    if not by:
        yield (), rows
        return
    keys = pa.table(batch.select(by)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = keys.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for *key, row_indices in zip(*groups.select([*by, "_row_list"]).columns):
        yield tuple(key), rows[row_indices.values.to_numpy()]
