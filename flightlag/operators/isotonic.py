"""Isotonic regression using the pool adjacent violators algorithm (PAVA).

This module runs on executors and must not import anything from the package.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa

POOL_SCHEMA = "model_version string, low double, high double, n bigint, n_late bigint"


def pool_adjacent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted `POOL_SCHEMA` rows until the late rate strictly increases within each version.

    Merge order does not affect the result, so partitions can be pooled separately and their
    outputs pooled again.
    """
    pools, schema = [], None
    for batch in batches:
        schema = batch.schema
        for version, low, high, n, n_late in zip(
            *(column.to_pylist() for column in batch)
        ):
            while (
                pools
                and pools[-1][0] == version
                and pools[-1][4] * n >= n_late * pools[-1][3]
            ):
                _, low, _, prev_n, prev_n_late = pools.pop()
                n, n_late = n + prev_n, n_late + prev_n_late
            pools.append((version, low, high, n, n_late))
    if pools:
        yield pa.record_batch(list(zip(*pools)), schema=schema)
