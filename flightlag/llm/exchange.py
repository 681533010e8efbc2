"""Efficient shuffling of many small records.

The overhead of a Spark row exceeds the few numbers in an n-gram or signature. Each task therefore
packs a chunk's records into compressed bundles, Spark shuffles the bundles, and the task receiving
a shard unpacks them. Shards are sized to fit in memory, so their number grows with the data.

A chunk produces at most `FAN_OUT` bundles. With more shards than that, each bundle covers a range
of shards and goes to a relay: an intermediate task that merges bundles from many chunks and
repartitions them into narrower ranges. This keeps bundles large at any corpus size. One relay
stage supports a quarter of a million shards, and two support over a hundred million.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flightlag.llm.bundles import Records, pack, unpack, unpacked_size_bytes
from flightlag.llm.corpus import CHUNK_BYTES, map_chunks, get_shuffle_partitions
from flightlag.llm.words import GOLDEN_GAMMA, is_duplicated, is_run_start

BUNDLE_SCHEMA = "shard long, bundle binary"
RECORDS_PER_SHARD = 1_000_000
FAN_OUT = 512
FAN_OUT_CONFIG_KEY = "spark.flightlag.exchange.fanOut"
# Sentinel shard for records that need no co-location. These records are distributed evenly.
ANY_SHARD = -1
_RELAY_BATCH_BYTES = 32 << 20

Combiner = Callable[[Records], Records]


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each hash to a shard by range-partitioning the hash space."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def argsort_groups(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of small integer labels and the group offsets in that order."""
    downcast = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    return order, np.append(np.flatnonzero(is_run_start(downcast[order])), len(order))


@dataclass(frozen=True)
class Exchange:
    """A shuffle from chunks to `n_shards` shards, with a shard range for each of `n_tasks` tasks."""

    n_shards: int
    n_tasks: int
    fan_out: int = FAN_OUT

    @classmethod
    def to_shards(cls, spark: SparkSession, n_shards: int) -> "Exchange":
        """Create an exchange with one task per shuffle partition."""
        fan_out = int(spark.conf.get(FAN_OUT_CONFIG_KEY, str(FAN_OUT)))
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT_CONFIG_KEY} must be at least 2")
        return cls(n_shards, get_shuffle_partitions(spark), fan_out)

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        total_size: float,
        shard_size: float = RECORDS_PER_SHARD,
    ) -> "Exchange":
        """Create an exchange with enough shards for `total_size`, divided equally among tasks."""
        n_tasks = get_shuffle_partitions(spark)
        return cls.to_shards(
            spark, n_tasks * max(1, math.ceil(total_size / shard_size / n_tasks))
        )

    @functools.cached_property
    def spans(self) -> list[int]:
        """The number of shards a bundle covers at each shuffle stage. The last is always 1."""
        n_stages = next(
            n for n in itertools.count(1) if self.fan_out**n >= self.n_shards
        )
        branching_factor = next(
            n for n in itertools.count(1) if n**n_stages >= self.n_shards
        )
        return [branching_factor**remaining for remaining in reversed(range(n_stages))]

    def send(self, records: Records) -> pa.RecordBatch:
        """Pack a chunk's records into rows of `BUNDLE_SCHEMA`."""
        return _build_bundle_batch(records, range(0, self.n_shards, self.spans[0]))

    def relay(
        self, stage: int, combiner: Combiner, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Repack one shuffle stage's sorted bundles for the next stage, in size-bounded batches."""
        input_span, output_span = self.spans[stage : stage + 2]
        for start, bundles in _group_by_shard_range(batches, input_span):
            for bundle_batch in _batch_bundles(bundles):
                ranges = range(
                    start, min(start + input_span, self.n_shards), output_span
                )
                yield _build_bundle_batch(combiner(unpack(bundle_batch, start)), ranges)

    def map_tasks(
        self,
        bundles: DataFrame,
        combiner: Combiner,
        func: Callable[[Iterator[tuple[int, Records]]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle `bundles` and pass each task's non-empty shards to `func` in ascending order.

        Relays apply `combiner` to the records they merge, so that a key present in every chunk
        does not skew its shard. The combiner may only change a record's shard to `ANY_SHARD`.
        """
        partition_id = expr(f"int(shard * {self.n_tasks} div {self.n_shards})")
        for stage in range(len(self.spans) - 1):
            # Sort on both columns so that a retried relay task merges the same bundles.
            partitioned = bundles.repartitionById(self.n_tasks, partition_id)
            relay = functools.partial(self.relay, stage, combiner)
            bundles = partitioned.sortWithinPartitions("shard", "bundle").mapInArrow(
                relay, BUNDLE_SCHEMA
            )

        def process_shards(batches):
            yield from func(
                (shard, unpack(list(group), shard))
                for shard, group in _group_by_shard_range(batches, 1)
            )

        partitioned = bundles.repartitionById(self.n_tasks, partition_id)
        return partitioned.sortWithinPartitions("shard").mapInArrow(
            process_shards, schema
        )

    def map_shards(
        self,
        bundles: DataFrame,
        combiner: Combiner,
        func: Callable[[Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Like `map_tasks`, but apply `func` to each shard's records independently."""
        return self.map_tasks(
            bundles,
            combiner,
            lambda shards: (func(records) for _, records in shards),
            schema,
        )


def _build_bundle_batch(records: Records, ranges: range) -> pa.RecordBatch:
    """Pack records into one bundle per non-empty shard range.

    Each bundle is routed to a shard within its range, and so to that shard's task. The choice
    varies by source partition, which balances the relay work across all tasks of the range.
    """
    scattered_offsets = (
        np.arange(len(records)) * 0x9E3779B1 % (ranges.stop - ranges.start)
    )
    shard_offsets = np.where(
        records.shard == ANY_SHARD, scattered_offsets, records.shard - ranges.start
    )
    range_ids, local_shards = np.divmod(shard_offsets, ranges.step)
    order, bounds = argsort_groups(range_ids)
    range_starts = ranges.start + range_ids[order[bounds[:-1]]] * ranges.step
    partition_id = TaskContext.get().partitionId() if TaskContext.get() else 0
    fraction = partition_id * int(GOLDEN_GAMMA) % 2**64 >> 32
    shards = range_starts + (
        np.minimum(ranges.step, ranges.stop - range_starts) * fraction >> 32
    )
    bundles = pack(replace(records, shard=local_shards).take(order), bounds)
    return pa.record_batch({"shard": shards, "bundle": pa.array(bundles, pa.binary())})


def _group_by_shard_range(
    batches: Iterable[pa.RecordBatch], span: int
) -> Iterator[tuple[int, Iterator]]:
    """Yield the first shard and the bundles of each range. Rows must be sorted by shard."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for range_id, group in itertools.groupby(rows, lambda row: row[0] // span):
        yield range_id * span, (bundle for _, bundle in group)


def _batch_bundles(bundles: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for bundle in bundles:
        batch.append(bundle)
        batch_bytes += unpacked_size_bytes(bundle)
        if batch_bytes >= _RELAY_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def find_duplicate_key_records(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    fields: Sequence[str],
    estimated_count: float,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the records whose key, a 64-bit hash in the first field, occurs more than once.

    `extract_records` builds the records for each chunk of `df`, about `estimated_count` in total.
    Most keys are unique and never become Spark rows. Hot keys cause no skew: each chunk sends one
    record per key to that key's shard and distributes the rest, known duplicates, evenly. `df`
    must therefore keep its row order on task retry: either sorted or read from stored files.
    """
    exchange = Exchange.sized(df.sparkSession, estimated_count)

    def pack_chunk(chunk):
        columns = [field.astype(np.int64) for field in extract_records(chunk)]
        shard = assign_shards(columns[0].view(np.uint64), exchange.n_shards)
        return exchange.send(
            _spread_duplicate_keys(Records(shard, np.stack([*columns, 0 * shard])))
        )

    def select_duplicates(records):
        *columns, duplicate_flags = records.numbers
        has_duplicate_key = duplicate_flags.astype(bool) | is_duplicated(columns[0])
        return pa.record_batch(
            [field[has_duplicate_key] for field in columns], list(fields)
        )

    bundles = map_chunks(df, pack_chunk, BUNDLE_SCHEMA, chunk_bytes)
    schema = ", ".join(f"{field} long" for field in fields)
    return exchange.map_shards(
        bundles, _spread_duplicate_keys, select_duplicates, schema
    )


def _spread_duplicate_keys(records: Records) -> Records:
    """Flag duplicate keys in the last field and route all but one record per key to `ANY_SHARD`."""
    records = records.take(np.argsort(records.numbers[0] + records.shard))
    is_repeat = ~is_run_start(records.numbers[0], records.shard)
    records.numbers[-1] |= is_repeat | np.roll(is_repeat, -1)
    return replace(records, shard=np.where(is_repeat, ANY_SHARD, records.shard))
