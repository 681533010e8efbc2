"""A Parquet table with one row per key that supports batch upserts."""

import operator
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, pmod, struct
from pyspark.sql.types import IntegralType, StructType

from flightlag.session import persisted
from flightlag.sources.storage import Journal, list_dir

MAX_PARTITIONS = 4096
_PARTITION_COLUMN = "part"
_MAX_KEY_RANGES = 16

MergeFn = Callable[[DataFrame], DataFrame]


def id_range_partition(id_col: str, ids_per_range: int = 2**22) -> Column:
    """Return a partition number by id range, since nearby ids tend to be updated together."""
    return expr(f"{id_col} div {ids_per_range}")


class KeyedTable:
    """A merge-on-read table at `path`, with one row per combination of `keys`.

    `part` is an integer partition expression that must depend only on the keys. A write stores
    just the changed rows as a new layer in each affected partition, then commits a journal entry.
    Readers see the previous snapshot until that entry exists, so a job can safely stop at any
    point. Reads take each key from its latest layer, and a partition is compacted when it reaches
    `max_layers`. Layers are sorted by key, so if the first key is an integer, a merge scans only
    the key ranges covered by its batch.

    Only one writer is supported at a time. Readers need neither `keys` nor `part`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        part: Column | None = None,
        max_layers: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._part = pmod(
            lit(0) if part is None else coalesce(part, lit(0)), MAX_PARTITIONS
        )
        self._max_layers = max_layers
        self._journal = Journal(spark, f"{path}/journal")

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        snapshot = self._journal.last()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._path}")
        return self._read(snapshot, snapshot["parts"])

    def folders(self) -> set[str]:
        """Return the data directories referenced by the current snapshot."""
        snapshot = self._journal.last() or {"parts": {}}
        return {
            f"{self._path}/{layer_dir}"
            for layers in snapshot["parts"].values()
            for layer_dir in layers
        }

    def superseded_folders(self) -> set[str]:
        """Return directories used only by old snapshots, deletable once no reader needs them."""
        all_layers = (
            layers
            for snapshot in self._journal.entries()
            for layers in snapshot["parts"].values()
        )
        return {
            f"{self._path}/{layer_dir}" for layers in all_layers for layer_dir in layers
        } - self.folders()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        self._commit(self._state(df), df)

    def merge(
        self, df: DataFrame, merge_fn: MergeFn, batch_id: int | None = None
    ) -> None:
        """Merge `df` into the table using `merge_fn`, which reduces rows to one per key.

        If `merge_fn` is not idempotent (a count, for example), pass an increasing `batch_id`
        so that batches that were already merged are skipped.
        """
        updates_df = merge_fn(df)
        snapshot = self._state(updates_df)
        if batch_id is not None:
            if batch_id <= snapshot.get("batch_no", -1):
                return
            snapshot["batch_no"] = batch_id
        if not snapshot["parts"]:
            self._commit(snapshot, updates_df)
            return
        with persisted(updates_df):
            existing_df = _filter_by_keys(
                self._read_around(snapshot, updates_df),
                updates_df,
                self._keys,
                "left_semi",
            )
            self._commit(snapshot, merge_fn(existing_df.unionByName(updates_df)))

    def _read_around(self, snapshot: dict, updates_df: DataFrame) -> DataFrame:
        """Read existing rows, pruned to the partitions and key ranges in `updates_df`."""
        is_integer = isinstance(updates_df.schema[self._keys[0]].dataType, IntegralType)
        key = col(self._keys[0]) if is_integer else lit(0)
        key_ranges = (
            updates_df.groupBy(self._part).agg(F.min(key), F.max(key)).collect()
        )
        existing_df = self._read(
            snapshot, {str(row[0]) for row in key_ranges} & snapshot["parts"].keys()
        )
        return existing_df.filter(
            _key_range_filter(
                key, [row[1:] for row in key_ranges if row[1] is not None]
            )
        )

    def _state(self, df: DataFrame) -> dict:
        """Return the latest snapshot (empty for a new table) with its journal entry number."""
        empty_snapshot = {
            "schema": df.schema.jsonValue(),
            "keys": self._keys,
            "parts": {},
        }
        return {**(self._journal.last() or empty_snapshot), "after": len(self._journal)}

    def _commit(self, snapshot: dict, df: DataFrame) -> None:
        partitions = snapshot["parts"]
        for partition, layer_dir in self._write(df).items():
            partitions[partition] = [*partitions.get(partition, []), layer_dir]
        to_compact = [
            partition
            for partition, layers in partitions.items()
            if len(layers) >= self._max_layers
        ]
        if to_compact:
            partitions |= {
                partition: [layer_dir]
                for partition, layer_dir in self._write(
                    self._read(snapshot, to_compact)
                ).items()
            }
        self._journal.append(snapshot, snapshot["after"])

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new directory and return the relative path of each partition written."""
        data_dir = f"data/{uuid.uuid4().hex}"
        prefix = f"{_PARTITION_COLUMN}="
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._part).hint(
            "rebalance", _PARTITION_COLUMN
        )
        sorted_df = partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *self._keys)
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._path}/{data_dir}"
        )
        names = list_dir(self._spark, f"{self._path}/{data_dir}")
        return {
            n.removeprefix(prefix): f"{data_dir}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _read(self, snapshot: dict, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot["schema"])
        partition_layers = [snapshot["parts"][p] for p in partitions]

        def read_layer(depth: int) -> DataFrame:
            paths = [
                f"{self._path}/{layers[depth]}"
                for layers in partition_layers
                if depth < len(layers)
            ]
            return self._spark.read.schema(schema).parquet(*paths)

        depths = range(1, max(map(len, partition_layers), default=0))
        if not depths:
            return read_layer(0)
        updates_df = reduce(
            lambda a, b: a.union(b),
            (read_layer(d).withColumn("_depth", lit(d)) for d in depths),
        )
        latest_row = max_by(struct(*schema.names), "_depth").alias("_row")
        latest_df = (
            updates_df.groupBy(*snapshot["keys"]).agg(latest_row).select("_row.*")
        )
        return _filter_by_keys(
            read_layer(0), updates_df, snapshot["keys"], "left_anti"
        ).union(latest_df)


def _key_range_filter(key: Column, ranges: list[tuple[int, int]]) -> Column:
    """Build a predicate for Parquet page skipping that matches nulls and at least `ranges`."""
    chunks = batched(sorted(ranges), len(ranges) // _MAX_KEY_RANGES + 1)
    predicates = (
        key.between(chunk[0][0], max(high for _, high in chunk)) for chunk in chunks
    )
    return reduce(operator.or_, predicates, key.isNull())


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi-join or anti-join `df` with `other_df` on `keys`, using null-safe equality."""
    keys_df = other_df.select(struct(*keys).alias("_key"))
    return df.join(keys_df, struct(*keys) == col("_key"), how)
