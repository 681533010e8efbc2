"""Counts by 64-bit key, stored as sorted hash arrays in a few large memory-mapped files.

Keys are sorted within each shard. Their leading bits are stored once, in a slot directory, and
each entry stores a fingerprint: the next 32 bits, or all remaining bits. A lookup therefore touches
only a few cache lines, and 32-bit fingerprints give a false positive rate of about 1 in 300 million
regardless of table size. Values are dictionary-encoded, since counts have low cardinality.

A file holds consecutive shards, followed by a footer with the offsets of their arrays. All keys
that map to a file are looked up in one vectorised binary search, in file order, so a lookup costs
the same whether the file has one shard or thousands.
"""

import functools
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from flightlag.llm.corpus import locate
from flightlag.llm.exchange import argsort_groups, assign_shards
from flightlag.llm.words import lengths_to_offsets, splitmix64

_ENTRIES_PER_SLOT = 16
# Footer fields per shard: two sizes (slot bits, code width in bytes) and four array offsets.
_SIZES, _ARRAYS = 2, 4
_COPY_BYTES = 1 << 24


@dataclass(frozen=True)
class ShardedHashTable:
    """Maps each key to `n_fields` integers. Each of its `files` is named after its first shard."""

    prefix: str
    n_fields: int
    key_bytes: int
    n_shards: int
    files: Sequence[int] = ()

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        result = np.zeros((self.n_fields, len(keys)), np.int64)
        shard = assign_shards(keys, self.n_shards)
        file_numbers = np.searchsorted(self.files, shard, side="right")
        order, bounds = argsort_groups(file_numbers)
        for indices in (order[start:end] for start, end in pairwise(bounds)):
            if file_numbers[indices[0]]:
                first_shard = self.files[file_numbers[indices[0]] - 1]
                file = _memory_map_file(f"{self.prefix}-{first_shard}")
                matches, values = self._find(
                    file, shard[indices] - first_shard, keys[indices]
                )
                result[:, indices[matches]] = values
        return result

    @contextmanager
    def new_file(self, first_shard: int) -> Iterator["FileWriter"]:
        """Write a file atomically, so a retried task can safely overwrite it."""
        file_system, location = locate(f"{self.prefix}-{first_shard}")
        temp_path = f"{location}.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as stream:
            writer = FileWriter(self, first_shard, stream)
            yield writer
            writer.finish()
        file_system.move(temp_path, location)

    def split(self, keys: np.ndarray, slot_bits) -> tuple[np.ndarray, np.ndarray]:
        """Split each key into its slot in the shard's directory and its stored fingerprint."""
        local_keys = keys * np.uint64(self.n_shards)
        slot_bits = np.asarray(slot_bits, np.uint64)
        fingerprints = local_keys << slot_bits >> 64 - 8 * self.key_bytes
        return (local_keys >> 64 - slot_bits).view(np.int64), fingerprints.astype(
            f"<u{self.key_bytes}"
        )

    def _find(
        self, file: np.ndarray, shard: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the indices of the keys found in `file` and their values, one array per field."""
        int64_view, directory, entries = map(
            file.view, ("<i8", "<u4", f"<u{self.key_bytes}")
        )
        (
            slot_bits,
            code_bytes,
            value_offsets,
            directory_offsets,
            entry_offsets,
            code_offsets,
        ) = _contents(file)
        shard = np.minimum(shard, len(slot_bits) - 1)
        slots, fingerprints = self.split(keys, slot_bits[shard])
        slots += directory_offsets[shard] // 4
        base = entry_offsets[shard] // self.key_bytes
        start = directory[slots]
        positions = base + start
        remaining = (directory[slots + 1] - start).astype(np.int64)
        occupied = remaining > 0
        for _ in range(int(remaining.max()).bit_length()):
            half = remaining >> 1
            positions += half * (entries.take(positions + half) <= fingerprints)
            remaining -= half
        matches = np.flatnonzero(occupied & (entries.take(positions) == fingerprints))

        shard = shard[matches]
        entry_idx = (positions - base)[matches]
        width = code_bytes[shard]
        unaligned = np.ndarray(len(file) - 3, "<u4", file, strides=(1,))
        code = unaligned[code_offsets[shard] + entry_idx * width] & (1 << 8 * width) - 1
        row_start = value_offsets[shard] // 8 + code * self.n_fields
        return matches, [
            int64_view.take(row_start + field) for field in range(self.n_fields)
        ]


class FileWriter:
    """Appends shards to a file in ascending order. Skipped shards are treated as empty."""

    def __init__(
        self, table: ShardedHashTable, first_shard: int, stream: pa.NativeFile
    ):
        self._table = table
        self.first_shard = first_shard
        self._stream = stream
        self._contents: dict[int, Sequence[int]] = {}
        # An all-zero footer entry points here, to a directory with a single empty slot.
        stream.write(bytes(8))

    def add(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's distinct `keys` and their `values`, given as one column per key."""
        slot_bits = (len(keys) // _ENTRIES_PER_SLOT + 1).bit_length()
        order = np.argsort(keys * np.uint64(self._table.n_shards), kind="stable")
        slots, fingerprints = self._table.split(keys[order], slot_bits)
        directory = lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype("<u4")
        digest = functools.reduce(
            lambda acc, field: splitmix64(acc) + field, values.view(np.uint64)
        )
        _, unique_idx, codes = np.unique(digest, return_index=True, return_inverse=True)
        codes = codes[order].astype(np.min_scalar_type(len(unique_idx)))
        footer_entry = self._contents[shard] = [slot_bits, codes.itemsize]
        for array in (values[:, unique_idx].T, directory, fingerprints, codes):
            footer_entry.append(self._stream.tell())
            self._stream.write(array.tobytes() + bytes(-array.nbytes % 8))

    def add_file(self, source: ShardedHashTable, first_shard: int) -> None:
        """Copy all shards from one file of `source`, which must have the same table settings."""
        file_system, location = locate(f"{source.prefix}-{first_shard}")
        with file_system.open_input_file(location) as file:
            footer_size = int.from_bytes(file.read_at(8, file.size() - 8), "little")
            body_size = file.size() - footer_size
            footer = _contents(
                np.frombuffer(file.read_at(footer_size, body_size), np.uint8)
            ).copy()
            footer[_SIZES:] += self._stream.tell()
            self._contents.update(enumerate(footer.T[:-1].tolist(), first_shard))
            for start in range(0, body_size, _COPY_BYTES):
                self._stream.write(
                    file.read_at(min(_COPY_BYTES, body_size - start), start)
                )

    def finish(self) -> None:
        """Write the footer and its size. An empty sentinel entry covers all later shards."""
        n_entries = max(self._contents) - self.first_shard + 2
        footer = np.zeros((_SIZES + _ARRAYS, n_entries), "<i8")
        for shard, footer_entry in self._contents.items():
            footer[:, shard - self.first_shard] = footer_entry
        self._stream.write(footer.tobytes() + (footer.nbytes + 8).to_bytes(8, "little"))


def _contents(file: np.ndarray) -> np.ndarray:
    int64_view = file.view("<i8")
    return int64_view[-int64_view[-1] // 8 : -1].reshape(_SIZES + _ARRAYS, -1)


@functools.lru_cache(maxsize=4096)
def _memory_map_file(path: str) -> np.ndarray:
    """Memory-map a file in place if it is mounted locally, otherwise from an executor-local copy."""
    file_system, location = locate(path)
    if not isinstance(file_system, fs.LocalFileSystem):
        local_path = os.path.join(
            SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, path).hex
        )
        if not os.path.exists(local_path):
            temp_path = f"{local_path}.{uuid.uuid4().hex}.draft"
            fs.copy_files(location, temp_path, source_filesystem=file_system)
            os.replace(temp_path, local_path)
        location = local_path
    # The buffer keeps the mapping alive, so the file handle can be closed.
    with pa.memory_map(location) as file:
        return np.frombuffer(file.read_buffer(), np.uint8)
