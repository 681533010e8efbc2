"""Compressed serialisation of records with a few integer fields and an optional string."""

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from flightlag.llm.words import binary_array, lengths_to_offsets

# Header layout: record count, field count, has-strings flag, uncompressed size of the strings,
# and compressed size of the numeric fields. Sizes are in bytes.
_HEADER = struct.Struct("<IB?II")


@dataclass(frozen=True)
class Records:
    """A batch of records, each with a `shard`, a column of 64-bit `numbers` and an optional string."""

    shard: np.ndarray
    numbers: np.ndarray
    strings: pa.Array | None = None

    def __len__(self) -> int:
        return len(self.shard)

    def take(self, indices: np.ndarray) -> "Records":
        """Return the records at the given indices."""
        strings = None if self.strings is None else self.strings.take(indices)
        return Records(self.shard[indices], self.numbers.take(indices, axis=1), strings)


def pack(records: Records, offsets: np.ndarray) -> list[bytes]:
    """Serialise the records into one compressed bundle per pair of consecutive `offsets`.

    The first field is delta-encoded. All fields are split into byte planes and all-zero planes
    are omitted, so small or sorted values are compact and fast to compress.
    """
    if not len(records):
        return []
    has_strings = records.strings is not None
    lengths = [pc.binary_length(records.strings).to_numpy()] if has_strings else []
    numbers = np.vstack([records.numbers, records.shard, *lengths], dtype=np.int64)
    numbers[0, 1:] = np.diff(numbers[0])
    numbers[0, offsets[:-1]] = records.numbers[0, offsets[:-1]]
    nonzero_mask = (
        np.bitwise_or.reduce(numbers, axis=1).view(np.uint8).reshape(-1, 8) > 0
    )
    planes = _as_byte_planes(numbers)[nonzero_mask]
    plane_bitmap = np.packbits(nonzero_mask).tobytes()

    number_codec = zstandard.ZstdCompressor(level=1)
    text_codec = zstandard.ZstdCompressor(level=3)
    bundles = []
    for start, end in pairwise(offsets.tolist()):
        compressed = number_codec.compress(planes[:, start:end].tobytes())
        text = _get_data_buffer(records.strings[start:end]) if has_strings else b""
        header = _HEADER.pack(
            end - start, len(numbers), has_strings, len(text), len(compressed)
        )
        bundles.append(
            header
            + plane_bitmap
            + compressed
            + (text_codec.compress(text) if len(text) else b"")
        )
    return bundles


def unpack(bundles: Sequence[bytes], first_shard: int = 0) -> Records:
    """Deserialise one or more bundles, offsetting their shard ids by `first_shard`."""
    headers = [_HEADER.unpack_from(bundle) for bundle in bundles]
    offsets, (_, n_fields, has_strings, *_) = (
        lengths_to_offsets([header[0] for header in headers]),
        headers[0],
    )
    numbers = np.zeros((n_fields, offsets[-1]), np.int64)
    texts = []
    planes = _as_byte_planes(numbers)
    decompress = zstandard.ZstdDecompressor().decompress
    for bundle, header, (start, end) in zip(
        bundles, headers, pairwise(offsets.tolist())
    ):
        *_, text_bytes, compressed_bytes = header
        plane_bitmap = np.frombuffer(bundle, np.uint8, n_fields, _HEADER.size)
        payload = memoryview(bundle)[_HEADER.size + n_fields :]
        stored_planes = np.frombuffer(
            decompress(payload[:compressed_bytes]), np.uint8
        ).reshape(-1, end - start)
        planes[np.unpackbits(plane_bitmap).reshape(-1, 8) > 0, start:end] = (
            stored_planes
        )
        numbers[0, start:end] = np.cumsum(numbers[0, start:end])
        if text_bytes:
            texts.append(decompress(payload[compressed_bytes:]))
    if not has_strings:
        return Records(numbers[-1] + first_shard, numbers[:-1])
    strings = binary_array(
        np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(numbers[-1])
    )
    return Records(numbers[-2] + first_shard, numbers[:-2], strings)


def unpacked_size_bytes(bundle: bytes) -> int:
    """Return the in-memory size of a bundle's records after decompression."""
    n_records, n_fields, _, text_bytes, _ = _HEADER.unpack_from(bundle)
    return 8 * n_records * n_fields + text_bytes


def _as_byte_planes(numbers: np.ndarray) -> np.ndarray:
    """Return a byte view indexed by (field, byte, record)."""
    return numbers.view(np.uint8).reshape(*numbers.shape, 8).transpose(0, 2, 1)


def _get_data_buffer(strings: pa.Array) -> pa.Buffer:
    """Return the contiguous slice of the Arrow data buffer that holds these strings."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return data[offsets[0] : offsets[-1]]
