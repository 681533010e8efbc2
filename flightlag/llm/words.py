"""Vectorized tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Lookup tables of the byte values allowed in words. Bytes >= 128 belong to non-ASCII characters.
IS_NON_WHITESPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
IS_ALPHANUMERIC = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 64
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, including the first row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    equals_previous = ~is_run_start(keys[order])
    mask = np.empty(len(keys), bool)
    mask[order] = equals_previous | np.roll(equals_previous, -1)
    return mask


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by `offsets`, wrapping on overflow."""
    prefix_sums = np.concatenate(
        [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
    )
    return np.diff(prefix_sums[offsets])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. N-grams near the end are truncated."""
    ngrams = hashes.copy()
    for step in range(1, min(ngram_size, len(hashes))):
        ngrams[:-step] *= GOLDEN_GAMMA
        ngrams[:-step] += hashes[step:]
    return splitmix64(ngrams)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the window beginning at each of `starts`, in time independent of `window_size`."""
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix[1:])
    shift = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA_INVERSE))
    return splitmix64((prefix[starts + window_size] - prefix[starts]) * shift[starts])


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in the window starting at each position.

    Hashes are compared by their upper 32 bits and ties go to the rightmost one, so the selection
    depends only on the window's contents.
    """
    minima = hashes & ~_POSITION_MASK | _POSITION_MASK - np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (_POSITION_MASK - (minima & _POSITION_MASK)).astype(np.int64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text t has the word indices in [bounds[t], bounds[t + 1])."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, alphabet: np.ndarray, lower: bool = False
    ) -> "Words":
        """Tokenize into maximal runs of bytes in `alphabet`, optionally lowercasing A-Z."""
        # Newlines terminate each text, and the padding allows an 8-byte read of the last word.
        raw_texts = texts.to_pylist()
        joined = b"\n".join([*raw_texts, b"\n" * 8])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        text_bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in raw_texts], np.int64)
        )
        edges = np.flatnonzero(np.diff(alphabet.take(data), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def leading_bytes(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` bytes (at most 8) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = (
            splitmix64(self.leading_bytes(8)) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            chunk = self._read(
                self.starts[pending] + offset, np.minimum(lengths[pending] - offset, 8)
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def take(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow binary array."""
        edges = np.stack([self.starts, self.ends], axis=1).ravel()
        words_and_separators = binary_array(self.data, np.append(edges, len(self.data)))
        return words_and_separators.take(2 * word_indices)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _PREFIX_BYTE_MASKS[lengths]
