"""Hashed word shingle sets for documents, and their partitioning into hash-range segments."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from flightlag.llm.words import (
    GOLDEN_GAMMA,
    IS_NON_WHITESPACE,
    Words,
    binary_array,
    lengths_to_offsets,
    ngram_hashes,
    splitmix64,
    concat_ranges,
)

_BAND_GROWTH_FACTOR = 1.4
_SEGMENT_HEADROOM_FACTOR = 1.1
_MAX_SIZE = 1 << 31


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes per text. Text t has hashes[bounds[t] : bounds[t + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build sets of shingles of `shingle_words` lower-cased words.

        A shorter text produces a single shingle, and an empty text produces none.
        """
        words = Words.split(texts, IS_NON_WHITESPACE, lower=True)
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, shingle_words)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start < shingle_words:
                sets.append(ngram_hashes(hashes[start:end], shingle_words)[:1])
            else:
                shingles = np.sort(ngrams[start : end - shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        return cls(
            np.concatenate(sets),
            lengths_to_offsets(np.array([len(shingles) for shingles in sets])),
        )

    @classmethod
    def from_binary(cls, sets: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        """Deserialise the output of `as_binary`."""
        blobs = sets.to_pylist()
        sizes = np.array([len(blob) // 8 for blob in blobs], np.int64)
        return cls(np.frombuffer(b"".join(blobs), np.uint64), lengths_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def as_binary(self) -> pa.Array:
        """Serialise each set as the raw bytes of its hashes."""
        return binary_array(self.hashes.view(np.uint8), 8 * self.bounds)


@dataclass(frozen=True)
class Segments:
    """Shingle sets, each partitioned into the segments of a size band.

    Per segment: `text`, `band`, `number` and `signature`. The signature is the sum of the
    segment's hashes plus a salt derived from its band and number. Per element: its hash
    (`elements`) and its segment index (`segment_of`).
    """

    text: np.ndarray
    band: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    elements: np.ndarray
    segment_of: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each element, the signature of its segment with that element removed."""
        return self.signature[self.segment_of] - self.elements


class SizeBands:
    """Ranges of set sizes, with the number of segments used for each range.

    At threshold t, a set of size s differs from any smaller, similar set in at most
    2s(1 - t)/(1 + t) elements. A band's segment count exceeds this bound for every set that may
    probe it.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        min_sizes = [1]
        while min_sizes[-1] < _MAX_SIZE:
            min_sizes.append(
                math.ceil(min_sizes[-1] * max(_BAND_GROWTH_FACTOR, 1 / threshold))
            )
        self.lows = np.array(min_sizes)
        max_sizes = self.lows[1:] - 1
        max_distances = (
            max_sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.numerator
        )
        self.n_segments = np.ceil(
            (max_distances + 1) * _SEGMENT_HEADROOM_FACTOR
        ).astype(np.int64)

    def band_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index for each size. Sizes must be at least 1."""
        return np.searchsorted(self.lows, sizes, side="right") - 1

    def segments(
        self, sets: ShingleSets, text_idx: np.ndarray, bands: np.ndarray
    ) -> Segments:
        """Partition each set selected by `text_idx`, using its corresponding band in `bands`."""
        sizes = sets.sizes[text_idx]
        counts = self.n_segments[bands]
        elements = sets.hashes[concat_ranges(sets.bounds[text_idx], sizes)]
        local_segment = (elements >> 32) * np.repeat(
            counts.astype(np.uint64), sizes
        ) >> 32
        segment_of = np.repeat(
            lengths_to_offsets(counts)[:-1], sizes
        ) + local_segment.astype(np.int64)
        band = np.repeat(bands, counts)
        number = concat_ranges(np.zeros_like(counts), counts)
        signature = splitmix64((number << 8 | band).astype(np.uint64) + GOLDEN_GAMMA)
        np.add.at(signature, segment_of, elements)
        return Segments(
            np.repeat(text_idx, counts), band, number, signature, elements, segment_of
        )

    def probed(self, sets: ShingleSets) -> Segments:
        """Build probe segments for each set's band, and the band below if it may hold a match."""
        text_idx = np.flatnonzero(sets.sizes)
        sizes = sets.sizes[text_idx]
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        max_band = self.band_of(sizes)
        min_band = self.band_of(min_match_sizes)
        counts = max_band - min_band + 1
        return self.segments(
            sets, np.repeat(text_idx, counts), concat_ranges(min_band, counts)
        )
