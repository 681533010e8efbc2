"""Text tokenisation with a cache, so that each distinct word is encoded only once per worker."""

import functools
import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flightlag.llm.words import (
    IS_NON_WHITESPACE,
    Words,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_CACHE_SIZE = 3_000_000
_WORDS_PER_CALL = 20_000
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@functools.lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> "Encoder":
    """Return the encoder for a tokenizer file's contents, cached per process across tasks."""
    return Encoder(tokenizer_json)


class Encoder:
    """Produces the same token ids as the `tokenizers` library, without adding special tokens.

    A tokenizer that has an end-of-word suffix and drops whitespace encodes each word independently,
    so its ids are stored per word in a bounded cache. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_word_suffix = bool(
            json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        )
        self._by_word = has_word_suffix and self._agree(b" a \t\r\n\v\fb ", b"a", b"b")
        self._splits_marks = self._agree(b"word.", b"word", b".") and self._agree(
            b"a,", b"a", b","
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._call(texts.to_pylist())
        words = self._split(texts)
        hashes, first_idx, inverse = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        if len(self._hashes) + len(hashes) > _MAX_CACHE_SIZE:
            self._forget()
        cache_idx = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes[cache_idx] != hashes
        ids, counts = self._call(words.take(first_idx[is_miss]).to_pylist())
        starts = len(self._ids) + lengths_to_offsets(counts)[:-1]
        self._hashes = np.insert(self._hashes, cache_idx[is_miss], hashes[is_miss])
        self._starts = np.insert(self._starts, cache_idx[is_miss], starts)
        self._counts = np.insert(self._counts, cache_idx[is_miss], counts)
        self._ids = np.append(self._ids, ids)

        cache_idx += np.cumsum(is_miss) - is_miss
        counts = self._counts[cache_idx].astype(np.int64)[inverse]
        return self._ids[
            concat_ranges(self._starts[cache_idx][inverse], counts)
        ], segment_sums(counts, words.bounds)

    def _split(self, texts: pa.Array) -> Words:
        """Split on whitespace, also separating a trailing full stop or comma if the tokenizer does."""
        words = Words.split(texts, IS_NON_WHITESPACE)
        if not self._splits_marks:
            return words
        last_byte = words.data[words.ends - 1]
        prev_byte = words.data[words.ends - 2]
        punct_idx = np.flatnonzero(
            ((last_byte == ord(".")) | (last_byte == ord(","))) & _IS_LETTER[prev_byte]
        )
        starts = np.insert(words.starts, punct_idx + 1, words.ends[punct_idx] - 1)
        ends = np.insert(words.ends, punct_idx, words.ends[punct_idx] - 1)
        bounds = np.searchsorted(starts, words.text_bounds)
        return Words(words.data, words.text_bounds, starts, ends, bounds)

    def _forget(self) -> None:
        # Use the maximum hash as a sentinel so that searchsorted always returns a valid index.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._counts = np.zeros(1, np.uint32), np.zeros(1, np.uint32)
        self._ids = np.empty(0, np.uint32)

    def _agree(self, text: bytes, *parts: bytes) -> bool:
        return np.array_equal(self._call([text])[0], self._call(list(parts))[0])

    def _call(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _WORDS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return np.array(ids, np.uint32), np.array(counts, np.int64)
