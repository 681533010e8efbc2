"""A Bloom filter for Python tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from flightlag.llm.corpus import map_chunks, ship_package
from flightlag.llm.exchange import assign_shards
from flightlag.llm.words import splitmix64


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of at most 16 MiB, used to drop non-matching rows before a join.

    It has no false negatives. With very many keys the false positive rate is high, which slows
    the downstream join but does not affect the results.
    """

    words: np.ndarray

    MAX_WORDS = 1 << 21

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build the filter from a DataFrame with one integer column. The input is scanned twice."""
        n_words = min(cls.MAX_WORDS, keys.count() // 2 + 1)

        def compute_bitmasks(batches):
            for batch in batches:
                word_idx, bits = cls._place(batch[0].to_numpy(), n_words)
                yield pa.record_batch({"word": word_idx, "bits": bits.view(np.int64)})

        ship_package(keys.sparkSession)
        bitmasks = keys.mapInArrow(compute_bitmasks, "word long, bits long")
        merged = bitmasks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(n_words, np.uint64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        word_idx, bits = self._place(keys, len(self.words))
        return self.words[word_idx] & bits == bits

    @staticmethod
    def _place(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        hashes, one = splitmix64(keys), np.uint64(1)
        bits = (
            one << (hashes & 63)
            | one << (hashes >> 6 & 63)
            | one << (hashes >> 12 & 63)
        )
        return assign_shards(hashes, n_words), bits


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto `df` by ``doc_id``, using a Bloom filter to reduce the shuffle."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        Sieve.of(df.select("doc_id"))
    )

    def filter_chunk(chunk):
        return chunk.filter(bloom_filter.value.passes(chunk["doc_id"].to_numpy()))

    return df.join(
        map_chunks(texts, filter_chunk, "doc_id long, text binary"), "doc_id"
    )
