"""Pack tokenised documents into fixed-size windows using sum-of-squares bin packing.

The state is a histogram of open windows by fill level. Each piece is placed to minimise the sum of
the squared counts, which keeps gaps of every size available for later pieces to fill exactly
(Csirik et al., 2006). Each partition is packed online by the task that tokenises it, so no shuffle
is needed.
"""

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from flightlag.llm.corpus import (
    deduplicate_by_key,
    ship_package,
    iter_chunk_slices,
    select_sorted_texts,
)
from flightlag.llm.tokens import get_default_tokenizer_path, encoder_for
from flightlag.llm.words import lengths_to_offsets

_PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class SumOfSquaresPacker:
    """Online bin packer for one stream of pieces, tracking open windows by fill level."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity = capacity
        self._max_open = max_open
        self._n_open = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def best_level(self, length: int) -> int:
        """Return the fill level where a piece minimises the sum of squares; 0 means a new window.

        Empty and full windows are excluded from the sum. Ties go to the highest level.
        """
        source = self._counts[: self.capacity - length + 1]
        target = self._counts[length:]
        source_delta = np.where(source > 0, 1 - 2 * source, np.inf)
        target_delta = 2 * target + 1
        source_delta[0], target_delta[-1] = 0, 0
        return len(source) - 1 - int(np.argmin((source_delta + target_delta)[::-1]))

    def add(self, piece: Piece, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Add a document, split only into full windows and a remainder; yield closed windows."""
        while len(piece.ids) > self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        # Copy the slice so an open window does not keep the whole chunk's token ids in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            yield window
            return
        self._windows[level].append(window)
        self._counts[level] += 1
        self._n_open += 1
        if self._n_open >= self._max_open:
            yield from self.close(fill_gaps)

    def close(self, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With `fill_gaps`, split the emptiest to fill the others."""
        levels = np.repeat(np.arange(self.capacity + 1), self._counts).tolist()
        windows = [(level, self._take(level)) for level in reversed(levels)]
        for level, window in windows:
            while fill_gaps and level < self.capacity and windows[-1][1] is not window:
                source_window = windows[-1][1]
                moved, remainder = source_window.pop().cut(self.capacity - level)
                window.append(moved)
                level += len(moved.ids)
                if len(remainder.ids):
                    source_window.append(remainder)
                elif not source_window:
                    windows.pop()
            yield window

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        self._n_open -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 1,
    fill_gaps: bool = True,
    max_open: int = 8192,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    `tokenizer_path` is a `tokenizers` library file on the machine that submits the job. Each
    document ends with `eos_token_id`, so null or empty text produces only that token. Documents go
    through `deduplicate_by_key` and their other columns are dropped. Each piece has ``doc_id``,
    ``start`` and ``length`` within the document's ``doc_tokens``, ``sequence_id``, ``offset``, and
    ``ids`` encoded as little-endian 32-bit integers.

    Windows are flushed when a partition ends or `max_open` are open. With `fill_gaps`, pieces are
    then split to fill all but one window; otherwise a document that fits a window is never split.
    Each partition is packed in ``doc_id`` order, so task retries are deterministic.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_path or get_default_tokenizer_path())
    tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def pack_partition(batches):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_for(tokenizer_json.value)
        packer = SumOfSquaresPacker(capacity, max_open)
        next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            ids, counts = encoder.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_token_id)
            offsets = lengths_to_offsets(counts + 1).tolist()
            closed = []
            for doc_id, start, end in zip(
                chunk["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                closed += packer.add(
                    Piece(doc_id, end - start, 0, ids[start:end]), fill_gaps
                )
            yield _windows_to_record_batch(closed, next_id)
            next_id += len(closed)
        yield _windows_to_record_batch(list(packer.close(fill_gaps)), next_id)

    ship_package(spark)
    schema = ", ".join(
        f"{name} {'binary' if name == 'ids' else 'long'}"
        for name in _PIECE_SCHEMA.names
    )
    return select_sorted_texts(deduplicate_by_key(docs)).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Concatenate pieces into sequences with ``ids``, unpadded ``n_tokens`` and piece ``offsets``.

    A sequence is padded with token id 0 to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, 4 * capacity, lit(b"\0"))
    output_ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        output_ids.alias("ids"),
    )


def _windows_to_record_batch(
    windows: list[list[Piece]], first_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            id_bytes = ids.astype("<u4", copy=False).tobytes()
            rows.append(
                (doc_id, start, len(ids), doc_tokens, sequence_id, offset, id_bytes)
            )
            offset += len(ids)
    return pa.record_batch(
        list(zip(*rows)) or [[]] * len(_PIECE_SCHEMA), schema=_PIECE_SCHEMA
    )
