"""Co-locate each document with its predecessor by id, using one balanced shuffle and no UDFs."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    posexplode,
    reduce,
    when,
)

from flightlag.llm.corpus import deduplicate_by_key, get_shuffle_partitions
from flightlag.operators.ordering import running_totals

BLOCK_BYTES = 16 << 20
# Block boundary ids are sent to every task, so blocks grow rather than exceed this count.
MAX_BLOCKS = 1 << 18
POSITION_COLUMNS = ["block", "is_own", "doc_id"]
_ROW_OVERHEAD_BYTES = 100


def partition_into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate documents by id and range-partition them, with one partition per block.

    Returns `POSITION_COLUMNS` and ``text``. A block is a contiguous id range with at most about
    `block_bytes` of text, regardless of id skew. Each block also gets a copy of the previous
    block's last document, with ``is_own`` false; the first block wraps around to the last document
    overall. Null text becomes an empty string.
    """
    text = coalesce("text", lit("")).alias("text")
    docs = deduplicate_by_key(docs).select(col("doc_id").cast("long"), text)
    boundary_ids = _compute_block_boundaries(docs, block_bytes) or [0]
    bounds = from_json(lit(json.dumps(boundary_ids)), "array<long>")

    def binary_search_step(idx: Column, step: Column) -> Column:
        return when(get(bounds, idx + step - 1) < col("doc_id"), idx + step).otherwise(
            idx
        )

    steps = [1 << bit for bit in reversed(range(len(boundary_ids).bit_length()))]
    assigned = docs.withColumn("own", reduce(lit(steps), lit(0), binary_search_step))
    block_id = col("own")
    blocks = when(
        bounds[block_id] == col("doc_id"),
        array(block_id, (block_id + 1) % len(boundary_ids)),
    )
    exploded = assigned.select(
        "doc_id", "text", posexplode(blocks.otherwise(array(block_id)))
    )
    block_rows = exploded.withColumns({"block": col("col"), "is_own": col("pos") == 0})
    return block_rows.select(*POSITION_COLUMNS, "text").repartitionById(
        len(boundary_ids), "block"
    )


def lag_in_block(column: Column | str) -> Column:
    """Return the previous document's value for the ``is_own`` rows of `partition_into_blocks`."""
    return lag(column).over(Window.partitionBy("block").orderBy("is_own", "doc_id"))


def _compute_block_boundaries(docs: DataFrame, block_bytes: int) -> list[int]:
    size = (octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES).alias("size")
    cumulative = running_totals(docs.select("doc_id", size), [], ["doc_id"], ["size"])
    start = col("size_before")
    total = col("size_total")
    target_bytes = least(
        total / get_shuffle_partitions(docs.sparkSession), lit(block_bytes)
    )
    step = ceil(greatest(target_bytes, total / MAX_BLOCKS))
    end = start + col("size")
    boundary_rows = cumulative.filter(
        (start % step + col("size") >= step) | (end == total)
    )
    return sorted(row.doc_id for row in boundary_rows.select("doc_id").collect())
