"""Tests for bundle serialization and the multi-hop shuffle that routes bundles to shards."""

import numpy as np
import pyarrow as pa
import pytest

from flightlag.llm.bundles import Records, pack, unpack
from flightlag.llm.corpus import map_chunks
from flightlag.llm.exchange import (
    ANY_SHARD,
    BUNDLE_SCHEMA,
    FAN_OUT,
    Exchange,
    find_duplicate_key_records,
)
from tests.llm.texts import collect_by_id, make_corpus, fan_out


@pytest.mark.parametrize("with_strings", [False, True])
def test_bundles_round_trip_numbers_and_strings(with_strings):
    numbers = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (3, 500))
    strings = (
        pa.array([bytes(range(i % 256)) for i in range(500)]) if with_strings else None
    )
    bundles = pack(
        Records(np.arange(500) % 7, numbers, strings), np.array([0, 1, 2, 300, 500])
    )
    records = unpack(bundles, first_shard=10)
    assert len(bundles) == 4 and records.strings == strings
    assert np.array_equal(records.numbers, numbers)
    assert np.array_equal(records.shard, np.arange(500) % 7 + 10)


@pytest.mark.parametrize(
    ("n_shards", "hops"), [(1, 1), (200, 1), (200_000, 2), (20_000_000, 3)]
)
def test_bundles_per_chunk_are_bounded_by_fan_out(n_shards, hops):
    exchange = Exchange(n_shards, 100)
    shard_ids = np.random.default_rng(2).integers(0, n_shards, 2000)
    batch = exchange.send(Records(shard_ids, np.stack([shard_ids])))
    assert len(batch) <= FAN_OUT and len(exchange.spans) == hops
    for hop in range(hops - 1):
        relayed = list(
            exchange.relay(hop, lambda records: records, [batch.sort_by("shard")])
        )
        assert max(map(len, relayed)) <= FAN_OUT
        batch = pa.concat_batches(relayed)
    delivered = [
        (row["shard"], unpack([row["bundle"]]).numbers[0]) for row in batch.to_pylist()
    ]
    assert all((targets == shard_id).all() for shard_id, targets in delivered)
    assert sorted(np.concatenate([targets for _, targets in delivered])) == sorted(
        shard_ids
    )


def test_relay_merges_bundles_across_chunks():
    exchange = Exchange(10_000, 1, fan_out=100)
    shard_ids = np.arange(10_000)
    sent = pa.concat_batches(
        [exchange.send(Records(shard_ids, np.stack([shard_ids])))] * 30
    )
    relayed = pa.concat_batches(
        exchange.relay(0, lambda records: records, [sent.sort_by("shard")])
    )
    assert relayed["shard"].to_pylist() == shard_ids.tolist()
    assert len(unpack([relayed["bundle"][77].as_py()])) == 30


def test_any_shard_records_are_distributed_evenly(spark):
    exchange = Exchange(20, 4, fan_out=3)

    def send_records(chunk):
        return exchange.send(
            Records(np.full(1000, ANY_SHARD), np.zeros((1, 1000), np.int64))
        )

    def count_records(records):
        return pa.record_batch({"n": [len(records)]})

    bundles = map_chunks(spark.range(2, numPartitions=2), send_records, BUNDLE_SCHEMA)
    counts_df = exchange.map_shards(
        bundles, lambda records: records, count_records, "n long"
    )
    assert [row.n for row in counts_df.collect()] == [100] * 20


@pytest.mark.parametrize("ways", [FAN_OUT, 2])
def test_finds_duplicate_keys_within_and_across_chunks(spark, ways):
    docs = make_corpus(
        spark, [str(key) for key in [*range(50), *range(40, 60), *[7] * 30]]
    )

    def extract_records(chunk):
        return (
            chunk["text"].cast(pa.int64()).to_numpy() << 58,
            chunk["doc_id"].to_numpy(),
        )

    with fan_out(spark, ways):
        duplicates = find_duplicate_key_records(
            docs, extract_records, ["key", "doc_id"], 100, chunk_bytes=16
        )
    assert sorted(collect_by_id(duplicates, "key")) == [
        7,
        *range(40, 60),
        *range(70, 100),
    ]
