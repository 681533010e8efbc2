"""Tests for reading and writing WARC files, including deliberately corrupted ones."""

import gzip
import io
import random
import tracemalloc

import pytest

from flightlag.llm.warc_files import (
    MAX_LOADED_BYTES,
    fetch_records,
    read_warc,
    iter_records,
    write_indexed_warc,
    write_warc,
)
from tests.llm.test_warc import make_response, table

RECORDS = [
    make_response(i, bytes(range(256)) * i + b"\r\n\r\nWARC/1.1\r\n") for i in range(12)
]


def make_gzip_members(records):
    return [gzip.compress(record + b"\r\n\r\n") for record in records]


def read(content, **kwargs):
    return list(iter_records(io.BytesIO(content), **kwargs))


@pytest.mark.parametrize("max_loaded_bytes", [MAX_LOADED_BYTES, 0])
def test_records_round_trip_through_warc_files(spark, tmp_path, max_loaded_bytes):
    warc_dir = str(tmp_path / "crawl 100%")
    truncated_path = tmp_path / "cut.warc.gz"
    write_warc(table(spark, [*RECORDS, None]), warc_dir, records_per_file=2)
    rows = read_warc(spark, warc_dir, max_loaded_bytes).collect()
    assert sorted(row.record for row in rows) == sorted(RECORDS)
    truncated_path.write_bytes(b"".join(make_gzip_members(RECORDS))[:-30])
    rows = read_warc(spark, str(truncated_path), max_loaded_bytes).collect()
    assert rows == [
        (record, f"file:{truncated_path}") for record in [*RECORDS[:-1], None]
    ]


def test_indexed_archive_supports_random_access(spark, tmp_path):
    warc_dir = tmp_path / "indexed 100%"
    records = [*RECORDS, RECORDS[3]]
    index_df = write_indexed_warc(
        table(spark, [*records, None]).coalesce(2), str(warc_dir), 1_200
    )
    entries = index_df.collect()
    assert 2 < len({entry.file for entry in entries}) < len(entries) == len(records)
    for entry in entries:
        member = (warc_dir / entry.file).read_bytes()[entry.offset :][: entry.length]
        assert f": {entry.record_id}\r\n".encode() in gzip.decompress(member)
    # Simulate an uncommitted file left by a failed task.
    (warc_dir / "_drafts" / "lost.warc.gz").write_bytes(make_gzip_members(RECORDS)[0])
    for df in (read_warc(spark, str(warc_dir)), fetch_records(index_df, str(warc_dir))):
        assert sorted(row.record for row in df.collect()) == sorted(records)

    corrupt_path = warc_dir / next(entry.file for entry in entries if entry.offset)
    corrupt_path.write_bytes(b"??" + corrupt_path.read_bytes()[2:])
    first, *others = fetch_records(
        index_df.filter(index_df.file == corrupt_path.name), str(warc_dir)
    ).collect()
    assert (
        first.record is None and others and all(row.record in records for row in others)
    )


def test_indexed_archive_can_be_empty_and_is_never_overwritten(spark, tmp_path):
    assert write_indexed_warc(table(spark, [None]), f"{tmp_path}/new").isEmpty()
    with pytest.raises(FileExistsError):
        write_indexed_warc(table(spark, RECORDS), f"{tmp_path}/new")


def test_reader_recovers_after_corrupt_gzip_member():
    records = [
        make_response(i, random.Random(i).randbytes(40_000 * i)) for i in range(6)
    ]
    members = make_gzip_members(records)
    members[0], members[3] = (
        members[0][:-8] + b"mismatch",
        members[3][:999] + b"??" + members[3][1001:],
    )
    actual = read(b"".join(members))
    assert [record for record in actual if record in records] == [
        *records[1:3],
        *records[4:],
    ]
    assert actual.count(None) == 2


def test_invalid_content_length_does_not_affect_other_records():
    valid = make_response(0, b"ka")
    oversized = make_response(1, b"lo\n" * 400)
    bad_length_header = b"WARC/1.1\r\nContent-Length: " + b"9" * 5_000 + b"\r\n\r\n"
    content = b"\r\n\r\n".join(
        [b"stray", bad_length_header + b"mi", valid, oversized, valid, valid[:-1]]
    )
    oversized_header = oversized[: oversized.index(b"HTTP/")]
    expected = [
        b"stray\r\n",
        bad_length_header,
        valid,
        oversized_header,
        valid,
        valid[:-1],
    ]
    assert read(content, max_record_bytes=1_000) == expected
    assert read(b"") == read(gzip.compress(b"")) == []


def test_peak_memory_is_bounded_by_record_size():
    content = b"".join(make_gzip_members([make_response(0, bytes(1 << 20))]) * 200)
    tracemalloc.start()
    try:
        total_bytes = sum(map(len, iter_records(io.BytesIO(content))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total_bytes > 200 << 20 and peak_bytes < 5 << 20
