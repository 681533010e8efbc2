"""Read and write WARC files of any size as DataFrames of records."""

import gzip
import io
import itertools
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from flightlag.llm.corpus import CHUNK_BYTES, locate, ship_package
from flightlag.llm.inflating import GZIP_MAGIC, WRAPPED, DecompressingReader
from flightlag.llm.web_pages import headers_to_dict, parse_content_length, split_message
from flightlag.sources import storage

FILE_BYTES = 1 << 30
# Spark ignores names starting with an underscore, so `read_warc` sees only the published files.
INDEX, _DRAFTS = "_index/entries", "_drafts"
MAX_LOADED_BYTES = 64 << 20
MAX_RECORD_BYTES = 1 << 30
_MAX_HEADER_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema([("record", pa.binary()), ("file", pa.string())])
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_RECORD_END = b"\r\n\r\n"


def write_warc(records: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write non-null records to a new directory of WARC files with file-level gzip compression."""
    lines = records.where(col("record").isNotNull()).select(
        col("record").cast("string")
    )
    # Spark's text writer preserves raw bytes and only commits output from successful tasks.
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep="\r\n\r\n")


def write_indexed_warc(
    records: DataFrame, path: str, target_file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write each non-null ``record`` as a separate gzip member to allow random access.

    Returns the index, which is also stored under `INDEX` in the new directory `path`: each record's
    ``record_id``, ``target_uri`` and ``file``, and the ``offset`` and ``length`` of its member.
    Files roll over after the record that reaches `target_file_bytes`. Duplicate rows are kept,
    other columns are ignored, and an empty DataFrame produces an empty index.

    Tasks write staging files, and only those listed in the committed index are moved into place, so
    task retries do not duplicate records. The filesystem must be mounted or supported by PyArrow.
    """
    spark = records.sparkSession
    archive_uri = storage.qualify_path(spark, path)
    if storage.exists(spark, archive_uri):
        raise FileExistsError(f"{archive_uri} exists; an archive needs a new folder")
    storage.make_dir(spark, f"{archive_uri}/{_DRAFTS}")

    def write_partition(batches):
        file_system, staging_dir = locate(f"{archive_uri}/{_DRAFTS}")
        pending = (record.as_py() for batch in batches for record in batch["record"])
        for first_record in pending:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{staging_dir}/{file_name}", compression=None
            ) as file:
                entries = _append_records(
                    itertools.chain([first_record], pending), file, target_file_bytes
                )
                for entry_batch in itertools.batched(entries, 10_000):
                    yield pa.record_batch(
                        [*zip(*entry_batch), [file_name] * len(entry_batch)],
                        _INDEX_SCHEMA,
                    )

    def publish_file(row):
        file_system, location = locate(archive_uri)
        if (
            file_system.get_file_info(f"{location}/{row.file}").type
            == fs.FileType.NotFound
        ):
            file_system.move(
                f"{location}/{_DRAFTS}/{row.file}", f"{location}/{row.file}"
            )

    ship_package(spark)
    non_null_records = records.where(isnotnull("record")).select(
        col("record").cast("binary")
    )
    non_null_records.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{archive_uri}/{INDEX}")
    index = spark.read.parquet(f"{archive_uri}/{INDEX}")
    index.select("file").distinct().foreach(publish_file)
    return index


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch the ``record`` and ``file`` for the given index entries from the archive at `path`.

    Reads only the indexed byte ranges. A corrupt member produces a null record, as in `read_warc`.
    """
    archive_uri = storage.qualify_path(entries.sparkSession, path)

    def fetch_partition(batches):
        file_system, location = locate(archive_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_name, file_entries in itertools.groupby(rows, lambda row: row["file"]):
            with file_system.open_input_file(f"{location}/{file_name}") as file:
                members = (
                    file.read_at(row["length"], row["offset"]) for row in file_entries
                )
                yield from _batch_records(
                    map(_decompress_record, members), f"{archive_uri}/{file_name}"
                )

    ship_package(entries.sparkSession)
    byte_ranges = entries.select("file", "offset", "length").sortWithinPartitions(
        "file", "offset"
    )
    return byte_ranges.mapInArrow(fetch_partition, "record binary, file string")


def read_warc(
    spark: SparkSession,
    path: str,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each ``record`` and its ``file`` from WARC files, uncompressed or in any gzip layout.

    Spark loads files of up to `max_loaded_bytes`, which must not exceed 2 GB. Larger files are
    streamed one record at a time, and their filesystem must be mounted or supported by PyArrow.

    Corrupt data is reported without failing the job; see `iter_records`.
    """

    def split_files(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_input_stream(file_path, content) as file:
                    yield from _batch_records(
                        iter_records(file, max_record_bytes), file_path
                    )

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path)
    is_small = col("length") <= max_loaded_bytes
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small)
    all_files = small_files.unionByName(
        large_files.select("path"), allowMissingColumns=True
    )
    return all_files.mapInArrow(split_files, "record binary, file string")


def iter_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[bytes | None]:
    """Yield a file's records, including an invalid one per error for `derive_records` to report.

    Lines outside a record are yielded as separate records. A truncated record is yielded as is. If
    a record's length is invalid or exceeds `max_record_bytes`, only its header is yielded. A
    corrupt gzip member yields None. In each case reading resumes at the next record found.
    """
    stream = io.BufferedReader(file)
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = io.BufferedReader(DecompressingReader(stream))
    needs_resync = False
    while True:
        try:
            line = stream.readline(_MAX_HEADER_BYTES)
            if line.startswith(b"WARC/"):
                header = _read_header(line, stream)
                length = parse_content_length(headers_to_dict(split_message(header)[1]))
                needs_resync = length is None or length > max_record_bytes
                yield header if needs_resync else header + stream.read(length)
            elif not line:
                return
            elif line.strip() and not needs_resync:
                yield line
        except zlib.error:
            needs_resync = True
            yield None


def _append_records(
    records: Iterator[bytes], file: pa.NativeFile, target_file_bytes: int
) -> Iterator[tuple]:
    """Append records until the file is full, yielding each ID, target URI, offset and length."""
    for record in records:
        fields = headers_to_dict(split_message(record)[1])
        member = gzip.compress(record + _RECORD_END, compresslevel=6, mtime=0)
        yield fields.get("warc-record-id"), fields.get(
            "warc-target-uri"
        ), file.tell(), len(member)
        file.write(member)
        if file.tell() >= target_file_bytes:
            return


def _decompress_record(member: bytes) -> bytes | None:
    try:
        return zlib.decompress(member, WRAPPED).removesuffix(_RECORD_END)
    except zlib.error:
        return None


def _read_header(line: bytes, stream: BinaryIO) -> bytes:
    header = bytearray(line)
    while line.strip() and len(header) < _MAX_HEADER_BYTES:
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
    return bytes(header)


def _open_input_stream(file_path: str, content: pa.Scalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, location = locate(file_path)
    return file_system.open_input_stream(
        location, compression=None, buffer_size=CHUNK_BYTES
    )


def _batch_records(
    records: Iterator[bytes | None], file_path: str
) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0
    for record in records:
        pending.append(record)
        size += len(record or b"") + len(file_path)
        if size > CHUNK_BYTES:
            yield pa.record_batch([pending, [file_path] * len(pending)], _RECORD_SCHEMA)
            pending, size = [], 0
    yield pa.record_batch([pending, [file_path] * len(pending)], _RECORD_SCHEMA)
