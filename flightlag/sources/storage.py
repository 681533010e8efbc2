"""Path and small-file utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, with its scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and directories directly under `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file found at or under `path`, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        file_name = (
            name
            if status.isFile()
            else first_data_file(spark, status.getPath().toString())
        )
        if file_name:
            return file_name
    return None


def check_no_overlap(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str]
) -> None:
    """Raise if overwriting any of `outputs` would delete data from an input or another output."""
    paths = [f"{qualify_path(spark, path)}/" for path in (*outputs, *inputs)]
    for index, output in enumerate(paths[: len(outputs)]):
        for other in paths[index + 1 :]:
            if other.startswith(output) or output.startswith(other):
                raise ValueError(f"Replacing {output} would remove data of {other}")


def write_as_one_file(
    spark: SparkSession,
    path: str,
    write_header: Callable[[str], None],
    write_parts: Callable[[str], None],
) -> None:
    """Create a single file under `path` with `write_header` and append the `write_parts` output.

    File systems with native concat support, such as HDFS, merge the part files without copying
    them. On other file systems, the bytes are streamed through the driver.
    """
    write_header(path)
    target = f"{path}/{first_data_file(spark, path)}"
    staging_dir = f"{path}/_parts-{uuid.uuid4().hex}"
    fs, target_path = _get_fs_and_path(spark, target)
    write_parts(staging_dir)
    (_, staging_path), (_, merged_path) = _get_fs_and_path(
        spark, staging_dir
    ), _get_fs_and_path(spark, f"{staging_dir}/joined")
    part_files = [
        status.getPath()
        for status in fs.listStatus(staging_path)
        if status.getLen() and not status.getPath().getName().startswith(("_", "."))
    ]
    hadoop = spark._jvm.org.apache.hadoop
    can_concat = fs.hasPathCapability(merged_path, "fs.capability.paths.concat")
    output_stream = fs.create(merged_path, False)
    try:
        for path in [target_path] if can_concat else [target_path, *part_files]:
            input_stream = fs.open(path)
            try:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )
            finally:
                input_stream.close()
    finally:
        output_stream.close()
    if can_concat and part_files:
        source_paths = spark.sparkContext._gateway.new_array(
            hadoop.fs.Path, len(part_files)
        )
        for index, path in enumerate(part_files):
            source_paths[index] = path
        fs.concat(merged_path, source_paths)
    fs.delete(target_path, False)
    move(spark, merged_path.toString(), target)
    fs.delete(staging_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising `OSError` if the rename fails."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content, indent=1).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


class Journal:
    """A single-writer, append-only log stored as sequentially numbered JSON files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._length = 0

    def __len__(self) -> int:
        """Count entries by exponential search. Numbering is contiguous, so no listing is needed."""
        step = 1
        while step:
            if exists(self._spark, self._path(self._length + step)):
                self._length += step
                step *= 2
            else:
                step //= 2
        return self._length

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [
            read_json(self._spark, self._path(index + 1)) for index in range(len(self))
        ]

    def newest_first(self) -> Iterator[dict]:
        """Lazily iterate over the entries, newest first."""
        return (
            read_json(self._spark, self._path(seq_no))
            for seq_no in range(len(self), 0, -1)
        )

    def last(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        return read_json(self._spark, self._path(len(self))) if len(self) else None

    def append(self, entry: dict, after: int | None = None) -> int:
        """Append an entry and return its 1-based sequence number.

        If `after` is given, write entry ``after + 1`` and fail if it already exists.
        """
        seq_no = (len(self) if after is None else after) + 1
        create_json(self._spark, self._path(seq_no), entry)
        return seq_no

    def _path(self, seq_no: int) -> str:
        return f"{self._folder}/{seq_no:010d}.json"
