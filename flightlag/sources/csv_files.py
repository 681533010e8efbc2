"""Read and write CSV files with headers so that strings round-trip without loss."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    left,
    length,
    lit,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from flightlag.functions.values import quoted
from flightlag.operators.csv_lines import CSV_OPTIONS, parse_text_records
from flightlag.schemas import Schema
from flightlag.sources import storage

# Spark's defaults trim whitespace and escape with backslashes, which loses data on read and write.
_DIALECT = {
    **CSV_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads any field equal to nullValue as null. With a sentinel that never occurs in the data,
# only unquoted empty fields become null, and "" stays an empty string.
_NULL_SENTINEL = "\0no such text\0"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_LAYOUT_FILE = "_layout.json"
_PARTITION_PREFIX = "of_"
# Multiline CSV is not splittable, so cap each file at a size that a single task can handle.
MAX_ROWS_PER_FILE = 1_000_000
# Set this to true to read external CSV files whose quoted fields contain line breaks.
LINE_BREAKS_KEY = "spark.flightlag.csv.lineBreaks"


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the directory at `path` with CSV files that each have a header and all columns.

    `partition_by` creates one partition directory per combination of values. With `single_file`,
    part files are still written in parallel and then concatenated. A sidecar metadata file tells
    `read_csv` whether any field contains line breaks.
    """
    spark = df.sparkSession
    observation = Observation()
    string_cols = [
        quoted(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    all_text = concat_ws("", lit(""), *string_cols)
    is_multiline = all_text.contains("\n") | all_text.contains("\r")
    prefix = _PARTITION_PREFIX
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    partition_cols = {f"{prefix}{name}": col(quoted(name)) for name in partition_by}
    output_df = (
        df.withColumns(partition_cols).hint("rebalance", *map(quoted, partition_cols))
        if partition_cols
        else df
    )
    writer = output_df.observe(observation, count_if(is_multiline).alias("n")).write
    writer.options(
        **_DIALECT, timestampFormat=_TIMESTAMP_FORMAT, partitionOverwriteMode="static"
    )
    if single_file:
        header_df = spark.range(0, numPartitions=1).select(
            [lit("").alias(c) for c in df.columns]
        )
        write_header = partial(
            header_df.write.options(**_DIALECT).csv, mode="overwrite"
        )
        storage.write_as_one_file(
            spark, path, write_header, partial(writer.csv, header=False)
        )
    else:
        writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            *partition_cols
        )
        writer.csv(path, mode="overwrite")
    line_breaks = observation.get.get("n", 0) > 0 or not {"\n", "\r"}.isdisjoint(
        "".join(df.columns)
    )
    storage.create_json(spark, f"{path}/{_LAYOUT_FILE}", {"line_breaks": line_breaks})


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    infer: bool = False,
    keep_empty_text: bool = True,
    line_breaks: bool | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read a CSV file or directory with headers, failing on malformed values or header mismatches.

    `schema` maps column names to types and is used only if it covers every header column.
    Otherwise columns are read as strings or, with `infer`, their types are inferred in an extra pass.

    Files are read in splits unless `line_breaks` is true. It defaults to the metadata stored by
    `write_csv` or, for external files, to the `LINE_BREAKS_KEY` setting (false if unset).
    """
    stored_flag = _read_line_breaks_flag(spark, path)
    if line_breaks is None:
        configured_flag = spark.conf.get(LINE_BREAKS_KEY, "false").lower() == "true"
        line_breaks = configured_flag if stored_flag is None else stored_flag
    null_value = _NULL_SENTINEL if keep_empty_text else ""
    options = _DIALECT | {"multiLine": line_breaks, "sep": sep, "nullValue": null_value}

    def make_reader():
        return spark.read.options(**options, mode="FAILFAST")

    raw_df = make_reader().csv(path)
    # Drop the redundant partition columns from `write_csv`, but keep header columns with that prefix.
    partition_cols = {
        name for name in raw_df.columns if name.startswith(_PARTITION_PREFIX)
    }
    if partition_cols:
        partition_cols -= set(make_reader().csv(path, recursiveFileLookup=True).columns)
    columns = [name for name in raw_df.columns if name not in partition_cols]
    if schema and schema.keys() >= set(columns):
        dtypes = [schema[name] for name in columns]
    else:
        detected_types = dict(
            (make_reader().csv(path, inferSchema=True) if infer else raw_df).dtypes
        )
        dtypes = [detected_types[name] for name in columns]

    # Spark names a blank header field _c<index>, but treats it as nullValue in header validation.
    header_names = columns
    if any(name == f"_c{index}" for index, name in enumerate(columns)):
        header = make_reader().csv(path, header=False).first()
        header_names = [
            null_value if raw_name is None else name
            for name, raw_name in zip(columns, header)
        ]
    parsed_types = {dtype: DataType.fromDDL(dtype) for dtype in set(dtypes)}
    fields = [
        StructField(name, parsed_types[dtype])
        for name, dtype in zip(header_names, dtypes)
    ]
    # Disable column pruning for external files so that records split across lines are detected.
    strict_reader = make_reader().options(
        enforceSchema=False, columnPruning=stored_flag is False
    )
    df = strict_reader.csv(path, StructType(fields))
    return df.toDF(*columns, *df.columns[len(columns) :]).selectExpr(
        *map(quoted, columns)
    )


def _read_line_breaks_flag(spark: SparkSession, path: str) -> bool | None:
    """Return the line breaks flag of the dataset containing `path`, or None if it has no metadata."""
    directory = storage.qualify_path(spark, path)
    if storage.is_file(spark, path):
        directory = directory.rpartition("/")[0]
    while directory.rpartition("/")[2].startswith(_PARTITION_PREFIX):
        directory = directory.rpartition("/")[0]
    metadata_path = f"{directory}/{_LAYOUT_FILE}"
    if not storage.exists(spark, metadata_path):
        return None
    return storage.read_json(spark, metadata_path)["line_breaks"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` as one row per line, with ``file_name`` and ``line_text``."""
    return _with_file_name(spark.read.text(path, lineSep="\n"))


def stream_lines(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines as files arrive, like `read_lines`. Each file name is processed only once."""
    reader = spark.readStream.options(fileNameOnly=True, maxFileAge="36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _with_file_name(reader.text(input_dir, lineSep="\n"))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    # Spark returns a URI-encoded name, in which a plus sign is literal and must not become a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return text_df.select(
        file_name.alias("file_name"), stripped_line.alias("line_text")
    )


def read_deliveries_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed records from delivered files as string columns named by the header.

    A blank header field is named ``_c`` followed by the column index.
    """
    columns = spark.read.options(**_DIALECT).csv(path).columns
    return parse_text_records(read_lines(spark, path), columns)
