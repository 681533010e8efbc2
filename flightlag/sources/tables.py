"""Read flight tables from Parquet or CSV, and write tables in full or by micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.cleaning import select_clean_columns
from flightlag.schemas import CLEAN_SCHEMA, REPORT_SCHEMA
from flightlag.sources import storage
from flightlag.sources.csv_files import read_csv

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2", ".csv.zst")


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name` under `base_dir`."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds plain or compressed CSV, based on the file extension."""
    file_name = storage.first_data_file(spark, path) or path
    return file_name.lower().endswith(CSV_SUFFIXES)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reports from Parquet or from CSV with headers.

    CSV uses `REPORT_SCHEMA` if it covers all columns; otherwise an extra pass infers the types.
    """
    if is_csv(spark, path):
        return read_csv(spark, path, REPORT_SCHEMA, infer=True)
    return spark.read.parquet(path)


def read_clean(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read cleaned flights from Parquet or from CSV files sharing a header, in any column order.

    Unless `as_text` is set, CSV columns are cast to `CLEAN_SCHEMA` without schema inference.
    """
    if not is_csv(spark, path):
        return select_clean_columns(spark.read.parquet(path))
    text_df = select_clean_columns(read_csv(spark, path))
    if as_text:
        return text_df
    return text_df.selectExpr(
        *(f"CAST({name} AS {CLEAN_SCHEMA[name]}) AS {name}" for name in text_df.columns)
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own ``batch_no`` partition of the table at `path`.

    The write is idempotent: a batch retried after a failure overwrites its earlier attempt.
    """
    return overwrite_table(df, f"{path}/batch_no={batch_id}")


def describe_columns(df: DataFrame) -> str:
    """Format column names and types on one line for logging."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
